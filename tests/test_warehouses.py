"""Tests for both warehouse backends. The database is embedded and visible only to this process."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentmart.operators.frames import create_literal_df
from rentmart.sinks.warehouse import FolderWarehouse, TablePartition
from tests.support.comparison import get_file_mtimes, collect_sorted_rows

SCHEMA = "id bigint, note string, amount decimal(14,2), day date, at timestamp_ntz"
ROWS = [
    (
        1,
        " Zoë\n",
        Decimal("-0.01"),
        date(1900, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    ),
    (
        2,
        "x" * 70_000,
        Decimal("999999999999.99"),
        date(2099, 12, 31),
        datetime(1900, 1, 1),
    ),
    (3, None, None, None, None),
]
MONDAY, TUESDAY = (
    TablePartition("snapshot_date", date(2025, 6, day)) for day in (2, 3)
)


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, SCHEMA)


@pytest.fixture(params=["warehouse", "database"])
def either(request):
    return request.getfixturevalue(request.param)


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, warehouse, rows):
    for partition in (MONDAY, TUESDAY):
        warehouse.replace_slice("facts", rows.filter("id < 3"), partition)
    tuesday_mtimes = get_file_mtimes(warehouse.path("facts", TUESDAY))
    warehouse.replace_slice("facts", rows.filter("id = 3"), MONDAY)

    assert get_file_mtimes(warehouse.path("facts", TUESDAY)) == tuesday_mtimes
    stored_rows = collect_sorted_rows(
        FolderWarehouse(spark, warehouse.root).read("facts"), "id", "snapshot_date"
    )
    assert stored_rows == [(1, TUESDAY.value), (2, TUESDAY.value), (3, MONDAY.value)]


def test_failed_write_preserves_existing_table_and_partition(spark, warehouse, rows):
    failing_df = spark.range(9).withColumn(
        "note", F.expr("IF(id = 8, raise_error('stop'), 'lost')")
    )
    writers = {
        "whole": lambda df: warehouse.replace("whole", df),
        "dated": lambda df: warehouse.replace_slice("dated", df, MONDAY),
    }
    for table, write in writers.items():
        write(rows)
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert (
            collect_sorted_rows(
                FolderWarehouse(spark, warehouse.root).read(table), *rows.columns
            )
            == ROWS
        )

    with pytest.raises(Exception, match="stop"):
        warehouse.append_once("dated", failing_df, TUESDAY)
    assert not warehouse.holds("dated", TUESDAY)
    assert collect_sorted_rows(warehouse.read("dated"), *rows.columns) == ROWS
