"""Tests for extract-level data quality checks. The malformed values are synthetic."""

from __future__ import annotations

from rentmart.catalog import SNAPSHOT_TS_COLUMN
from rentmart.quality.fitness import extract_fitness
from tests.support.comparison import collect_sorted_rows
from tests.support.stores import APRIL, JUNE, MAY, write_store


def extract(snapshot_ts, num_rows: int, **values) -> list[dict]:
    return [
        {"id": row_id, SNAPSHOT_TS_COLUMN: snapshot_ts, **values}
        for row_id in range(num_rows)
    ]


def test_each_defect_fails_the_corresponding_check(spark, tmp_path):
    store = write_store(
        tmp_path,
        apartment_types=extract(APRIL, 50) + extract(MAY, 4) + extract(JUNE, 5),
        identification_types=extract(JUNE, 1) * 2,
        buildings=extract(MAY, 3),
        receipts=extract(MAY, 8) + extract(JUNE, 2),
        tenants=extract(MAY, 4, phonenumber="0") + extract(JUNE, 4),
        exits=extract(MAY, 4, exitdate="2025-03-31")
        + extract(JUNE, 4, exitdate="31/03/2025"),
    )
    failed_df = extract_fitness(spark, store).filter("NOT passed")
    assert collect_sorted_rows(
        failed_df, "table_name", "check_name", "column_name", "measured"
    ) == [
        ("buildings", "days_behind", None, 30),
        ("exits", "cells_unreadable", "exitdate", 1),
        ("receipts", "rows_lost", None, 0.75),
        ("tenants", "cells_emptied", "phonenumber", 1),
    ]


def test_checks_tolerate_typical_source_data_issues(spark, large_sample_store):
    outcomes = collect_sorted_rows(
        extract_fitness(spark, large_sample_store), "table_name", "passed"
    )
    assert len(set(outcomes)) == 11
    assert all(passed for _, passed in outcomes)


def test_empty_store_returns_no_check_results(spark, tmp_path):
    assert extract_fitness(spark, write_store(tmp_path)).isEmpty()
