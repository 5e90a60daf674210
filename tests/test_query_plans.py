"""Tests for physical plan properties that matter at scale but do not show in small results."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.finance.balances import invoice_balance, top_debtors_per_building
from rentmart.functions.dates import time_literal
from rentmart.history.upsert import MergedTable
from rentmart.operators.frames import create_literal_df
from rentmart.plans.star import TENANTS
from rentmart.sinks.increments import BatchLog, ExtractTable
from rentmart.sources.store import ExtractStore
from rentmart.streaming.arrivals import collect_distinct_dates, date_in, expand_dates
from tests.support.comparison import (
    get_final_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)
from tests.support.stores import APRIL, JUNE, MAY


def test_report_prunes_unused_columns(spark, sample_store):
    plan = get_final_plan(invoice_balance(spark, sample_store))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = {name.partition("#")[0] for scan in scans for name in scan.split(",")}
    assert columns == {
        *("id", SNAPSHOT_TS_COLUMN, "status", "tenancyid", "invoiceid"),
        *("amount", "arrearamount", "receiptamount", "transactiondate"),
    }


def get_scanned_row_count(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("unit", "as_int96"), [("us", False), ("ms", False), ("us", True)]
)
def test_finds_latest_extract_across_parquet_timestamp_encodings(
    spark, as_on_a_cluster, tmp_path, unit, as_int96
):
    timestamps = pa.array([APRIL] * 10 + [JUNE] * 10 + [MAY] * 10, pa.timestamp(unit))
    table = pa.table({"id": range(30), SNAPSHOT_TS_COLUMN: timestamps})
    path = tmp_path / "exits.parquet"
    pq.write_table(
        table, path, row_group_size=5, use_deprecated_int96_timestamps=as_int96
    )
    latest_df = (
        ExtractStore(spark, str(tmp_path)).newest("exits").select("id").filter("id > 0")
    )
    assert collect_sorted_rows(latest_df) == [(row_id,) for row_id in range(10, 20)]


def test_extracts_sharing_row_groups_and_pages_are_fully_read(
    spark, sample_store, tmp_path
):
    source = ExtractStore(spark, sample_store)
    unpartitioned = ExtractStore(spark, str(tmp_path))
    interleaved_df = (
        source.raw("exits")
        .repartition(2)
        .sortWithinPartitions(F.col("id") % 2, SNAPSHOT_TS_COLUMN)
    )
    interleaved_df.write.option("parquet.page.row.count.limit", 20).parquet(
        unpartitioned.path("exits")
    )
    for snapshot_ts in source.stamps("exits"):
        actual_df, expected_df = (
            store.extracts("exits", [snapshot_ts]) for store in (unpartitioned, source)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_partition_pruning_skips_older_extracts(spark, sample_store, tmp_path):
    source = ExtractStore(spark, sample_store)
    store = ExtractStore(spark, str(tmp_path))
    store.put("exits", source.raw("exits"))
    older_files = list(tmp_path.glob("exits.parquet/*=2025-05-*/*.parquet"))
    for path in older_files:
        path.write_text("damaged for the test")
    assert older_files
    assert collect_sorted_rows(store.current("exits")) == collect_sorted_rows(
        source.current("exits")
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{SNAPSHOT_TS_COLUMN}",
        get_final_plan(store.current("exits")),
    )


def test_batch_log_date_filter_skips_non_matching_batches(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), "id bigint, day date")
    for batch_id, timestamp in enumerate((APRIL, MAY, JUNE)):
        batch_log.append(
            batch_id,
            spark.range(10)
            .coalesce(1)
            .withColumn("day", time_literal(timestamp.date())),
        )
    dates = collect_distinct_dates(batch_log.read([0, 2]))
    for filter_dates in (dates, expand_dates(dates, 9, 9)):
        assert (
            get_scanned_row_count(batch_log.read().filter(date_in("day", filter_dates)))
            == 20
        )


def test_merge_shuffles_payload_of_changed_rows_only(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    table = SOURCES["apartment_types"]
    rng = random.Random(1)
    rows = [(key, rng.randbytes(2_500).hex()) for key in range(1_000)]
    merged_table = MergedTable(spark, str(tmp_path), table)
    merged_table.merge(create_literal_df(spark, rows, table.raw_schema), MAY)
    changes = []
    monkeypatch.setattr(
        ExtractTable, "apply", lambda self, timestamps, df: changes.append(df)
    )
    merged_table.merge(
        create_literal_df(spark, [*rows[2:], (1, "new")], table.raw_schema), JUNE
    )
    assert 0 < measure_shuffle_bytes(*changes) < 20_000


def test_dimension_build_uses_one_shuffle_and_no_join(spark, sample_store):
    plan = get_final_plan(TENANTS.build(ExtractStore(spark, sample_store).current))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_top_n_applies_partial_limit_before_shuffle(
    spark, sample_store, as_on_a_cluster
):
    assert "row_number(), 5, Partial" in get_final_plan(
        top_debtors_per_building(spark, sample_store)
    )
