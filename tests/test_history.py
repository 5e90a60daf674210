"""Tests for incremental tables: the batch log, upserts and SCD Type 2 version histories."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.expected import build_expected_sql
from rentmart.functions.cells import typed
from rentmart.history.changes import extract_change_summary
from rentmart.history.upsert import receipts_upsert
from rentmart.history.validity import (
    APARTMENT_TRACKED_SCHEMA,
    VersionHistory,
    apartment_version_history,
)
from rentmart.operators.frames import create_literal_df
from rentmart.sinks.increments import (
    TOMBSTONE_COL,
    BatchLog,
    KeyedTable,
    OutOfOrderError,
)
from rentmart.sources.store import ExtractStore
from tests.support.awkward import write_edge_case_store
from tests.support.comparison import (
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)
from tests.support.stores import APRIL, JUNE, MAY, write_store

SCHEMA = "id bigint, note string"


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(1, create_literal_df(spark, [(1, "kept")], SCHEMA))
    failing_df = spark.range(9).withColumn(
        "note", F.expr("IF(id = 8, raise_error('stop'), 'lost')")
    )
    with pytest.raises(Exception, match="stop"):
        log.append(2, failing_df)
    assert collect_sorted_rows(log.read()) == [(1, "kept")]

    for note in ("retried", "offered again"):
        log.append(2, create_literal_df(spark, [(2, note)], SCHEMA))
    assert collect_sorted_rows(log.read()) == [(1, "kept"), (2, "retried")]


@pytest.mark.parametrize("tidy_every", [2, 16])
def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, tidy_every):
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], tidy_every), {}
    batches = [
        {1: "a"},
        {1: "b", 2: "c", None: "d"},
        {1: None},
        {1: "e", None: None},
        {2: "f"},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(key, note, note is None) for key, note in changes.items()]
        table.upsert(
            batch_id,
            create_literal_df(spark, rows, f"{SCHEMA}, {TOMBSTONE_COL} boolean"),
        )
        expected = {key: note for key, note in {**expected, **changes}.items() if note}
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert (len(BatchLog(spark, str(tmp_path), SCHEMA).batches()) < 5) == (
        tidy_every == 2
    )


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], tidy_every=2)
    for batch_id, num_rows in enumerate([5_000, 1, 1]):
        table.upsert(
            batch_id, spark.range(num_rows).selectExpr("id", "md5(string(id)) AS note")
        )
    assert BatchLog(spark, str(tmp_path), SCHEMA).batches() == [0, 1, 2]


def test_receipts_upsert_is_incremental_and_idempotent(spark, tmp_path, warehouse):
    amounts = {
        APRIL: {1: "10", 2: "20", 3: "30", 4: "40"},
        MAY: {1: "10", 2: "20.00", 4: "40"},
        JUNE: {1: "10", 2: "20.00", 3: "30", 5: "n/a"},
    }
    for snapshot_ts, extract in amounts.items():
        rows = [
            {"id": key, "receiptamount": amount, SNAPSHOT_TS_COLUMN: snapshot_ts}
            for key, amount in extract.items()
        ]
        store = write_store(tmp_path / f"{snapshot_ts:%m}", receipts=rows * 2)
        merged_df = receipts_upsert(spark, store, warehouse)

    assert collect_sorted_rows(
        merged_df, "id", "receipt_amount", "first_seen", "last_written", "is_deleted"
    ) == [
        (1, 10, APRIL, APRIL, False),
        (2, 20, APRIL, MAY, False),
        (3, 30, APRIL, JUNE, False),
        (4, 40, APRIL, APRIL, True),
        (5, None, JUNE, JUNE, False),
    ]
    mtimes_before = get_file_mtimes(warehouse.root)
    receipts_upsert(spark, store, warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_version_history_resumes_without_older_extracts(spark, tmp_path, warehouse):
    older_rows = [
        {"id": 1, "monthlyrent": "8000", SNAPSHOT_TS_COLUMN: APRIL},
        {"id": 2, "monthlyrent": "500", SNAPSHOT_TS_COLUMN: APRIL},
        {"id": 1, "monthlyrent": "8000.00", SNAPSHOT_TS_COLUMN: MAY},
    ]
    newer_rows = [{"id": 1, "monthlyrent": "9000"}, {"id": 2, "monthlyrent": "500"}]
    for name, rows in (("older", older_rows), ("newer", newer_rows)):
        store = write_store(tmp_path / name, apartments=rows)
        history_df = apartment_version_history(spark, store, warehouse)
    columns = ("apartment_id", "version_no", "monthly_rent", "valid_from", "valid_to")
    assert collect_sorted_rows(history_df, *columns) == [
        (1, 1, 8000, APRIL, JUNE),
        (1, 2, 9000, JUNE, None),
        (2, 1, 500, APRIL, MAY),
        (2, 2, 500, JUNE, None),
    ]


def test_incremental_version_history_matches_reference_sql(
    spark, tmp_path, awkward_store
):
    store = ExtractStore(spark, awkward_store)
    table = SOURCES["apartments"]
    history = VersionHistory(spark, str(tmp_path), APARTMENT_TRACKED_SCHEMA)
    for snapshot_ts in store.stamps(table.name):
        history.add(typed(store.extract(table.name, snapshot_ts), table), snapshot_ts)
    expected = run_sql(
        awkward_store, build_expected_sql("history/apartment_version_history")
    )
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(expected)


def test_change_summary_matches_reference_sql_over_many_extracts(spark, tmp_path):
    timestamps = tuple(datetime(2025, 1, day) for day in range(1, 18))
    store = write_edge_case_store(tmp_path, stamps=timestamps)
    expected = run_sql(store, build_expected_sql("history/extract_change_summary"))
    assert_same_table(extract_change_summary(spark, store).toArrow(), expected)


def test_change_summary_detects_changes_despite_hash_collisions(spark, tmp_path):
    before = {"id": 1, "receiptamount": "100", "invoiceid": 7, SNAPSHOT_TS_COLUMN: MAY}
    after = {"id": 1, "receiptamount": "999", "invoiceid": 1335702093913981067}
    moved_value_rows = [
        {"id": 2, "capturedby": "1:a", SNAPSHOT_TS_COLUMN: MAY},
        {"id": 2, "narration": "1:a"},
    ]
    store = write_store(tmp_path, receipts=[before, after, *moved_value_rows])
    summary = collect_sorted_rows(
        extract_change_summary(spark, store),
        SNAPSHOT_TS_COLUMN,
        "changed",
        "is_identical",
    )
    assert summary == [(MAY, 0, False), (JUNE, 2, False)]


@pytest.mark.parametrize(
    ("job", "table"),
    [(receipts_upsert, "receipts"), (apartment_version_history, "apartments")],
)
def test_rejects_late_arriving_extract(spark, tmp_path, warehouse, job, table):
    rows = [
        {"id": 1, SNAPSHOT_TS_COLUMN: snapshot_ts}
        for snapshot_ts in (datetime(2025, 1, 1), APRIL, JUNE)
    ]
    for _ in range(2):
        job(spark, write_store(tmp_path / "timely", **{table: rows}), warehouse)
    late_store = write_store(
        tmp_path / "late", **{table: [*rows, {"id": 2, SNAPSHOT_TS_COLUMN: MAY}]}
    )
    with pytest.raises(
        OutOfOrderError, match=f"extract of {MAY} arrived after that of {JUNE}"
    ):
        job(spark, late_store, warehouse)


def test_batch_log_rejects_out_of_order_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    empty_df = create_literal_df(spark, [], SCHEMA)
    log.append(2, empty_df)
    assert not log.holds(1)
    with pytest.raises(OutOfOrderError):
        log.append(1, empty_df)
