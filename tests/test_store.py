"""Tests for the extract store and the ingestion of timestamped files."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from rentmart.catalog import EXTRACTED_SOURCES, SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.history.changes import extract_change_summary
from rentmart.quality.fitness import extract_fitness
from rentmart.sources.landing import ingest_folder, ingest_timestamped_files
from rentmart.sources.stamped import (
    catalogue_timestamped_files,
    format_timestamped_name,
)
from rentmart.sources.store import ExtractStore, SharedStore
from tests.support.comparison import (
    get_file_mtimes,
    get_final_plan,
    collect_sorted_rows,
)
from tests.support.stores import JUNE, MAY, write_csv, write_store

APARTMENT_TYPES_SOURCE = SOURCES["apartment_types"]
EXITS = [
    {"id": 1, "status": "Closed", SNAPSHOT_TS_COLUMN: MAY},
    {"id": 2, "status": "Closed", SNAPSHOT_TS_COLUMN: MAY},
    {"id": 2, "status": " CANCELLED"},
    {"id": 3},
    {"id": 3},
]


@pytest.mark.parametrize("kind", [ExtractStore, SharedStore])
def test_current_and_live_rows(spark, tmp_path, kind):
    store = kind(spark, write_store(tmp_path, exits=EXITS))
    assert collect_sorted_rows(store.current("exits"), "id", "status") == [
        (2, " CANCELLED"),
        (3, None),
    ]
    assert collect_sorted_rows(store.live("exits"), "id") == [(3,)]
    assert store.stamps_by_table(["exits", "tenants"]) == {
        "exits": [MAY, JUNE],
        "tenants": [],
    }
    assert collect_sorted_rows(store.extract("exits", MAY), "id") == [(1,), (2,)]


def test_cached_store_deduplicates_only_once(spark, tmp_path):
    store = SharedStore(spark, write_store(tmp_path, exits=EXITS))
    assert store.current("exits").inputFiles() == store.live("exits").inputFiles()
    assert "Exchange" not in get_final_plan(store.live("exits"))


def test_catalogue_parses_table_and_timestamp_from_file_names(spark, tmp_path):
    rows = [{"id": 4, "description": "two\nlines"}, {"id": 9}, {"id": 9}]
    write_csv(
        tmp_path / format_timestamped_name(MAY, "ApartmentTypes"),
        APARTMENT_TYPES_SOURCE,
        rows,
    )
    write_csv(
        tmp_path / format_timestamped_name(JUNE, "APARTMENTTYPES"),
        APARTMENT_TYPES_SOURCE,
        [],
    )
    write_csv(tmp_path / "notes.csv", APARTMENT_TYPES_SOURCE, rows)
    assert collect_sorted_rows(catalogue_timestamped_files(spark, str(tmp_path))) == [
        ("apartmenttypes", MAY, 3, 2, 4, 9),
        ("apartmenttypes", JUNE, 0, 0, None, None),
    ]


def test_ingestion_overwrites_only_matching_extracts(spark, tmp_path):
    store = ExtractStore(spark, str(tmp_path / "store"))
    write_csv(
        tmp_path / "may" / format_timestamped_name(MAY, "ApartmentTypes"),
        APARTMENT_TYPES_SOURCE,
        [{"id": 1}],
    )
    write_csv(
        tmp_path / "june" / format_timestamped_name(JUNE, "ApartmentTypes"),
        APARTMENT_TYPES_SOURCE,
        [{"id": 2}],
    )
    statement_path = (
        tmp_path / "june" / format_timestamped_name(JUNE, "MpesaStatements")
    )
    write_csv(statement_path, SOURCES["mpesa_statements"], [{"mpesaid": "TX1"}])

    assert ingest_timestamped_files(spark, str(tmp_path / "may"), store) == [
        APARTMENT_TYPES_SOURCE.name
    ]
    assert store.stamps(APARTMENT_TYPES_SOURCE.name) == [MAY]
    may_mtimes = get_file_mtimes(store.folder)
    for _ in range(2):
        ingest_timestamped_files(spark, str(tmp_path / "june"), store)

    assert collect_sorted_rows(
        store.raw(APARTMENT_TYPES_SOURCE.name), "id", SNAPSHOT_TS_COLUMN
    ) == [(1, MAY), (2, JUNE)]
    assert collect_sorted_rows(store.current(APARTMENT_TYPES_SOURCE.name), "id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        store.raw("mpesa_statements"), "mpesaid", "received_ts"
    ) == [("TX1", JUNE)]
    assert may_mtimes.items() <= get_file_mtimes(store.folder).items()


def test_ingests_plain_and_compressed_files_with_given_timestamp(spark, tmp_path):
    store = ExtractStore(spark, str(tmp_path / "store"))
    write_csv(tmp_path / "EXITS.CSV", SOURCES["exits"], [{"id": 1}])
    for name in (
        "ApartmentTypes.csv.gz",
        f"{format_timestamped_name(MAY, 'ApartmentTypes')}.gz",
    ):
        (tmp_path / name).write_bytes(gzip.compress(b"Id,Description\n2,Studio\n"))

    assert ingest_folder(spark, str(tmp_path), JUNE, store) == [
        APARTMENT_TYPES_SOURCE.name,
        "exits",
    ]
    assert ingest_timestamped_files(spark, str(tmp_path), store) == [
        APARTMENT_TYPES_SOURCE.name
    ]
    assert collect_sorted_rows(store.raw("exits"), "id", SNAPSHOT_TS_COLUMN) == [
        (1, JUNE)
    ]
    assert collect_sorted_rows(store.raw(APARTMENT_TYPES_SOURCE.name)) == [
        (2, "Studio", MAY),
        (2, "Studio", JUNE),
    ]


@pytest.mark.parametrize("stamp", [JUNE, datetime(2025, 7, 1, 6, 10, 20, 250_000)])
def test_put_empty_truncates_extract(spark, tmp_path, stamp):
    store = ExtractStore(spark, str(tmp_path / "store"))
    for snapshot_ts in (MAY, stamp):
        write_csv(
            tmp_path / format_timestamped_name(snapshot_ts, "ApartmentTypes"),
            APARTMENT_TYPES_SOURCE,
            [{"id": 1}],
        )
    ingest_timestamped_files(spark, str(tmp_path), store)
    store.put_empty(APARTMENT_TYPES_SOURCE.name, stamp)
    assert collect_sorted_rows(
        store.raw(APARTMENT_TYPES_SOURCE.name), SNAPSHOT_TS_COLUMN
    ) == [(MAY,)]
    assert store.stamps(APARTMENT_TYPES_SOURCE.name) == [MAY, stamp]
    assert store.current(APARTMENT_TYPES_SOURCE.name).isEmpty()


def test_ingests_header_only_file_as_empty_extract(spark, tmp_path):
    store = ExtractStore(spark, str(tmp_path / "store"))
    for table in EXTRACTED_SOURCES:
        write_csv(tmp_path / format_timestamped_name(JUNE, table.file_stem), table, [])
    write_csv(
        tmp_path / format_timestamped_name(MAY, "ApartmentTypes"),
        APARTMENT_TYPES_SOURCE,
        [{"id": 1}],
    )
    ingest_timestamped_files(spark, str(tmp_path), store)

    changes_df = extract_change_summary(spark, store).filter("removed > 0")
    assert collect_sorted_rows(changes_df) == [
        (APARTMENT_TYPES_SOURCE.name, JUNE, 0, 0, 1, 0, False)
    ]
    failed_checks_df = extract_fitness(spark, store).filter("NOT passed")
    assert collect_sorted_rows(
        failed_checks_df, "table_name", "check_name", "measured"
    ) == [(APARTMENT_TYPES_SOURCE.name, "rows_lost", 1)]


def test_put_does_not_overwrite_unpartitioned_table(spark, tmp_path):
    store = ExtractStore(spark, write_store(tmp_path, exits=EXITS))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="one partition per stamp"):
        store.put("exits", store.extract("exits", MAY))
    assert get_file_mtimes(tmp_path) == mtimes_before
