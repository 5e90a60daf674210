"""Tests for extract retention and file compaction."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.cli import main
from rentmart.operators.frames import create_literal_df
from rentmart.runtime.files import HadoopFileSystem
from rentmart.sources.store import DISCARDED, ExtractStore, ScratchStore
from rentmart.sources.upkeep import get_retained_timestamps, expire_and_compact_store
from tests.support.comparison import get_file_mtimes, collect_sorted_rows
from tests.support.stores import JUNE, MAY

APARTMENT_TYPES_SOURCE = SOURCES["apartment_types"]
EARLY_MAY = datetime(2025, 5, 31, 6, 10, 0, 500_000)
RETAINED_ROWS = [
    (key // 2, None, snapshot_ts) for key in range(12) for snapshot_ts in (MAY, JUNE)
]


def populate_store(store: ExtractStore) -> ExtractStore:
    rows = [*RETAINED_ROWS, *((key, "old", EARLY_MAY) for key in range(3))]
    df = create_literal_df(store.spark, rows, APARTMENT_TYPES_SOURCE.stored_schema)
    store.put(APARTMENT_TYPES_SOURCE.name, df.repartitionById(3, df.id.cast("int")))
    return store


def test_retains_recent_extracts_and_latest_per_month():
    retained = {datetime(2024, 6, 1), MAY, datetime(2025, 6, 24), JUNE}
    assert (
        get_retained_timestamps(
            {*retained, EARLY_MAY, datetime(2025, 6, 23, 23, 59)}, 7
        )
        == retained
    )
    assert get_retained_timestamps([], 7) == set()


def test_compacts_scratch_store_to_one_file_per_retained_extract(spark):
    store = populate_store(ScratchStore(spark))
    assert collect_sorted_rows(
        expire_and_compact_store(spark, store).drop("table_name")
    ) == [
        (EARLY_MAY, "expired", 3, 0, 3, 0),
        (MAY, "kept", 12, 12, 3, 1),
        (JUNE, "kept", 12, 12, 3, 1),
    ]
    assert collect_sorted_rows(store.raw(APARTMENT_TYPES_SOURCE.name)) == sorted(
        RETAINED_ROWS
    )
    assert (
        len(list(Path(store.path(APARTMENT_TYPES_SOURCE.name)).rglob("*.parquet"))) == 2
    )
    mtimes_before = get_file_mtimes(store.folder)
    assert (
        collect_sorted_rows(
            expire_and_compact_store(spark, store), "files_before", "files_after"
        )
        == [(1, 1)] * 2
    )
    assert get_file_mtimes(store.folder) == mtimes_before
    with pytest.raises(ValueError, match="does not lie in"):
        store.discard([f"{store.folder}/../elsewhere"])


def test_external_store_lists_obsolete_files_without_deleting_them(spark, tmp_path):
    mtimes_before = get_file_mtimes(
        populate_store(ExtractStore(spark, str(tmp_path))).folder
    )
    assert main(["tidy", str(tmp_path)], spark) == 0

    store = ExtractStore(spark, str(tmp_path))
    assert store.stamps(APARTMENT_TYPES_SOURCE.name) == [MAY, JUNE]
    assert collect_sorted_rows(store.raw(APARTMENT_TYPES_SOURCE.name)) == sorted(
        RETAINED_ROWS
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    obsolete_paths = [
        line
        for manifest in tmp_path.glob(f"{DISCARDED}/*.txt")
        for line in manifest.read_text().splitlines()
    ]
    assert sorted(obsolete_paths) == sorted(
        f"file:{path}" for path in mtimes_before if path.suffix == ".parquet"
    )

    store.put(
        APARTMENT_TYPES_SOURCE.name,
        create_literal_df(
            spark, [(9, "corrected", JUNE)], APARTMENT_TYPES_SOURCE.stored_schema
        ),
    )
    assert collect_sorted_rows(store.current(APARTMENT_TYPES_SOURCE.name)) == [
        (9, "corrected")
    ]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, monkeypatch):
    store = populate_store(ScratchStore(spark))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "create_marker", lambda *args: 1 / 0)
        expire_and_compact_store(spark, store)
    after_failure_df = ExtractStore(spark, store.folder).raw(
        APARTMENT_TYPES_SOURCE.name
    )
    assert collect_sorted_rows(
        after_failure_df.filter("description IS NULL")
    ) == sorted(RETAINED_ROWS)

    extract_bytes = sum(
        HadoopFileSystem(spark)
        .data_files(store.extract_folder(APARTMENT_TYPES_SOURCE.name, JUNE).current())
        .values()
    )
    report_df = expire_and_compact_store(
        spark, store, file_bytes=extract_bytes * 2 // 3
    )
    assert collect_sorted_rows(
        report_df, SNAPSHOT_TS_COLUMN, "rows_after", "files_after"
    )[1:] == [(MAY, 12, 2), (JUNE, 12, 2)]
