"""Tests for the extract archive against validity intervals computed sequentially in Python."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby
from random import Random

import pytest

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.cli import main
from rentmart.history.archive import ExtractArchive
from rentmart.sinks.increments import ExtractTable
from rentmart.sources.csv_extracts import read_extract
from rentmart.sources.headers import ExtractError
from rentmart.sources.stamped import format_timestamped_name
from rentmart.sources.store import ExtractStore
from tests.support.comparison import get_file_mtimes, collect_sorted_rows
from tests.support.stores import JUNE, MAY, write_store

TYPES = SOURCES["apartment_types"]
EXTRACT_TIMESTAMPS = [datetime(2025, 1, day, 6, 10, 0, 250_000) for day in range(1, 7)]
ABSENT = "absent"


def make_histories() -> dict[int, list[str | None]]:
    rng = Random(7)
    values = ["8000", "8000.00", "", None, ABSENT]
    return {
        key: rng.choices(values, (6, 1, 1, 1, 2), k=len(EXTRACT_TIMESTAMPS))
        for key in range(150)
    }


def extract(index: int) -> list[tuple]:
    return [
        (k, history[index], EXTRACT_TIMESTAMPS[index])
        for k, history in make_histories().items()
        if history[index] != ABSENT
    ]


def make_store(spark, folder, *indices: int) -> ExtractStore:
    rows = [
        dict(zip(("id", "description", SNAPSHOT_TS_COLUMN), row))
        for i in indices
        for row in extract(i)
    ]
    return ExtractStore(spark, write_store(folder, apartment_types=rows * 2))


@pytest.mark.parametrize(
    "deliveries", [[[3], [5], [0], [4], [1], [2]], [[1, 4], [0, 2, 3, 5]]]
)
def test_merges_validity_intervals_in_any_arrival_order(
    spark, as_on_a_cluster, tmp_path, deliveries
):
    root = str(tmp_path / "archive")
    for indices in deliveries:
        store = make_store(spark, tmp_path / f"delivery{indices[0]}", *indices)
        ExtractArchive(spark, root, TYPES).add(
            store, [EXTRACT_TIMESTAMPS[i] for i in indices]
        )

    expected = []
    end_times = [*EXTRACT_TIMESTAMPS, None]
    for key, history in make_histories().items():
        for value, run in groupby(range(len(EXTRACT_TIMESTAMPS)), history.__getitem__):
            first, *rest = run
            expected += [
                (
                    key,
                    EXTRACT_TIMESTAMPS[first],
                    end_times[first + len(rest) + 1],
                    value,
                )
            ] * (value != ABSENT)
    archive = ExtractArchive(spark, root, TYPES)
    assert (
        collect_sorted_rows(
            archive.entries(), "id", "stored_at", "gone_at", "description"
        )
        == expected
    )
    assert collect_sorted_rows(archive.restore(EXTRACT_TIMESTAMPS[2])) == extract(2)

    full_store = make_store(spark, tmp_path / "all", *range(6))
    mtimes_before = get_file_mtimes(root)
    assert archive.differences(full_store).isEmpty()
    archive.add(full_store, EXTRACT_TIMESTAMPS)
    assert get_file_mtimes(root) == mtimes_before


def test_failed_add_leaves_archive_unchanged(spark, tmp_path, monkeypatch):
    store = make_store(spark, tmp_path, 0, 1, 2)
    archive = ExtractArchive(spark, f"{tmp_path}/a", TYPES)
    archive.add(store, EXTRACT_TIMESTAMPS[:1])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ExtractTable, "apply", lambda *args: 1 / 0)
        archive.add(store, EXTRACT_TIMESTAMPS[1:2])
    assert collect_sorted_rows(archive.restore_all().drop("stored_at")) == extract(0)
    with pytest.raises(ExtractError, match="no extract of 2025-01-02"):
        archive.restore(EXTRACT_TIMESTAMPS[1])

    archive.add(store, EXTRACT_TIMESTAMPS[2:3])
    assert collect_sorted_rows(archive.restore(EXTRACT_TIMESTAMPS[2])) == extract(2)


def test_archive_verification_and_csv_restore(spark, tmp_path):
    root = str(tmp_path / "archive")
    rows = [{"id": 1, "description": "a\nb", SNAPSHOT_TS_COLUMN: MAY}, {"id": 2}]
    store = write_store(tmp_path / "first", apartment_types=rows)
    assert main(["archive", store, root], spark) == 0
    options = ["--table", TYPES.name, "--taken-at", str(MAY)]
    assert main(["restore", root, str(tmp_path), *options], spark) == 0
    restored_df = read_extract(
        spark, str(tmp_path / format_timestamped_name(MAY, TYPES.file_stem)), TYPES
    )
    assert collect_sorted_rows(restored_df) == [(1, "a\nb")]

    corrected_store = ExtractStore(
        spark, write_store(tmp_path / "second", apartment_types=[{"id": 3}])
    )
    assert collect_sorted_rows(
        ExtractArchive(spark, root, TYPES).differences(corrected_store)
    ) == [(JUNE, 2), (JUNE, 3)]
