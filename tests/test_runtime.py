"""Tests for scratch storage and parallel job execution."""

from __future__ import annotations

from pathlib import Path

import pytest

from rentmart.runtime import scratch
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests.support.comparison import get_file_mtimes


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    (shared_dir / "of-another-application").touch()
    outer_df = materialize(spark.range(3))
    mtimes_before = get_file_mtimes(shared_dir)

    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        parallel_map(spark, lambda size: materialize(spark.range(size)), [1, 2])
        assert get_file_mtimes(shared_dir).keys() > mtimes_before.keys()
        raise ZeroDivisionError

    assert get_file_mtimes(shared_dir) == mtimes_before
    assert outer_df.count() == 3


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.rentmart.neverSet")
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch_path(spark, "rows")


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [30, 1, 2]) == [
        30,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0, 2])


def test_create_text_does_not_overwrite_existing_marker(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    marker_path = f"{tmp_path}/done/marker"
    fs.create_text(marker_path, "first")
    with pytest.raises(FileExistsError):
        fs.create_text(marker_path, "second")
    assert fs.read_text(marker_path) == "first"
    assert fs.names(f"{tmp_path}/done") == ["marker"]
