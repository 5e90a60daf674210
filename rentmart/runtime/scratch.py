"""Scratch space that is accessible to all executors and survives executor loss.

It is located under the shared folder configured in ``spark.checkpoint.dir``. Each application
creates its own subfolder there, and only that subfolder is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentmart.runtime.files import TemporaryFolder
from rentmart.runtime.session import runs_in_one_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_lock = threading.Lock()
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the scratch space."""
    return f"{_get_active_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a scratch folder whose files the caller may delete."""
    return TemporaryFolder(spark, _get_active_folder(spark).path, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside a ``with`` block when the block exits.

    A run of many loads then only needs space for one load at a time. Any data needed afterwards
    must be written to a warehouse before the block exits.
    """
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to the scratch space and read it back.

    The result has no lineage to recompute after executor loss, supports column pruning, and has
    accurate size statistics for Spark to choose a join strategy.
    """
    return stored_at(df, scratch_path(df.sparkSession, label))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_active_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or get_application_folder(spark)


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create the scratch folder that lasts for the lifetime of the application."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir and not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    cache_key = (sc.applicationId, shared_dir)
    with _lock:
        if cache_key not in _application_folders:
            parent = shared_dir or f"file:{Path(tempfile.gettempdir()).as_posix()}"
            _application_folders[cache_key] = TemporaryFolder(spark, parent, "rentmart")
        return _application_folders[cache_key]
