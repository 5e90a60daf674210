"""Extract store maintenance: expire old extracts and compact the retained ones."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentmart.catalog import SNAPSHOT_TS_COLUMN
from rentmart.operators.frames import create_literal_df
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

RETENTION_DAYS = 7
TARGET_FILE_BYTES = 128 * 1024**2

_REPORT_SCHEMA = (
    f"table_name string, {SNAPSHOT_TS_COLUMN} timestamp_ntz, outcome string, rows_before bigint,"
    " rows_after bigint, files_before bigint, files_after bigint"
)


@dataclass(frozen=True)
class _ExtractStats:
    rows: int = 0
    files: dict[str, int] = field(default_factory=dict)


def get_retained_timestamps(
    timestamps: Collection[datetime], retention_days: int
) -> set[datetime]:
    """Return the timestamps within ``retention_days`` of the latest, plus each month's last."""
    latest_by_month = {(ts.year, ts.month): ts for ts in sorted(timestamps)}
    latest_date = max(timestamps, default=datetime.min).date()
    recent = (
        ts for ts in timestamps if (latest_date - ts.date()).days < retention_days
    )
    return {*latest_by_month.values(), *recent}


def expire_and_compact_store(
    spark: SparkSession,
    store: StoreOrPath,
    retention_days: int = RETENTION_DAYS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Expire or compact every extract of the tables partitioned by snapshot timestamp.

    Each extract is updated atomically, and a compaction is committed only after its row count is
    verified. An interrupted run therefore neither loses nor duplicates rows, and a repeat run is a
    no-op. Obsolete files are passed to the store's ``discard``. Returns each extract's row and file
    counts before and after.
    """
    store = open_store(spark, store)

    def iter_extracts() -> Iterable[tuple[str, datetime, bool]]:
        for name in store.partitioned_tables():
            retained = get_retained_timestamps(store.stamps(name), retention_days)
            yield from ((name, ts, ts in retained) for ts in store.stamps(name))

    report_rows = parallel_map(
        spark,
        lambda extract: _expire_or_compact_extract(store, *extract, file_bytes),
        list(iter_extracts()),
    )
    store.look_again()
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def _expire_or_compact_extract(
    store: ExtractStore,
    name: str,
    snapshot_ts: datetime,
    is_retained: bool,
    file_bytes: int,
) -> tuple:
    spark = store.spark
    folder = store.extract_folder(name, snapshot_ts)
    source_path = folder.current()
    before = after = _content(spark, source_path)
    target_file_count = max(1, math.ceil(sum(before.files.values()) / file_bytes))
    if not is_retained:
        folder.retire()
        after = _ExtractStats()
    elif len(before.files) > target_file_count and not folder.is_published():
        with folder.new_version() as compacted_path:
            spark.read.parquet(source_path).coalesce(target_file_count).write.parquet(
                compacted_path
            )
            after = _content(spark, compacted_path)
            if after.rows != before.rows:
                raise OSError(
                    f"{compacted_path} has {after.rows} rows where {source_path} has {before.rows}"
                )
    store.discard(sorted(before.files.keys() - after.files.keys()))
    outcome = "kept" if is_retained else "expired"
    return (
        name,
        snapshot_ts,
        outcome,
        before.rows,
        after.rows,
        len(before.files),
        len(after.files),
    )


def _content(spark: SparkSession, folder: str | None) -> _ExtractStats:
    if folder is None:
        return _ExtractStats()
    row_count = spark.read.schema("id bigint").parquet(folder).count()
    return _ExtractStats(row_count, HadoopFileSystem(spark).data_files(folder))
