"""Incremental Parquet tables written in numbered batches, for merges and streaming.

Each batch is written to its own folder and is visible only once its commit marker exists. An
interrupted job therefore leaves the previous state readable, and a replayed batch is stored only
once. The cost of a batch scales with its own size, not the table's.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentmart.operators.frames import create_literal_df
from rentmart.operators.joins import semi_join
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.runtime.files import HadoopFileSystem

TOMBSTONE_COL = "_removed"
_BATCH_COL = "_batch"
_SNAPSHOT_SUFFIX = ".whole"


class OutOfOrderError(ValueError):
    """Raised when a table that must be built in order receives data older than its last commit."""


class BatchLog:
    """An append-only table. Requires increasing batch ids and a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder.rstrip("/")
        self._schema = schema
        self._struct = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the active batch ids: the latest full snapshot and all batches after it."""
        markers = self._markers()
        start = max(
            (i for i, name in enumerate(markers) if name.endswith(_SNAPSHOT_SUFFIX)),
            default=0,
        )
        return [int(name.removesuffix(_SNAPSHOT_SUFFIX)) for name in markers[start:]]

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return f"{batch_id:020}" in (
            name.removesuffix(_SNAPSHOT_SUFFIX) for name in self._markers()
        )

    def append(
        self, batch_id: int, df: DataFrame, whole: bool = False, note: str = ""
    ) -> None:
        """Write and commit a batch unless it is already committed.

        If ``whole`` is true, the batch is a full snapshot that supersedes all earlier batches.
        """
        if batch_id <= max(self.batches(), default=-1):
            if self.holds(batch_id):
                return
            raise OutOfOrderError(f"{self._folder} has later batches than {batch_id}")
        df.to(self._struct).write.mode("overwrite").parquet(self._path(batch_id))
        marker_path = f"{self._folder}/_committed/{batch_id:020}{_SNAPSHOT_SUFFIX if whole else ''}"
        self._files.create_text(marker_path, note)

    def last_note(self) -> str:
        """Return the note that was committed atomically with the latest batch."""
        markers = self._markers()
        return (
            self._files.read_text(f"{self._folder}/_committed/{markers[-1]}")
            if markers
            else ""
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all active batches by default."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        return sum(self._files.data_files(self._path(batch_id)).values())

    def _markers(self) -> list[str]:
        return self._files.names(f"{self._folder}/_committed")

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:020}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Reads return each key's row from the latest batch that contains it. Every ``tidy_every`` batches
    the table is compacted if the deltas together are at least as large as the base batch. This
    keeps reads cheap without rewriting a large table for a few small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        tidy_every: int = 16,
    ) -> None:
        self._log = BatchLog(
            spark, folder, f"{schema}, {TOMBSTONE_COL} boolean, {_BATCH_COL} bigint"
        )
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._tidy_every = tidy_every

    def is_empty(self) -> bool:
        """Return whether no batch has been committed yet."""
        return not self._log.batches()

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return self._log.holds(batch_id)

    def read(
        self, predicate: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``predicate`` and a DataFrame of ``keys``.

        Both filters are applied in the scan, before batches are merged. If the predicate matches a
        row, it must also match every later version of the same key.
        """
        batch_ids = self._log.batches()
        df = self._log.read(batch_ids)
        df = df if predicate is None else df.filter(predicate)
        df = df if keys is None else semi_join(df, keys)
        return self._surviving(df, len(batch_ids)).select(*self._columns)

    def upsert(self, batch_id: int, changes_df: DataFrame, note: str = "") -> None:
        """Upsert one row per key. A row whose ``TOMBSTONE_COL`` is true deletes its key.

        Duplicate rows are allowed in every batch except the first.
        """
        if TOMBSTONE_COL not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COL, F.lit(False))
        changes_df = changes_df.select(
            *self._columns,
            TOMBSTONE_COL,
            F.lit(batch_id).cast("bigint").alias(_BATCH_COL),
        )
        batch_ids = self._log.batches()
        if self._is_worth_rewriting(batch_ids):
            combined_df = self._log.read(batch_ids).unionByName(changes_df)
            self._log.append(
                batch_id, self._surviving(combined_df, len(batch_ids) + 1), True, note
            )
        else:
            self._log.append(batch_id, changes_df, note=note)

    def _is_worth_rewriting(self, batch_ids: list[int]) -> bool:
        if not batch_ids or len(batch_ids) % self._tidy_every:
            return False
        base_size, *delta_sizes = map(self._log.size, batch_ids)
        return sum(delta_sizes) >= base_size

    def _surviving(self, df: DataFrame, batch_count: int) -> DataFrame:
        if batch_count > 1:
            df = deduplicate_by_key(df, self._key, greatest=_BATCH_COL)
        return df.filter(f"{TOMBSTONE_COL} IS NOT TRUE")


class ExtractTable(KeyedTable):
    """A keyed table that is updated from extracts and tracks which ones have been applied."""

    def stamps(self) -> list[datetime]:
        """Return the timestamps of the applied extracts, oldest first."""
        return list(map(datetime.fromisoformat, self._log.last_note().split()))

    def is_next(self, snapshot_ts: datetime) -> bool:
        """Return whether an extract is newer than all applied extracts.

        Raises ``OutOfOrderError`` for an older extract that was never applied.
        """
        applied_timestamps = self.stamps()
        if (
            applied_timestamps
            and snapshot_ts < applied_timestamps[-1]
            and snapshot_ts not in applied_timestamps
        ):
            raise OutOfOrderError(
                f"the extract of {snapshot_ts} arrived after that of {applied_timestamps[-1]} was applied;"
                " build the table again from all extracts in a new folder"
            )
        return snapshot_ts not in applied_timestamps

    def apply(self, timestamps: Sequence[datetime], changes_df: DataFrame) -> None:
        """Upsert the changes from one or more new extracts and record their timestamps."""
        applied_timestamps = sorted({*self.stamps(), *timestamps})
        self.upsert(
            len(applied_timestamps),
            changes_df,
            "\n".join(ts.isoformat() for ts in applied_timestamps),
        )
