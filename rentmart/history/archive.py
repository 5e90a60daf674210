"""A deduplicated archive of full extracts, from which any extract can be restored.

It has two tables. ``contents`` holds each distinct row version, keyed by id and digest. ``runs``
holds validity intervals: the ranges of consecutive extracts that contain each version. Extracts
are compared by digest, so row contents are only shuffled or written for new versions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES, SNAPSHOT_TS_COLUMN, SourceTable
from rentmart.functions.dates import explode_range, time_literal, moments
from rentmart.functions.identifiers import hash_row
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import semi_join
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import materialize
from rentmart.sinks.increments import TOMBSTONE_COL, BatchLog, ExtractTable
from rentmart.sources.headers import ExtractError
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

_VERSION_KEY = ["id", "digest"]
_RUN_SCHEMA = "id bigint, digest binary, stored_at timestamp_ntz, gone_at timestamp_ntz"


class ExtractArchive:
    """The archive of one source table, stored in ``<root>/<table name>``."""

    def __init__(self, spark: SparkSession, root: str, table: SourceTable) -> None:
        table_path = f"{root.rstrip('/')}/{table.name}"
        self.table = table
        self._contents = BatchLog(
            spark, f"{table_path}/contents", f"{table.raw_schema}, digest binary"
        )
        self._runs = ExtractTable(
            spark, f"{table_path}/runs", _RUN_SCHEMA, [*_VERSION_KEY, "stored_at"]
        )

    def stamps(self) -> list[datetime]:
        """Return the timestamps of the archived extracts, oldest first."""
        return self._runs.stamps()

    def add(self, store: ExtractStore, timestamps: Collection[datetime]) -> None:
        """Archive the extracts at ``timestamps`` that are not yet archived, including backfills.

        No other extract is read. Runs are written last, so a failure leaves the archive unchanged.
        """
        archived_timestamps = self.stamps()
        new_timestamps = sorted(set(timestamps) - set(archived_timestamps))
        if not new_timestamps:
            return
        hashed_df = store.extracts(self.table.name, new_timestamps).withColumn(
            "digest", self._digest()
        )
        occurrences = materialize(
            hashed_df.select(*_VERSION_KEY, SNAPSHOT_TS_COLUMN).distinct(), "sightings"
        )
        batches = self._contents.batches()
        if batches:
            new_version_keys = occurrences.select(*_VERSION_KEY).join(
                self._contents.read(), _VERSION_KEY, "left_anti"
            )
            hashed_df = semi_join(
                hashed_df, materialize(new_version_keys, "new-versions")
            )
        self._contents.append(
            max(batches, default=0) + 1, deduplicate_by_key(hashed_df, _VERSION_KEY)
        )
        self._runs.apply(
            new_timestamps,
            _compute_changed_runs(
                self._runs.read(), occurrences, archived_timestamps, new_timestamps
            ),
        )

    def entries(self, condition: Column | None = None) -> DataFrame:
        """Return one raw row per run, valid from ``stored_at`` until ``gone_at`` (null if open)."""
        runs = (
            self._runs.read()
            if condition is None
            else self._runs.read().filter(condition)
        )
        return self._contents.read().join(runs, _VERSION_KEY).drop("digest")

    def restore(self, snapshot_ts: datetime) -> DataFrame:
        """Restore the deduplicated raw rows of one extract."""
        if snapshot_ts not in self.stamps():
            raise ExtractError(
                f"{self.table.name}: no extract of {snapshot_ts} is archived"
            )
        as_of = time_literal(snapshot_ts)
        gone_at = F.col("gone_at")
        is_in_snapshot = (F.col("stored_at") <= as_of) & (
            gone_at.isNull() | (gone_at > as_of)
        )
        return self.entries(is_in_snapshot).select(
            *self.table.raw_names, as_of.alias(SNAPSHOT_TS_COLUMN)
        )

    def restore_all(self) -> DataFrame:
        """Restore the raw rows of all extracts, each with the ``stored_at`` of its run."""
        timestamps = self.stamps()
        return (
            self.entries()
            .withColumn("place", explode_range(*_get_run_bounds(timestamps)))
            .select(
                *self.table.raw_names,
                moments(timestamps)[F.col("place")].alias(SNAPSHOT_TS_COLUMN),
                "stored_at",
            )
        )

    def differences(self, store: ExtractStore) -> DataFrame:
        """Return the snapshot timestamp and id of rows that differ between archive and store."""
        timestamps = store.stamps(self.table.name)
        restored_df = self.restore_all().filter(
            F.array_contains(moments(timestamps), F.col(SNAPSHOT_TS_COLUMN))
        )
        digest_dfs = (
            df.select(
                SNAPSHOT_TS_COLUMN,
                "id",
                self._digest().alias("digest"),
                F.lit(restored_flag).alias("restored"),
            )
            for restored_flag, df in enumerate(
                (store.raw(self.table.name), restored_df)
            )
        )
        return (
            union_by_name(digest_dfs)
            .groupBy(SNAPSHOT_TS_COLUMN, *_VERSION_KEY)
            .agg(F.expr("sum(restored) = 1 AND min(restored) = 0 AS agrees"))
            .filter("NOT agrees")
            .select(SNAPSHOT_TS_COLUMN, "id")
        )

    def _digest(self) -> Column:
        return hash_row(self.table.raw_names[1:])


def archive_store(
    spark: SparkSession, store: StoreOrPath, root: str
) -> list[ExtractArchive]:
    """Add a store's new extracts to the archive under ``root``, and verify all of its extracts.

    Raises ``ExtractError`` if a restored extract differs, e.g. after a correction in the store.
    """
    store = open_store(spark, store)
    timestamps_by_table = store.stamps_by_table(
        table.name for table in EXTRACTED_SOURCES
    )

    def archive_table(table: SourceTable) -> ExtractArchive:
        archive = ExtractArchive(spark, root, table)
        archive.add(store, timestamps_by_table[table.name])
        if (
            first_mismatch_ts := archive.differences(store)
            .agg(F.min(SNAPSHOT_TS_COLUMN))
            .first()[0]
        ):
            raise ExtractError(
                f"{table.name}: the extract of {first_mismatch_ts} differs from its archive"
            )
        return archive

    return parallel_map(spark, archive_table, EXTRACTED_SOURCES)


def _get_run_bounds(timeline: Sequence[datetime]) -> tuple[Column, Column]:
    """Return the zero-based timeline indices of a run's first and last extracts."""
    start_index, stop_index = (
        F.array_position(moments(timeline), F.col(column)) - 1
        for column in ("stored_at", "gone_at")
    )
    return start_index.cast("int"), (
        F.coalesce(stop_index, F.lit(len(timeline))) - 1
    ).cast("int")


def _compute_changed_runs(
    runs: DataFrame,
    occurrences: DataFrame,
    archived_timestamps: Sequence[datetime],
    new_timestamps: Sequence[datetime],
) -> DataFrame:
    """Compute upserts and tombstones for runs that the new extracts open, close, split or extend.

    Stored runs are split at each new extract, and each new occurrence becomes an interval of length
    one. Adjacent intervals of the same version are then merged (gaps and islands).
    """
    timeline = sorted([*archived_timestamps, *new_timestamps])
    segments = groupby(
        range(len(timeline)), lambda index: timeline[index] in new_timestamps
    )
    archived_segments = [list(indices) for is_new, indices in segments if not is_new]
    segment_bounds = F.lit(
        [[indices[0], indices[-1]] for indices in archived_segments]
    ).cast("array<array<int>>")
    first_index, last_index = _get_run_bounds(timeline)
    stored_intervals = runs.withColumn(
        "stretch", F.explode(segment_bounds)
    ).withColumns(
        {
            "first": F.greatest(first_index, F.col("stretch")[0]),
            "last": F.least(last_index, F.col("stretch")[1]),
        }
    )
    snapshot_index = (
        F.array_position(moments(timeline), F.col(SNAPSHOT_TS_COLUMN)) - 1
    ).cast("int")
    new_intervals = occurrences.withColumns(
        {"first": snapshot_index, "last": snapshot_index}
    )

    version_window = Window.partitionBy(*_VERSION_KEY).orderBy("first")
    merged_runs = (
        union_by_name([stored_intervals.filter("first <= last"), new_intervals])
        .withColumn(
            "after_gap", F.col("first") > F.lag("last").over(version_window) + 1
        )
        .withColumn("run", F.count_if("after_gap").over(version_window))
        .groupBy(*_VERSION_KEY, "run")
        .agg(
            F.get(moments(timeline), F.min("first")).alias("stored_at"),
            F.get(moments(timeline), F.max("last") + 1).alias("gone_at"),
            F.max("stored_at").alias("was_stored_at"),
            F.max("gone_at").alias("was_gone_at"),
        )
        .filter("NOT (stored_at <=> was_stored_at AND gone_at <=> was_gone_at)")
    )
    # A run that now starts earlier gets a new key, so emit a tombstone for its old key.
    stack_expr = "stack(2, stored_at, false, IF(stored_at < was_stored_at, was_stored_at, NULL), true)"
    changes = merged_runs.selectExpr(
        *_VERSION_KEY, "gone_at", f"{stack_expr} AS (stored_at, {TOMBSTONE_COL})"
    )
    return changes.filter("stored_at IS NOT NULL")
