"""The extract store: all raw extracts received, stored as one Parquet table per source.

An *extract* is a full snapshot of a source table, tagged with its snapshot timestamp. It may
contain duplicate rows. The *current* rows of a table are its latest extract after deduplication,
and the *live* rows are the current rows that are not cancelled. The mobile-money statement is an
incremental feed rather than a series of snapshots, so all of its lines are current.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.functions.cells import parse_with_rejects, typed
from rentmart.functions.dates import (
    is_time_in,
    moments,
    parse_time,
    format_partition_name,
)
from rentmart.functions.text import equals_normalized
from rentmart.operators.frames import create_literal_df
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.scratch import scratch_folder, scratch_path, stored_at
from rentmart.sinks.versions import VersionedFolder, get_current_partitions

log = logging.getLogger(__name__)

DISCARDED = "_discarded"


def is_live() -> Column:
    """Return a predicate that excludes only explicitly cancelled rows."""
    return ~equals_normalized("status", "cancelled")


class ExtractStore:
    """Reads and writes the tables in ``folder``, each a file or folder named ``<table>.parquet``.

    For a table partitioned by snapshot timestamp, as written by ``put``, extracts are discovered
    from the partition names and a job reads only those it needs. For an unpartitioned table, they
    are discovered by scanning the timestamp column and selected with a filter.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._opened: dict[str, DataFrame] = {}
        self._stamps: dict[str, list[datetime]] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Return the raw rows of all extracts, as of this store's first read of the table."""
        if name not in self._opened:
            reader = self.spark.read.schema(SOURCES[name].stored_schema)
            if paths := self._partitions(name).values():
                self._opened[name] = reader.option("basePath", self.path(name)).parquet(
                    *paths
                )
            else:
                self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def stamps(self, name: str) -> list[datetime]:
        """Return a table's snapshot timestamps in ascending order."""
        return self.stamps_by_table([name])[name]

    def stamps_by_table(self, names: Iterable[str]) -> dict[str, list[datetime]]:
        """Return and cache each table's snapshot timestamps, running at most one Spark job."""
        names = list(names)
        discovered = {
            name: [*self._partitions(name)]
            for name in names
            if name not in self._stamps
        }
        if unpartitioned := [
            name for name, timestamps in discovered.items() if not timestamps
        ]:
            for name, snapshot_ts, _ in self._scan_for_extracts(
                unpartitioned
            ).collect():
                discovered[name].append(snapshot_ts)
        self._stamps |= {
            name: sorted(timestamps) for name, timestamps in discovered.items()
        }
        return {name: self._stamps[name] for name in names}

    def newest_stamp(self, name: str) -> Column:
        """Return a table's latest snapshot timestamp, or null if it has no extracts."""
        return F.array_max(moments(self.stamps(name)[-1:]))

    def report_date(self, name: str) -> Column:
        """Return the date of the latest extract, which reports use instead of the current date."""
        return self.newest_stamp(name).cast("date")

    def extracts(self, name: str, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the raw rows of the given extracts, including duplicates."""
        return self.raw(name).filter(is_time_in(SNAPSHOT_TS_COLUMN, timestamps))

    def extract(self, name: str, snapshot_ts: datetime) -> DataFrame:
        """Return the raw rows of one extract, deduplicated by id."""
        return deduplicate_by_key(self.extracts(name, [snapshot_ts]), ["id"])

    def newest(self, name: str) -> DataFrame:
        """Return the raw rows of the latest extract, including duplicates."""
        if not SOURCES[name].is_extracted:
            return self.raw(name)
        return self.extracts(name, self.stamps(name)[-1:])

    def typed_history(self, name: str) -> DataFrame:
        """Return the typed rows of all extracts with their timestamps, including duplicates."""
        return typed(self.raw(name), SOURCES[name])

    def typed_newest(self, name: str) -> DataFrame:
        """Return the typed rows of the latest extract, for queries unaffected by duplicates."""
        table = SOURCES[name]
        return typed(self.newest(name).drop(table.stamp), table)

    def checked_newest(self, name: str) -> DataFrame:
        """Return the ``typed_newest`` rows with the raw text of values that failed to parse."""
        return parse_with_rejects(self.newest(name), SOURCES[name])

    def current(self, name: str, condition: Column | None = None) -> DataFrame:
        """Return the typed current rows, applying ``condition`` before the deduplication shuffle."""
        df = self.typed_newest(name)
        df = df if condition is None else df.filter(condition)
        return deduplicate_by_key(df, [SOURCES[name].key.name])

    def live(self, name: str, condition: Column | None = None) -> DataFrame:
        """Return the typed current rows that are not cancelled."""
        return self.current(
            name, is_live() if condition is None else is_live() & condition
        )

    def put(self, name: str, extracts_df: DataFrame) -> None:
        """Store raw rows as one partition per stamp, replacing just the extracts among them."""
        writer = extracts_df.write.partitionBy(SOURCES[name].stamp).mode("overwrite")
        with self._changing(name) as folder:
            writer.option("partitionOverwriteMode", "dynamic").parquet(folder)

    def put_empty(self, name: str, snapshot_ts: datetime) -> None:
        """Write an empty extract, since ``put`` cannot create a partition without rows."""
        empty_df = create_literal_df(self.spark, [], SOURCES[name].raw_schema)
        with self._changing(name) as folder:
            empty_df.write.mode("overwrite").parquet(
                f"{folder}/{format_partition_name(SNAPSHOT_TS_COLUMN, snapshot_ts)}"
            )

    def newest_files(self, name: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of each file in the latest extract."""
        partitions = self._partitions(name)
        return self._files.signature(
            partitions[max(partitions)] if partitions else self.path(name)
        )

    def partitioned_tables(self) -> list[str]:
        """Return the names of all tables partitioned by snapshot timestamp."""
        entries = self._files.names(self.folder, "*.parquet")
        return list(
            filter(
                self._partitions, (entry.removesuffix(".parquet") for entry in entries)
            )
        )

    def extract_folder(self, name: str, snapshot_ts: datetime) -> VersionedFolder:
        """Return an extract's partition folder. Call ``look_again`` after modifying its files."""
        return VersionedFolder(
            self._files,
            f"{self.path(name)}/{format_partition_name(SNAPSHOT_TS_COLUMN, snapshot_ts)}",
        )

    def look_again(self) -> None:
        """Invalidate the cached file listings and snapshot timestamps."""
        self._opened.clear()
        self._stamps.clear()

    def discard(self, paths: Sequence[str]) -> None:
        """Write a manifest of obsolete files under ``_discarded``, so the owner can delete them."""
        if paths:
            manifest_path = f"{self.folder}/{DISCARDED}/{uuid4().hex}.txt"
            self._files.create_text(
                manifest_path, "".join(f"{path}\n" for path in paths)
            )
            log.info(
                "%d files can be deleted; they are listed in %s",
                len(paths),
                manifest_path,
            )

    @contextmanager
    def _changing(self, name: str) -> Iterator[str]:
        folder = self.path(name)
        partition_prefix = f"{SOURCES[name].stamp}="
        if not all(
            entry.startswith(partition_prefix) for entry in self._files.names(folder)
        ):
            raise ValueError(
                f"{folder} must have one partition per stamp to be written to"
            )
        yield folder
        self._opened.pop(name, None)
        self._stamps.pop(name, None)

    def _scan_for_extracts(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{SNAPSHOT_TS_COLUMN} timestamp_ntz")
        timestamps_df = reader.parquet(*map(self.path, names), recursiveFileLookup=True)
        if len(names) == 1:
            return timestamps_df.groupBy(F.lit(names[0]), SNAPSHOT_TS_COLUMN).count()
        per_file_df = timestamps_df.selectExpr(
            "input_file_name() AS file_path", SNAPSHOT_TS_COLUMN
        ).distinct()
        table_name = F.regexp_extract(
            "file_path", rf".*/({'|'.join(names)})\.parquet(/|$)", 1
        )
        # Spark would collapse a second distinct into the first and evaluate the regex on every row.
        return per_file_df.groupBy(table_name, SNAPSHOT_TS_COLUMN).count()

    def _partitions(self, name: str) -> dict[datetime, str]:
        partitions = get_current_partitions(
            self._files, self.path(name), SNAPSHOT_TS_COLUMN
        )
        return {
            parse_time(unquote(entry.partition("=")[2])): path
            for entry, path in partitions.items()
        }


class ScratchStore(ExtractStore):
    """A new store in scratch space. It owns all its files, so ``discard`` deletes them directly."""

    def __init__(self, spark: SparkSession) -> None:
        self._own_folder = scratch_folder(spark, "store")
        super().__init__(spark, self._own_folder.path)

    def discard(self, paths: Sequence[str]) -> None:
        for path in paths:
            self._own_folder.remove_file(path)


class SharedStore(ExtractStore):
    """A store that caches current rows across jobs. The extracts must not change while in use.

    Casting and deduplication dominate the cost of most reports. This store does both on first
    access and materializes the result in scratch space for later jobs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._kept_in = scratch_path(spark, "current")
        self._kept: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in SOURCES}

    def current(self, name: str, condition: Column | None = None) -> DataFrame:
        with self._locks[name]:
            if name not in self._kept:
                self._kept[name] = stored_at(
                    super().current(name), f"{self._kept_in}/{name}"
                )
        return (
            self._kept[name]
            if condition is None
            else self._kept[name].filter(condition)
        )


StoreOrPath = ExtractStore | str


def open_store(spark: SparkSession, store: StoreOrPath) -> ExtractStore:
    """Return the given store, or open one at the given path."""
    return store if isinstance(store, ExtractStore) else ExtractStore(spark, store)
