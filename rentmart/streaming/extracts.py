"""Streaming tables built from incoming full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SNAPSHOT_TS_COLUMN, SourceTable
from rentmart.functions.cells import typed, build_typed_schema
from rentmart.functions.dates import day_of
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.streaming.arrivals import DeduplicatedLog
from rentmart.streaming.inboxes import read_batch_rows
from rentmart.streaming.tables import StreamingTable


class ExtractHistory(StreamingTable):
    """The typed rows of every extract of a table, deduplicated by snapshot timestamp and id.

    Each batch is checked only against stored rows with matching dates. The stream is therefore
    stateless, late extracts are never dropped, and the history is append-only.
    """

    key = (SNAPSHOT_TS_COLUMN, "id")

    def __init__(self, spark: SparkSession, folder: str, source: SourceTable) -> None:
        self._source = source
        self.schema = f"{SNAPSHOT_TS_COLUMN} timestamp_ntz, snapshot_date date, {build_typed_schema(source)}"
        super().__init__(spark, folder)

    def open_table(self, folder: str) -> DeduplicatedLog:
        return DeduplicatedLog(
            self.spark, folder, self.schema, self.key, "snapshot_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        extracts_df = typed(read_batch_rows(batch_df, self._source), self._source)
        self.table.add(
            batch_id,
            extracts_df.withColumn("snapshot_date", day_of(SNAPSHOT_TS_COLUMN)),
        )


class LatestRows(StreamingTable):
    """The latest version of each row of a table, even when extracts arrive out of order."""

    key = ("id",)

    def __init__(self, spark: SparkSession, folder: str, source: SourceTable) -> None:
        self._source = source
        self.schema = (
            f"{build_typed_schema(source)}, {SNAPSHOT_TS_COLUMN} timestamp_ntz"
        )
        super().__init__(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        extracts_df = typed(read_batch_rows(batch_df, self._source), self._source)
        existing_df = self.table.read().selectExpr(
            "id", f"{SNAPSHOT_TS_COLUMN} AS stored_ts"
        )
        updates_df = (
            deduplicate_by_key(extracts_df, self.key, greatest=SNAPSHOT_TS_COLUMN)
            .join(existing_df, "id", "left")
            .filter(f"stored_ts IS NULL OR {SNAPSHOT_TS_COLUMN} > stored_ts")
        )
        self.table.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        """Return all rows, flagging those missing from the latest extract as ``is_removed``."""
        df = self.table.read()
        return df.withColumn(
            "is_removed",
            F.col(SNAPSHOT_TS_COLUMN) < df.agg(F.max(SNAPSHOT_TS_COLUMN)).scalar(),
        )
