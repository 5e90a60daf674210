"""Base classes for streaming tables: query lifecycle, exactly-once writes and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentmart.sinks.increments import BatchLog, KeyedTable
from rentmart.streaming.arrivals import DeduplicatedLog


class StreamingTable(ABC):
    """A persisted table maintained by a streaming query.

    The data and the checkpoint are both stored in ``folder``, so a new instance on the same folder
    resumes where the previous one stopped. Spark replays a batch after a failure; the table skips
    batches it has already committed, which gives exactly-once semantics.
    """

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = self.open_table(f"{self.folder}/rows")

    def open_table(self, folder: str) -> KeyedTable | BatchLog:
        """Open the backing table. The default upserts each batch by key."""
        return KeyedTable(self.spark, folder, self.schema, self.key)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. ``table`` must be written last, since that commits the batch."""

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.holds(batch_id):
            self.store(batch_df, batch_id)


class FeedTable(StreamingTable):
    """A streaming table that deduplicates mobile-money feed lines across overlapping downloads.

    ``prepare`` must return ``mpesa_id``, ``day`` and the columns of ``line_schema``.
    """

    line_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"mpesa_id string, day date, {self.line_schema}"
        self._lines = DeduplicatedLog(
            spark, f"{self.folder}/lines", schema, ["mpesa_id"]
        )

    @abstractmethod
    def changes(self, lines_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch of previously unseen lines."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, self.changes(self._lines.add(batch_id, batch_df)))
