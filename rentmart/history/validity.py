"""Slowly changing dimension (SCD) Type 2 history, with a validity period per row version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.functions.amounts import MONEY
from rentmart.functions.cells import typed
from rentmart.functions.dates import time_literal, moments
from rentmart.operators.versions import differs, join_old_and_new, with_previous_version
from rentmart.sinks.increments import ExtractTable
from rentmart.sinks.warehouse import WarehouseLocation, open_folder_warehouse
from rentmart.sources.store import StoreOrPath, open_store

APARTMENT_TRACKED_SCHEMA = f"building_id bigint, apartment_type_id bigint, monthly_rent {MONEY}, deposit {MONEY}"


class VersionHistory:
    """An SCD Type 2 table that tracks the columns in ``tracked_schema`` (DDL) for each ``id``.

    A version stays open while consecutive extracts contain the id with the same values.
    ``valid_to`` is the timestamp of the extract that closed it, or null. A deleted row that
    reappears starts a new version.
    """

    def __init__(self, spark: SparkSession, folder: str, tracked_schema: str) -> None:
        self._tracked = StructType.fromDDL(tracked_schema).names
        schema = (
            f"id bigint, version_no int, {tracked_schema},"
            " valid_from timestamp_ntz, valid_to timestamp_ntz"
        )
        self._stored = ExtractTable(spark, folder, schema, ["id", "version_no"])

    def is_empty(self) -> bool:
        return self._stored.is_empty()

    def read(self) -> DataFrame:
        return self._stored.read().withColumn("is_current", F.col("valid_to").isNull())

    def backfill(self, extracts_df: DataFrame, timestamps: Sequence[datetime]) -> None:
        """Backfill the history in one pass from the extracts at ``timestamps`` (oldest first)."""
        timeline = moments(timestamps)
        position, prev_position = (
            F.array_position(timeline, F.col(f"{side}.{SNAPSHOT_TS_COLUMN}"))
            for side in ("now", "before")
        )
        is_same_version = (position - prev_position).eqNullSafe(1) & ~differs(
            "before", "now", self._tracked
        )
        running_window = Window.partitionBy("id").orderBy(f"now.{SNAPSHOT_TS_COLUMN}")
        versions_df = (
            with_previous_version(
                extracts_df.filter(
                    F.col(SNAPSHOT_TS_COLUMN) <= time_literal(timestamps[-1])
                ),
                ["id"],
                self._tracked,
            )
            .withColumn(
                "version_no",
                F.count_if(~is_same_version).over(running_window).cast("int"),
            )
            .groupBy("id", "version_no", *(f"now.{name}" for name in self._tracked))
            .agg(
                F.min(f"now.{SNAPSHOT_TS_COLUMN}").alias("valid_from"),
                F.get(timeline, F.max(position).cast("int")).alias("valid_to"),
            )
        )
        self._stored.apply(timestamps, versions_df)

    def add(self, extract_df: DataFrame, snapshot_ts: datetime) -> None:
        """Apply one newer extract incrementally, comparing it only with the stored versions.

        Adding an already processed extract is a no-op. Any other extract older than the last one
        applied raises ``OutOfOrderError``.
        """
        if not self._stored.is_next(snapshot_ts):
            return
        history_df = self._stored.read()
        latest_version = F.max_by(
            F.struct(*history_df.columns[1:]), "version_no"
        ).alias("version")
        latest_df = (
            history_df.groupBy("id").agg(latest_version).select("id", "version.*")
        )

        is_open = F.col("old").isNotNull() & F.col("old.valid_to").isNull()
        is_present = F.col("new").isNotNull()
        closed_version = F.col("old").withField("valid_to", time_literal(snapshot_ts))
        new_version = F.struct(
            "id",
            (F.zeroifnull("old.version_no") + 1).alias("version_no"),
            *(f"new.{name}" for name in self._tracked),
            time_literal(snapshot_ts).alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        )
        versions = F.array(
            F.when(is_open, closed_version), F.when(is_present, new_version)
        )
        changes_df = (
            join_old_and_new(latest_df, extract_df.select("id", *self._tracked), "id")
            .filter(~(is_open & is_present) | differs("old", "new", self._tracked))
            .select(F.inline(F.array_compact(versions)))
        )
        self._stored.apply([snapshot_ts], changes_df)


def apartment_version_history(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Update the SCD Type 2 history of each apartment's building, type, rent and deposit.

    The first run backfills the earlier extracts in one batch. After that, each new extract is
    applied incrementally without reading older ones.
    """
    store = open_store(spark, store)
    source_table = SOURCES["apartments"]
    table_path = open_folder_warehouse(spark, warehouse).path("apartment_history")
    history = VersionHistory(spark, table_path, APARTMENT_TRACKED_SCHEMA)
    timestamps = store.stamps(source_table.name)
    if history.is_empty() and len(timestamps) > 1:
        history.backfill(store.typed_history(source_table.name), timestamps[:-1])
        timestamps = timestamps[-1:]
    for snapshot_ts in timestamps:
        history.add(
            typed(store.extract(source_table.name, snapshot_ts), source_table),
            snapshot_ts,
        )
    return history.read().withColumnRenamed("id", "apartment_id")
