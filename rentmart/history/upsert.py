"""Upsert successive full extracts into one stored table, with soft deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SourceTable
from rentmart.functions.cells import typed
from rentmart.functions.dates import time_literal
from rentmart.functions.identifiers import hash_row
from rentmart.operators.joins import semi_join
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.operators.versions import join_old_and_new
from rentmart.runtime.scratch import materialize
from rentmart.sinks.increments import ExtractTable
from rentmart.sinks.warehouse import WarehouseLocation, open_folder_warehouse
from rentmart.sources.store import StoreOrPath, open_store

_AUDIT_COLUMNS_SCHEMA = (
    "first_seen timestamp_ntz, last_written timestamp_ntz, is_deleted boolean"
)


class MergedTable:
    """The latest known version of every row in a source table, including deleted rows.

    Values are stored as raw strings, so a row counts as updated exactly when the source changed it.
    A merge compares ids and row hashes, then shuffles and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, folder: str, table: SourceTable) -> None:
        self._table = table
        schema = f"{table.raw_schema}, digest binary, {_AUDIT_COLUMNS_SCHEMA}"
        self._stored = ExtractTable(spark, folder, schema, ["id"])

    def read(self) -> DataFrame:
        """Return the typed rows with ``first_seen``, ``last_written`` and ``is_deleted``."""
        return typed(self._stored.read().drop("digest"), self._table)

    def merge(self, extract_df: DataFrame, snapshot_ts: datetime) -> None:
        """Insert, update, restore and soft-delete rows so that the table reflects a full extract.

        The extract may contain duplicates. Merging an already processed extract is a no-op. Any
        other extract older than the last one merged raises ``OutOfOrderError``.
        """
        if not self._stored.is_next(snapshot_ts):
            return
        source_df = extract_df.select(
            *self._table.raw_names,
            hash_row(self._table.raw_names[1:]).alias("digest"),
            time_literal(snapshot_ts).alias("last_written"),
            F.lit(False).alias("is_deleted"),
        )
        if self._stored.is_empty():
            changes_df = deduplicate_by_key(source_df, ["id"]).withColumn(
                "first_seen", time_literal(snapshot_ts)
            )
        else:
            changes_df = self._changes(source_df)
        self._stored.apply([snapshot_ts], changes_df)

    def _changes(self, source_df: DataFrame) -> DataFrame:
        old_df = self._stored.read().select("id", "digest", "first_seen", "is_deleted")
        new_df = deduplicate_by_key(source_df.select("id", "digest"), ["id"])
        changed_ids_df = materialize(
            join_old_and_new(old_df, new_df, "id")
            .filter("NOT (IF(old.is_deleted, NULL, old.digest) <=> new.digest)")
            .selectExpr("id", "old.first_seen", "new IS NULL AS is_absent"),
            "changed-ids",
        )
        upsert_ids_df = changed_ids_df.filter("NOT is_absent")
        delete_ids_df = changed_ids_df.filter("is_absent")
        upserts_df = (
            deduplicate_by_key(semi_join(source_df, upsert_ids_df.select("id")), ["id"])
            .join(upsert_ids_df.drop("is_absent"), "id")
            .withColumn("first_seen", F.coalesce("first_seen", "last_written"))
        )
        deletes_df = self._stored.read(keys=delete_ids_df.select("id")).withColumn(
            "is_deleted", F.lit(True)
        )
        return upserts_df.unionByName(deletes_df)


def receipts_upsert(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Merge the receipt extracts, one at a time, into ``receipts_merged`` and return that table."""
    store = open_store(spark, store)
    table_path = open_folder_warehouse(spark, warehouse).path("receipts_merged")
    receipts_table = MergedTable(spark, table_path, SOURCES["receipts"])
    for snapshot_ts in store.stamps("receipts"):
        receipts_table.merge(store.extracts("receipts", [snapshot_ts]), snapshot_ts)
    return receipts_table.read().select(
        "id",
        "tenancy_id",
        "receipt_amount",
        "status",
        "first_seen",
        "last_written",
        "is_deleted",
    )
