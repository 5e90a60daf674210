"""Detect duplicate keys and orphaned foreign keys before a join drops or fans out their rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES, SOURCES, SourceTable
from rentmart.functions.text import folded
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import semi_join
from rentmart.runtime.scratch import materialize
from rentmart.sources.store import StoreOrPath, open_store

# Tables to check, each mapped to the business key that should be unique in addition to its id.
BUSINESS_KEYS = {
    "apartment_types": None,
    "identification_types": None,
    "buildings": "buildingnumber",
    "apartments": "apartmentnumber",
    "tenants": "tenancyno",
    "invoices": "invoiceno",
    "receipts": "receiptno",
    "exits": "exitno",
}
# Business keys that only need to be unique within each value of another column.
KEY_SCOPES = {"apartmentnumber": "buildingid"}


def fk_orphans(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the foreign keys in current rows that have no current parent, across all relations.

    Foreign keys are deduplicated before the anti join, so a hot key is a single row. The few
    orphans are then joined to the child rows to count them, and to the parent history:
    ``seen_before`` distinguishes a deleted parent from one that never existed.
    """
    store = open_store(spark, store)
    store.stamps_by_table(table.name for table in EXTRACTED_SOURCES)
    fks_by_table = {
        table: [column for column in table.fields if column.parent]
        for table in SOURCES.values()
    }

    def unpivot_foreign_keys(table: SourceTable) -> DataFrame:
        stack_args = ", ".join(
            f"'{fk.raw_name}', '{fk.parent}', {fk.raw_name}"
            for fk in fks_by_table[table]
        )
        return store.newest(table.name).selectExpr(
            f"'{table.name}' AS child_table",
            f"CAST({table.key.raw_name} AS string) AS child",
            f"stack({len(fks_by_table[table])}, {stack_args}) AS (child_column, parent, id)",
        )

    def get_parent_ids(read_table: Callable[[str], DataFrame]) -> DataFrame:
        parent_tables = sorted(
            {fk.parent for fks in fks_by_table.values() for fk in fks}
        )
        return union_by_name(
            read_table(name).selectExpr(f"'{name}' AS parent", "id")
            for name in parent_tables
        )

    join_keys = ["parent", "id"]
    references_df = union_by_name(
        unpivot_foreign_keys(table) for table, fks in fks_by_table.items() if fks
    )
    referenced_ids_df = (
        references_df.filter("id IS NOT NULL").select(*join_keys).distinct()
    )
    orphans_df = materialize(
        referenced_ids_df.join(get_parent_ids(store.newest), join_keys, "left_anti"),
        "orphans",
    )
    deleted_parents_df = (
        semi_join(get_parent_ids(store.raw), orphans_df)
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return (
        semi_join(references_df, orphans_df)
        .groupBy("child_table", "child_column", *join_keys)
        .agg(F.count_distinct("child").alias("row_count"))
        .join(deleted_parents_df, join_keys, "left")
        .selectExpr(
            "child_table",
            "child_column",
            "id AS missing_id",
            "row_count",
            "seen IS NOT NULL AS seen_before",
        )
    )


def key_duplicates(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the duplicate ids and business keys in each table's latest extract.

    An ``id_count`` of 1 means the same record was exported more than once.
    """
    store = open_store(spark, store)
    store.stamps_by_table(BUSINESS_KEYS)

    def unpivot_keys(table_name: str) -> DataFrame:
        stack_args = [F.lit("id"), F.col("id").cast("string")]
        if key_col := BUSINESS_KEYS[table_name]:
            stack_args += [F.lit(key_col), _business_key(key_col)]
        return store.newest(table_name).select(
            F.lit(table_name).alias("table_name"),
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
                "key_name", "key_value"
            ),
            "id",
        )

    return (
        union_by_name(map(unpivot_keys, BUSINESS_KEYS))
        .filter("key_value IS NOT NULL")
        .groupBy("table_name", "key_name", "key_value")
        .agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count"))
        .filter("row_count > 1")
    )


def _business_key(key_col: str) -> Column:
    if key_col not in KEY_SCOPES:
        return folded(key_col)
    return F.concat(
        F.col(KEY_SCOPES[key_col]).cast("string"), F.lit("/"), folded(key_col)
    )
