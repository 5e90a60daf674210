"""Cell-level checks on the extracts: null profiling and values that fail to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import (
    EXTRACTED_SOURCES,
    SOURCES,
    SNAPSHOT_TS_COLUMN,
    FieldType,
    SourceTable,
)
from rentmart.operators.frames import union_by_name
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.plans.controls import REJECTS_TABLE, rejects_of
from rentmart.runtime.parallel import parallel_map
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store

# Values with more bytes than this are shuffled as their SHA-256 digest.
_MAX_SHUFFLED_LENGTH = 64


def typed_rejects(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Write ``typed_<table>`` for every table with amounts, dates or numbers, plus a rejects table.

    A value that fails to parse is null in its typed table, with the raw text preserved in
    ``unread_<column>``, and produces one row in the returned ``typed_rejects``.
    """
    store, warehouse = open_store(spark, store), open_warehouse(spark, warehouse)
    table_names = [table.name for table in SOURCES.values() if table.parsed_fields]
    store.stamps_by_table(name for name in table_names if SOURCES[name].is_extracted)

    def publish_typed_table(name: str) -> DataFrame:
        deduplicated_df = deduplicate_by_key(
            store.checked_newest(name), [SOURCES[name].key.name]
        )
        return warehouse.publish(f"typed_{name}", deduplicated_df)

    typed_dfs = dict(
        zip(table_names, parallel_map(spark, publish_typed_table, table_names))
    )
    return warehouse.publish(f"typed_{REJECTS_TABLE}", rejects_of(typed_dfs))


def null_profile(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return row, null, blank and exact distinct counts and the max length per column and extract.

    Each table is scanned once. Equal values are pre-aggregated before the shuffle, and each value
    carries an integer column index instead of its table and column names.
    """
    store = open_store(spark, store)
    columns = [
        (table, column) for table in EXTRACTED_SOURCES for column in table.fields
    ]

    def unpivot_table(table: SourceTable) -> DataFrame:
        stack_args = ", ".join(
            f"{columns.index((table, column))}, CAST({column.raw_name} AS string)"
            for column in table.fields
        )
        return store.raw(table.name).selectExpr(
            SNAPSHOT_TS_COLUMN,
            f"stack({len(table.fields)}, {stack_args}) AS (column_no, value)",
        )

    # Compute the length of long values before grouping, and of short ones once per distinct value.
    long_length_sql = (
        f"IF(octet_length(value) > {_MAX_SHUFFLED_LENGTH}, length(value), NULL)"
    )
    value_or_hash_sql = (
        "IF(long_length IS NULL, value, IF(trim(value) = '', '', sha2(value, 256)))"
    )
    value_counts_df = (
        union_by_name(map(unpivot_table, EXTRACTED_SOURCES))
        .withColumn("long_length", F.expr(long_length_sql))
        .groupBy(
            "column_no",
            SNAPSHOT_TS_COLUMN,
            "long_length",
            F.expr(value_or_hash_sql).alias("value"),
        )
        .agg(F.count("*").alias("cells"))
    )
    profile_df = value_counts_df.groupBy("column_no", SNAPSHOT_TS_COLUMN).agg(
        F.sum("cells").alias("row_count"),
        F.expr("sum(IF(value IS NULL, cells, 0)) AS null_count"),
        F.expr("sum(IF(trim(value) = '', cells, 0)) AS blank_count"),
        F.count("value").alias("distinct_count"),
        F.expr("max(coalesce(long_length, length(value))) AS max_length"),
    )
    metadata_sql = ", ".join(
        f"named_struct('table_name', '{table.name}', 'column_name', '{column.raw_name}',"
        f" 'is_text', {column.kind is not FieldType.ID})"
        for table, column in columns
    )
    return profile_df.withColumn(
        "about", F.expr(f"array({metadata_sql})[column_no]")
    ).selectExpr(
        "about.table_name",
        SNAPSHOT_TS_COLUMN,
        "about.column_name",
        "row_count",
        "null_count",
        "blank_count",
        "distinct_count",
        "IF(about.is_text, max_length, NULL) AS max_length",
    )
