"""Change detection between extracts. Raw text is compared, so formatting changes also count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES, SOURCES, SNAPSHOT_TS_COLUMN, SourceTable
from rentmart.functions.dates import explode_range, moments
from rentmart.functions.identifiers import hash_row
from rentmart.operators.frames import union_by_name
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.operators.versions import (
    differing_columns,
    join_old_and_new,
    with_previous_version,
)
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

# The number of extracts that share one bit mask.
_BLOCK_SIZE = 16


def get_latest_versions(
    store: ExtractStore, table_name: str, *columns: str
) -> DataFrame:
    """Return the latest typed ``columns`` per id, with a summary of the extracts containing it."""
    return (
        store.typed_history(table_name)
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*columns), SNAPSHOT_TS_COLUMN).alias("latest"),
            F.min(SNAPSHOT_TS_COLUMN).alias("first_seen"),
            F.max(SNAPSHOT_TS_COLUMN).alias("last_seen"),
            # The set has one element per extract. A distinct count would need a second shuffle.
            F.size(F.collect_set(SNAPSHOT_TS_COLUMN))
            .cast("bigint")
            .alias("extract_count"),
        )
        .select("id", "latest.*", "first_seen", "last_seen", "extract_count")
        .withColumn("in_newest", F.col("last_seen") == store.newest_stamp(table_name))
    )


def tenant_latest_version(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the latest version of each tenant, including those since deleted from the source."""
    columns = (
        "first_name",
        "other_name",
        "phone_number",
        "status",
        "apartment_id",
        "tenancy_to",
    )
    return get_latest_versions(open_store(spark, store), "tenants", *columns)


def diff_latest_snapshots(store: ExtractStore, table_name: str) -> DataFrame:
    """Classify each id in a table's two latest extracts as added, removed, changed or same."""
    previous_snapshot = store.extracts(table_name, store.stamps(table_name)[-2:-1])
    old_df, new_df = (
        deduplicate_by_key(df.drop(SNAPSHOT_TS_COLUMN), ["id"])
        for df in (previous_snapshot, store.newest(table_name))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("columns") != "", "changed")
        .otherwise("same")
    )
    return (
        join_old_and_new(old_df, new_df, "id")
        .withColumn(
            "columns", differing_columns("old", "new", SOURCES[table_name].raw_names)
        )
        .withColumn("change", change_type)
        .selectExpr(
            "id", "change", "IF(change = 'changed', columns, NULL) AS changed_columns"
        )
    )


def invoice_snapshot_diff(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return each invoice's change type and changed columns between the two latest extracts."""
    return diff_latest_snapshots(open_store(spark, store), "invoices")


def get_field_changes(store: ExtractStore, table_name: str) -> DataFrame:
    """Return one row per id, extract and column that differs from the id's previous version."""
    columns = SOURCES[table_name].raw_names[1:]
    stack_args = ", ".join(
        f"'{column}', CAST(before.{column} AS string), CAST(now.{column} AS string)"
        for column in columns
    )
    return (
        with_previous_version(store.raw(table_name), ["id"], columns)
        .filter("before IS NOT NULL")
        .selectExpr(
            "id",
            f"now.{SNAPSHOT_TS_COLUMN} AS changed_at",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def tenant_field_changes(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Build the tenant audit trail: each field change with its timestamp and old and new values."""
    changes = get_field_changes(open_store(spark, store), "tenants")
    return changes.withColumnRenamed("id", "tenant_id")


def extract_change_summary(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Count added, removed and changed rows per extract, and flag extracts that need no loading.

    Rows are reduced to SHA-256 digests, so all eleven tables share the same compact shuffles. Each
    row version gets one bit mask per block of extracts, with a bit set for every extract that
    contains it. Two adjacent set bits mean the row is unchanged.
    """
    store = open_store(spark, store)
    timestamps_by_table = store.stamps_by_table(
        table.name for table in EXTRACTED_SOURCES
    )

    def compute_digests(table: SourceTable) -> DataFrame:
        return store.raw(table.name).select(
            F.lit(EXTRACTED_SOURCES.index(table)).alias("table_no"),
            "id",
            (
                F.array_position(
                    moments(timestamps_by_table[table.name]), F.col(SNAPSHOT_TS_COLUMN)
                )
                - 1
            ).alias("extract_no"),
            hash_row(table.raw_names[1:]).alias("digest"),
        )

    # A block's last extract is also slot 0 of the next block, to compare with its first extract.
    blocks = F.expr(
        f"sequence(extract_no DIV {_BLOCK_SIZE}, (extract_no + 1) DIV {_BLOCK_SIZE})"
    )
    last_slot = min(_BLOCK_SIZE, max(map(len, timestamps_by_table.values()))) - 1
    change_counts = (
        union_by_name(map(compute_digests, EXTRACTED_SOURCES))
        .withColumn("block", F.explode(blocks))
        .groupBy("table_no", "id", "block", "digest")
        .agg(
            F.expr(f"bit_or(1 << int(extract_no + 1 - block * {_BLOCK_SIZE})) AS slots")
        )
        .groupBy("table_no", "id", "block")
        .agg(
            F.expr("bit_or(slots) AS present"),
            F.expr("bit_or(slots & (slots >> 1)) AS same"),
        )
        .withColumn("slot", explode_range(F.lit(0), F.lit(last_slot)))
        .selectExpr(
            "table_no",
            f"block * {_BLOCK_SIZE} + slot AS extract_no",
            "getbit(present, slot) = 1 AS old",
            "getbit(present, slot + 1) = 1 AS new",
            "getbit(same, slot) = 1 AS is_same",
        )
        .filter("old OR new")
        .groupBy("table_no", "extract_no")
        .agg(
            F.expr("count_if(new) AS row_count"),
            F.expr("count_if(NOT old) AS added"),
            F.expr("count_if(NOT new) AS removed"),
            F.expr("count_if(old AND new AND NOT is_same) AS changed"),
        )
    )
    timeline = F.array(*map(moments, timestamps_by_table.values()))[F.col("table_no")]
    return change_counts.filter(F.col("extract_no") < F.size(timeline)).select(
        F.lit(list(timestamps_by_table))[F.col("table_no")].alias("table_name"),
        timeline[F.col("extract_no")].alias(SNAPSHOT_TS_COLUMN),
        *change_counts.columns[2:],
        F.expr("added + removed + changed = 0 AS is_identical"),
    )
