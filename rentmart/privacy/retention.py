"""Purge the personal data of tenancies past the retention period from every stored extract.

Financial records are retained so that the accounts still reconcile. Extracts are rewritten in place
rather than versioned, because an older version would still contain the data to be erased.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SNAPSHOT_TS_COLUMN
from rentmart.functions.dates import is_time_in
from rentmart.lettings.tenancies import get_tenancy_periods
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import materialize, scratch_path
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

RETENTION_DAYS = 365


class ErasureRule(NamedTuple):
    """How to purge a table: null the ``cleared`` columns, or delete the row if none are listed."""

    table: str
    tenancy_column: str
    identifying_column: str
    cleared: tuple[str, ...] = ()


ERASURE_RULES = (
    ErasureRule(
        "tenants",
        "id",
        "identificationnumber",
        (
            "firstname",
            "othernames",
            "phonenumber",
            "emailaddress",
            "identificationnumber",
            "nextofkinname",
            "nextofkinphone",
            "nextofkinemail",
        ),
    ),
    ErasureRule("invoices", "tenancyid", "idnumber", ("idnumber",)),
    ErasureRule("receipts", "tenancyid", "idnumber", ("idnumber",)),
    ErasureRule("utility_bills", "tenantid", "idnumber", ("idnumber",)),
    ErasureRule("tenancy_documents", "tenantid", "documentdata"),
)


def purge_store(
    spark: SparkSession, store_folder: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Purge a store that has one partition per extract, and return row counts for each extract.

    Only extracts that still contain data to erase are rewritten, so the purge is idempotent: a
    second run touches no files, and an interrupted run can be completed by rerunning it.
    """
    store = ExtractStore(spark, store_folder)
    expired_df = materialize(
        get_tenancy_periods(store)
        .filter(F.datediff(store.report_date("tenants"), "last_day") > retention_days)
        .selectExpr("id AS tenancy", "true AS is_expired"),
        "expired",
    )
    purge_counts = parallel_map(
        spark, lambda rule: _purge_table(store, rule, expired_df), ERASURE_RULES
    )
    before_df = create_literal_df(
        spark,
        (counts for table_counts in purge_counts for counts in table_counts),
        f"table_name string, {SNAPSHOT_TS_COLUMN} timestamp_ntz, rows_before bigint, rows_hit bigint",
    )
    after_dfs = (
        store.raw(rule.table).selectExpr(
            f"'{rule.table}' AS table_name",
            SNAPSHOT_TS_COLUMN,
            f"{rule.identifying_column} IS NOT NULL AS is_identified",
        )
        for rule in ERASURE_RULES
    )
    return (
        union_by_name([before_df, *after_dfs])
        .groupBy("table_name", SNAPSHOT_TS_COLUMN)
        .agg(
            F.max("rows_before").alias("rows_before"),
            F.max("rows_hit").alias("rows_hit"),
            F.count("is_identified").alias("rows_after"),
            F.count_if("is_identified").alias("rows_identified"),
        )
    )


def tenant_retention_purge(
    spark: SparkSession, store: StoreOrPath, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Dry-run the purge on a copy of the tables with personal data, leaving the input unchanged."""
    source_store = open_store(spark, store)
    scratch_store = ExtractStore(spark, scratch_path(spark, "working-store"))
    parallel_map(
        spark,
        lambda rule: scratch_store.put(rule.table, source_store.raw(rule.table)),
        ERASURE_RULES,
    )
    return purge_store(spark, scratch_store.folder, retention_days)


def _purge_table(
    store: ExtractStore, rule: ErasureRule, expired_df: DataFrame
) -> list[tuple[str, datetime, int, int]]:
    raw_df = store.raw(rule.table)
    # Duplicate rows are preserved here, and only their row index in the file distinguishes them.
    indexed_df = raw_df.selectExpr(
        "*", f"{rule.tenancy_column} AS tenancy", "_metadata.row_index"
    )
    flagged_df = lookup_join(
        indexed_df, expired_df, "tenancy", spread_by=["id", "row_index"]
    )
    is_expired = F.col("is_expired").isNotNull()
    if rule.cleared:
        needs_purge = is_expired & F.coalesce(*rule.cleared).isNotNull()
        purged_df = flagged_df.withColumns(
            {name: F.when(~is_expired, F.col(name)) for name in rule.cleared}
        )
    else:
        needs_purge = is_expired
        purged_df = flagged_df.filter(~is_expired)

    extract_stats = (
        flagged_df.groupBy(SNAPSHOT_TS_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_expired).alias("hit"),
            F.bool_or(needs_purge).alias("is_due"),
        )
        .collect()
    )
    to_rewrite = [extract for extract in extract_stats if extract.is_due]
    if to_rewrite:
        partition_filter = is_time_in(
            SNAPSHOT_TS_COLUMN, (extract[SNAPSHOT_TS_COLUMN] for extract in to_rewrite)
        )
        store.put(
            rule.table, purged_df.filter(partition_filter).select(*raw_df.columns)
        )
    for extract in to_rewrite:
        if not rule.cleared and extract.hit == extract.rows:
            store.put_empty(rule.table, extract[SNAPSHOT_TS_COLUMN])
    return [
        (rule.table, extract[SNAPSHOT_TS_COLUMN], extract.rows, extract.hit)
        for extract in extract_stats
    ]
