"""Monthly billing reports: charges by item, billing completeness and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.finance.books import get_account_entries, aggregate_monthly_activity
from rentmart.functions.amounts import count_or_zero, amount_or_zero, safe_divide, total
from rentmart.functions.dates import (
    explode_range,
    to_month_index,
    truncate_to_month,
    from_month_index,
)
from rentmart.functions.text import folded
from rentmart.lettings.tenancies import get_tenancy_buildings, get_tenancy_periods
from rentmart.sources.store import StoreOrPath, is_live, open_store

# Charge types that have a dedicated column in the billing report.
ITEM_COLUMNS = {
    "rent": "rent",
    "service charge": "service_charge",
    "water": "water",
    "deposit": "deposit",
}


def building_monthly_collections(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return billed and collected amounts and cumulative arrears per building and month.

    Entries are pre-aggregated by tenancy and month before the building lookup. This avoids skew
    in joins and windows, where each tenancy or building has at most one row per month.
    """
    store = open_store(spark, store)
    building_names_df = store.current("buildings").selectExpr(
        "id AS building_id", "building_name"
    )
    cumulative_window = Window.partitionBy("building_id").orderBy("month")
    return (
        aggregate_monthly_activity(get_account_entries(store))
        .join(get_tenancy_buildings(store), "tenancy_id", "left")
        .groupBy("building_id", "month")
        .agg(total("billed").alias("billed"), total("paid").alias("collected"))
        .join(building_names_df, "building_id", "left")
        .select(
            "building_id",
            "month",
            "building_name",
            "billed",
            "collected",
            safe_divide("collected", "billed").alias("collection_rate"),
            amount_or_zero(
                F.sum(F.expr("billed - collected")).over(cumulative_window)
            ).alias("arrears_to_date"),
        )
    )


def billing_by_item(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return monthly billing totals for live invoices, pivoted by charge type."""
    store = open_store(spark, store)
    item_conditions = {
        column: F.col("item") == item for item, column in ITEM_COLUMNS.items()
    }
    item_conditions["other"] = F.col("item").isNull() | ~F.col("item").isin(
        *ITEM_COLUMNS
    )
    invoice_totals_df = (
        store.current("invoice_items")
        .withColumn("item", folded("item"))
        .groupBy("invoice_id")
        .agg(
            *(
                F.sum(F.when(cond, F.col("amount"))).alias(column)
                for column, cond in item_conditions.items()
            )
        )
    )
    invoices_df = store.live("invoices").select(
        F.col("id").alias("invoice_id"),
        truncate_to_month("invoice_date").alias("month"),
    )
    return (
        invoices_df.join(invoice_totals_df, "invoice_id")
        .groupBy("month")
        .agg(
            F.count("*").alias("invoice_count"),
            *(total(column).alias(column) for column in item_conditions),
        )
        .withColumn("total", amount_or_zero(F.expr(" + ".join(item_conditions))))
    )


def billing_completeness(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Find months since billing began in which an active tenancy has zero or multiple invoices."""
    store = open_store(spark, store)
    billing_start_df = (
        store.typed_newest("invoices").filter(is_live()).agg(F.min("invoice_date"))
    )
    expected_months_df = (
        get_tenancy_periods(store)
        .withColumns(
            {"began": billing_start_df.scalar(), "until": store.report_date("invoices")}
        )
        .filter("began IS NOT NULL")
        .select(
            F.col("id").alias("tenancy_id"),
            explode_range(
                to_month_index(F.greatest("first_day", "began")),
                to_month_index(F.least("last_day", "until")),
            ).alias("month"),
        )
    )
    invoice_counts_df = (
        store.live("invoices")
        .groupBy("tenancy_id", to_month_index("invoice_date").alias("month"))
        .agg(F.count("*").alias("invoice_count"))
    )
    return (
        expected_months_df.join(invoice_counts_df, ["tenancy_id", "month"], "left")
        .filter("invoice_count IS DISTINCT FROM 1")
        .select(
            "tenancy_id",
            from_month_index("month").alias("month"),
            count_or_zero("invoice_count").alias("invoice_count"),
            F.expr("IF(invoice_count IS NULL, 'missing', 'multiple') AS finding"),
        )
    )
