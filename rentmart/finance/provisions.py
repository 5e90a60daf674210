"""Accounting provisions for bad debts and deposit refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.finance.books import get_billed_invoices, aggregate_daily_payments
from rentmart.functions.amounts import safe_divide, total
from rentmart.functions.dates import truncate_to_month
from rentmart.lettings.tenancies import get_tenancy_buildings
from rentmart.sources.store import StoreOrPath, open_store

# Maps each collection curve column to its cutoff in days after the due date.
COLLECTION_CURVE_DAYS = {
    "by_due_date": 0,
    "within_30": 30,
    "within_60": 60,
    "within_90": 90,
}
REFUND_WITHIN_DAYS = 30


def collection_curves(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compute cumulative collection rates per due month, at the due date and each later cutoff.

    The share uncollected after 90 days is the bad debt provision rate. Collections are capped at
    each invoice's billed amount. A rate is null until all of the month's invoices reach the cutoff.
    """
    store = open_store(spark, store)

    def sum_collected_within(days: int) -> Column:
        paid = F.sum(F.expr(f"IF(paid_on <= due_date + {days}, amount, 0)"))
        return F.least(F.greatest(paid, F.lit(0)), "billed")

    def compute_collection_rate(bucket: str) -> Column:
        is_cutoff_reached = F.col("last_due_date") + COLLECTION_CURVE_DAYS[
            bucket
        ] <= F.col("report_date")
        return F.when(is_cutoff_reached, safe_divide(bucket, "billed")).alias(bucket)

    return (
        get_billed_invoices(store)
        .filter("billed > 0 AND due_date IS NOT NULL")
        .join(aggregate_daily_payments(store.live("receipts")), "invoice_id", "left")
        .groupBy("invoice_id", "due_date", "billed")
        .agg(
            *(
                sum_collected_within(days).alias(bucket)
                for bucket, days in COLLECTION_CURVE_DAYS.items()
            )
        )
        .groupBy(truncate_to_month("due_date").alias("month"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.max("due_date").alias("last_due_date"),
            *(total(name).alias(name) for name in ("billed", *COLLECTION_CURVE_DAYS)),
        )
        .withColumn("report_date", store.report_date("receipts"))
        .select(
            "month",
            "invoice_count",
            "billed",
            *map(compute_collection_rate, COLLECTION_CURVE_DAYS),
        )
    )


def deposit_refunds_due(
    spark: SparkSession, store: StoreOrPath, within_days: int = REFUND_WITHIN_DAYS
) -> DataFrame:
    """Aggregate outstanding and overdue deposit refunds owed to former tenants, per building."""
    store = open_store(spark, store)
    is_overdue = F.col("days_waiting") > within_days
    refunds_by_tenancy = (
        store.live("exits")
        .withColumn(
            "days_waiting", F.datediff(store.report_date("exits"), "effective_date")
        )
        .filter("days_waiting >= 0 AND net_refundable > 0 AND date_paid IS NULL")
        .groupBy("tenancy_id")
        .agg(
            F.count("*").alias("refunds"),
            F.sum("net_refundable").alias("amount"),
            F.count_if(is_overdue).alias("overdue_refunds"),
            F.sum(F.when(is_overdue, F.col("net_refundable"))).alias("overdue_amount"),
            F.max("days_waiting").alias("longest_wait_days"),
        )
    )
    return (
        refunds_by_tenancy.join(get_tenancy_buildings(store), "tenancy_id", "left")
        .groupBy("building_id")
        .agg(
            F.sum("refunds").alias("refunds"),
            total("amount").alias("amount"),
            F.sum("overdue_refunds").alias("overdue_refunds"),
            total("overdue_amount").alias("overdue_amount"),
            F.max("longest_wait_days").alias("longest_wait_days"),
        )
    )
