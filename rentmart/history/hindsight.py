"""Point-in-time reports over historical extracts: as-of rents and closed-month restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.functions.amounts import TOTAL_TYPE, amount_or_zero, total
from rentmart.functions.cells import typed
from rentmart.functions.dates import moments, truncate_to_month
from rentmart.functions.text import equals_normalized
from rentmart.operators.joins import lookup_join
from rentmart.sources.store import StoreOrPath, is_live, open_store


def invoice_rent_as_of(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compare each live invoice's rent with its apartment's listed rent as of the invoice date."""
    store = open_store(spark, store)
    # The array has one element per extract, latest first.
    listings = (
        store.typed_history("apartments")
        .groupBy(F.col("id").alias("apartment_id"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct(SNAPSHOT_TS_COLUMN, "monthly_rent")), False
            ).alias("listings")
        )
    )
    rent_items = (
        store.current("invoice_items", equals_normalized("item", "rent"))
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("billed_rent"))
    )
    invoices = (
        store.live("invoices")
        .selectExpr("id AS invoice_id", "apartment_id", "invoice_date")
        .join(rent_items, "invoice_id", "left")
    )

    def is_listed_by_invoice_date(listing: Column) -> Column:
        return listing[SNAPSHOT_TS_COLUMN].cast("date") <= F.col("invoice_date")

    latest_invoices = store.typed_newest("invoices")
    return (
        lookup_join(
            invoices,
            listings,
            "apartment_id",
            spread_by="invoice_id",
            keys_like=latest_invoices,
        )
        .withColumn(
            "listing", F.get(F.filter("listings", is_listed_by_invoice_date), 0)
        )
        .withColumn("billed_rent", amount_or_zero("billed_rent"))
        .selectExpr(
            "invoice_id",
            "apartment_id",
            "invoice_date",
            f"listing.{SNAPSHOT_TS_COLUMN} AS listed_at",
            "listing.monthly_rent AS listed_rent",
            "billed_rent",
            f"CAST(billed_rent - listing.monthly_rent AS {TOTAL_TYPE}) AS difference",
        )
    )


def closed_month_restatement(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compare original and latest receipt totals for months closed as of the oldest extract."""
    store = open_store(spark, store)
    boundary_timestamps = store.stamps("receipts")[:1] + store.stamps("receipts")[-1:]
    oldest_ts = F.array_min(moments(boundary_timestamps))
    latest_ts = F.array_max(moments(boundary_timestamps))
    flagged_receipts = typed(
        store.extracts("receipts", boundary_timestamps), SOURCES["receipts"]
    ).select(
        "id",
        (F.col(SNAPSHOT_TS_COLUMN) == oldest_ts).alias("is_before"),
        (F.col(SNAPSHOT_TS_COLUMN) == latest_ts).alias("is_now"),
        F.when(is_live(), truncate_to_month("transaction_date")).alias("month"),
        F.col("receipt_amount").alias("amount"),
    )
    # A single aggregation deduplicates receipts and pivots both versions into one row.
    pivoted_receipts = flagged_receipts.groupBy("id").agg(
        F.expr("NOT bool_or(is_before) AS is_late"),
        *(
            F.expr(f"max(IF(is_{version}, {column}, NULL)) AS {column}_{version}")
            for version in ("before", "now")
            for column in ("month", "amount")
        ),
    )
    return (
        pivoted_receipts.selectExpr("""stack(2,
                month_before, amount_before, NULL, false,
                month_now, NULL, amount_now, is_late
            ) AS (month, amount_before, amount_now, is_late)""")
        .groupBy("month")
        .agg(
            total("amount_before").alias("total_before"),
            total("amount_now").alias("total_now"),
            (total("amount_now") - total("amount_before"))
            .cast(TOTAL_TYPE)
            .alias("difference"),
            F.count_if("is_late").alias("late_receipts"),
            total(F.when(F.col("is_late"), F.col("amount_now"))).alias("late_amount"),
        )
        .filter(F.col("month") < F.trunc(oldest_ts.cast("date"), "month"))
    )
