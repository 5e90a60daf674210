"""Outstanding balances per invoice, tenancy and building, and at move-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.finance.books import (
    compute_account_balances,
    get_billed_invoices,
    get_invoice_settlements,
)
from rentmart.functions.amounts import TOTAL_TYPE, amount_or_zero, safe_divide, total
from rentmart.lettings.tenancies import get_tenancy_buildings
from rentmart.lettings.utilities import UTILITIES
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.sources.store import StoreOrPath, open_store

# Maps each aging report column to its condition on days overdue.
AGING_BUCKETS = {
    "not_due": "age <= 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "over_90": "age > 90",
    "undated": "age IS NULL",
}


def invoice_balance(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the billed, paid and outstanding amounts for each live invoice."""
    return get_invoice_settlements(open_store(spark, store)).select(
        "invoice_id",
        "tenancy_id",
        "billed",
        "paid",
        "outstanding",
        "receipt_count",
        "last_paid_at",
        "arrear_amount",
    )


def arrears_aging(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Bucket each tenancy's unpaid invoices by days overdue, without netting off overpayments."""
    store = open_store(spark, store)
    bucket_totals = (
        total(F.when(F.expr(condition), F.col("outstanding"))).alias(bucket)
        for bucket, condition in AGING_BUCKETS.items()
    )
    return (
        get_invoice_settlements(store)
        .filter("outstanding > 0")
        .withColumn("age", F.datediff(store.report_date("invoices"), "due_date"))
        .groupBy("tenancy_id")
        .agg(
            F.count("*").alias("open_invoices"),
            *bucket_totals,
            total("outstanding").alias("total"),
        )
    )


def top_debtors_per_building(
    spark: SparkSession, store: StoreOrPath, top: int = 5
) -> DataFrame:
    """Return the tenancies that owe the most in each building, with their share of its debt.

    Spark keeps only the ``top`` rows per building in each task before the window shuffle.
    """
    store = open_store(spark, store)
    arrears_df = compute_account_balances(store).filter("balance > 0")
    debtors_df = arrears_df.join(get_tenancy_buildings(store), "tenancy_id")
    building_debt_df = debtors_df.groupBy("building_id").agg(
        F.sum("balance").alias("owed")
    )
    rank_window = Window.partitionBy("building_id").orderBy(
        F.desc("balance"), "tenancy_id"
    )
    return (
        debtors_df.withColumn("debt_rank", F.row_number().over(rank_window))
        .filter(F.col("debt_rank") <= top)
        .join(building_debt_df, "building_id")
        .select(
            "building_id",
            "debt_rank",
            "tenancy_id",
            "balance",
            safe_divide("balance", "owed").alias("share"),
        )
    )


def exit_settlement_check(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Check each move-out refund against deposit less charges, and compute it net of arrears."""
    store = open_store(spark, store)
    exits_df = store.live("exits").selectExpr(
        "id AS exit_id",
        "tenancy_id",
        "net_refundable",
        f"CAST(deposit_payable - charges AS {TOTAL_TYPE}) AS expected_refund",
    )
    refund_matches = F.col("expected_refund") == F.col("net_refundable")
    arrears = F.greatest("balance", F.lit(0))
    return lookup_join(
        exits_df, compute_account_balances(store), "tenancy_id", spread_by="exit_id"
    ).select(
        *exits_df.columns,
        F.when(refund_matches, "ok")
        .when(~refund_matches, "mismatch")
        .otherwise("unknown")
        .alias("verdict"),
        amount_or_zero("balance").alias("account_balance"),
        (F.col("expected_refund") - arrears)
        .cast(TOTAL_TYPE)
        .alias("refund_after_arrears"),
    )


def tenant_account_summary(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Summarize invoices, receipts, utilities, move-out and documents for each current tenancy.

    The tables are unioned rather than joined, which needs only one aggregation and avoids join
    fan-out.
    """
    store = open_store(spark, store)
    charges_expr = " + ".join(f"coalesce({column}, 0)" for column in UTILITIES.values())
    events_df = union_by_name(
        [
            store.newest("tenants").selectExpr("id AS tenancy_id", "true AS is_tenant"),
            get_billed_invoices(store).selectExpr(
                "tenancy_id", "true AS is_invoice", "billed"
            ),
            store.live("receipts").selectExpr(
                "tenancy_id", "true AS is_receipt", "receipt_amount", "transaction_date"
            ),
            store.live("utility_bills").selectExpr(
                "tenant_id AS tenancy_id", f"{charges_expr} AS charges"
            ),
            store.live("exits").select("tenancy_id", "effective_date"),
            store.current("tenancy_documents").selectExpr(
                "tenant_id AS tenancy_id", "true AS is_document"
            ),
        ]
    )
    return (
        events_df.groupBy("tenancy_id")
        .agg(
            F.bool_or("is_tenant").alias("is_tenant"),
            F.count("is_invoice").alias("invoice_count"),
            total("billed").alias("billed"),
            F.count("is_receipt").alias("receipt_count"),
            total("receipt_amount").alias("paid"),
            F.max("transaction_date").alias("last_paid_at"),
            (total("billed") - total("receipt_amount"))
            .cast(TOTAL_TYPE)
            .alias("balance"),
            total("charges").alias("utility_total"),
            F.max("effective_date").alias("moved_out_on"),
            F.count("is_document").alias("document_count"),
        )
        .filter("is_tenant")
        .drop("is_tenant")
    )
