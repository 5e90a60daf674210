"""Reconcile payments on the mobile-money provider's statement with recorded receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import total
from rentmart.functions.text import folded, folded_code, equals_normalized
from rentmart.operators.frames import union_by_name
from rentmart.operators.nearest import find_nearest_in_time
from rentmart.payments.statement import is_payment
from rentmart.sources.store import StoreOrPath, is_live, open_store

MATCH_WINDOW_HOURS = 24


def _is_mobile_money() -> Column:
    return equals_normalized("payment_mode", "mobile money")


def statement_receipt_reconciliation(
    spark: SparkSession, store: StoreOrPath
) -> DataFrame:
    """Return the reconciliation outcome for each transaction code in the statement or receipts.

    Both sides are unioned and aggregated to avoid a many-to-many join on duplicate codes.
    """
    store = open_store(spark, store)
    statement_lines = store.current("mpesa_statements", is_payment()).select(
        folded("mpesa_id").alias("reference"), F.lit(True).alias("is_line"), "amount"
    )
    receipts = store.live("receipts", _is_mobile_money()).select(
        folded_code("reference_no").alias("reference"),
        F.lit(False).alias("is_line"),
        F.col("receipt_amount").alias("amount"),
    )
    outcome = F.expr("""CASE
            WHEN receipt_count = 0 THEN 'statement_only'
            WHEN line_count = 0 THEN 'receipt_only'
            WHEN line_count > 1 OR receipt_count > 1 THEN 'repeated'
            WHEN is_unreadable THEN 'unreadable'
            WHEN statement_amount != receipt_amount THEN 'amount_differs'
            ELSE 'matched'
        END""")
    is_line = F.col("is_line")
    return (
        union_by_name([statement_lines, receipts])
        .filter("reference IS NOT NULL")
        .groupBy("reference")
        .agg(
            F.count_if(is_line).alias("line_count"),
            F.count_if(~is_line).alias("receipt_count"),
            total(F.when(is_line, F.col("amount"))).alias("statement_amount"),
            total(F.when(~is_line, F.col("amount"))).alias("receipt_amount"),
            F.bool_or(F.col("amount").isNull()).alias("is_unreadable"),
        )
        .withColumn("outcome", outcome)
        .drop("is_unreadable")
    )


def unreferenced_receipt_match(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Suggest a statement line for each mobile-money receipt with a missing transaction code.

    Candidates are payment lines that no receipt references, with the same tenancy and amount and
    within a day of the receipt. The candidate nearest in time is suggested.
    """
    store = open_store(spark, store)
    code = folded_code("reference_no")
    receipts = store.live("receipts", _is_mobile_money() & code.isNull()).selectExpr(
        "id",
        "tenancy_id AS tenant_id",
        "receipt_amount AS amount",
        "transaction_date AS at",
    )
    receipt_codes = (
        store.typed_newest("receipts")
        .filter(is_live())
        .select(code.alias("code"))
        .distinct()
    )
    unmatched_lines = (
        store.current("mpesa_statements", is_payment())
        .withColumn("code", folded("mpesa_id"))
        .join(receipt_codes, "code", "left_anti")
        .selectExpr("mpesa_id AS id", "tenant_id", "amount", "transaction_date AS at")
    )
    return find_nearest_in_time(
        receipts, unmatched_lines, ["tenant_id", "amount"], MATCH_WINDOW_HOURS
    ).selectExpr(
        "id AS receipt_id",
        "nearest.id AS mpesa_id",
        "nearest.at AS line_time",
        "candidate_count",
    )
