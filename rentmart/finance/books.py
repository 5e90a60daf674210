"""Invoices with their billed and paid amounts: the base DataFrames for the finance reports.

Items and receipts are aggregated per invoice before any join. This avoids join fan-out, and an
invoice with many receipts is still shuffled as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.functions.amounts import TOTAL_TYPE, count_or_zero, amount_or_zero, total
from rentmart.functions.dates import day_of
from rentmart.sources.store import ExtractStore


def get_billed_invoices(store: ExtractStore) -> DataFrame:
    """Return live invoices keyed by ``invoice_id``, with current items summed as ``billed``."""
    items = store.current("invoice_items").groupBy("invoice_id")
    return (
        store.live("invoices")
        .withColumnRenamed("id", "invoice_id")
        .join(items.agg(F.sum("amount").alias("billed")), "invoice_id", "left")
        .withColumn("billed", amount_or_zero("billed"))
    )


def get_invoice_settlements(store: ExtractStore) -> DataFrame:
    """Return billed invoices with their payment totals.

    Adds ``paid``, ``outstanding``, ``receipt_count`` and ``last_paid_at``.
    """
    payments = (
        store.live("receipts")
        .groupBy("invoice_id")
        .agg(
            F.sum("receipt_amount").alias("paid"),
            F.count("*").alias("receipt_count"),
            F.max("transaction_date").alias("last_paid_at"),
        )
    )
    return (
        get_billed_invoices(store)
        .join(payments, "invoice_id", "left")
        .withColumns(
            {
                "paid": amount_or_zero("paid"),
                "receipt_count": count_or_zero("receipt_count"),
            }
        )
        .withColumn("outstanding", (F.col("billed") - F.col("paid")).cast(TOTAL_TYPE))
    )


def aggregate_daily_payments(receipts: DataFrame) -> DataFrame:
    """Aggregate the total ``amount`` and ``receipts`` count per ``invoice_id`` and ``paid_on``.

    Joining an invoice to the result matches at most one row per calendar day.
    """
    return receipts.groupBy(
        "invoice_id", day_of("transaction_date").alias("paid_on")
    ).agg(F.sum("receipt_amount").alias("amount"), F.count("*").alias("receipts"))


def with_payment_timeliness(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return billed invoices with ``paid``, ``paid_in_time``, ``receipt_count`` and ``is_late``.

    An invoice is late if the receipts dated on or before its due date do not cover it.
    """
    return (
        invoices.join(aggregate_daily_payments(receipts), "invoice_id", "left")
        .groupBy("invoice_id", "tenancy_id", "invoice_date", "due_date", "billed")
        .agg(
            total("amount").alias("paid"),
            total(F.expr("IF(paid_on <= due_date, amount, NULL)")).alias(
                "paid_in_time"
            ),
            count_or_zero(F.sum("receipts")).alias("receipt_count"),
        )
        .withColumn("is_late", F.col("billed") > F.col("paid_in_time"))
    )


def get_due_invoices(store: ExtractStore) -> DataFrame:
    """Return live invoices due before the report date, with their payment timeliness."""
    due_invoices = get_billed_invoices(store).filter(
        F.col("due_date") < store.report_date("invoices")
    )
    return with_payment_timeliness(due_invoices, store.live("receipts"))


def get_account_entries(store: ExtractStore) -> DataFrame:
    """Union live invoices and receipts into ledger entries for each tenancy's account.

    The columns are ``tenancy_id``, ``entry_date``, ``entry_type``, ``source_id`` and ``amount``,
    which is negative for money received. Unparseable dates and amounts are null.
    """
    invoices = get_billed_invoices(store).selectExpr(
        "tenancy_id",
        "invoice_date AS entry_date",
        "'invoice' AS entry_type",
        "invoice_id AS source_id",
        "billed AS amount",
    )
    receipts = store.live("receipts").selectExpr(
        "tenancy_id",
        "CAST(transaction_date AS date) AS entry_date",
        "'receipt' AS entry_type",
        "id AS source_id",
        f"CAST(-receipt_amount AS {TOTAL_TYPE}) AS amount",
    )
    return invoices.unionByName(receipts)


def compute_account_balances(store: ExtractStore) -> DataFrame:
    """Compute the ``balance`` owed per ``tenancy_id``: total billed minus total paid."""
    return (
        get_account_entries(store)
        .groupBy("tenancy_id")
        .agg(total("amount").alias("balance"))
    )


def aggregate_monthly_activity(entries: DataFrame) -> DataFrame:
    """Sum ``billed`` and ``paid`` per ``tenancy_id`` and ``month``, excluding undated entries."""
    return (
        entries.filter("entry_date IS NOT NULL")
        .groupBy("tenancy_id", F.trunc("entry_date", "month").alias("month"))
        .agg(
            total(F.expr("IF(entry_type = 'invoice', amount, NULL)")).alias("billed"),
            total(F.expr("IF(entry_type = 'receipt', -amount, NULL)")).alias("paid"),
        )
    )
