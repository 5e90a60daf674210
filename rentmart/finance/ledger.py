"""Chronological tenancy reports: statements, payment allocation, late streaks and interest.

A bulk account can heavily skew the entries, so nothing here sorts a whole tenancy in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.finance.books import (
    get_account_entries,
    get_billed_invoices,
    get_due_invoices,
    aggregate_monthly_activity,
)
from rentmart.functions.amounts import MONEY, TOTAL_TYPE, total
from rentmart.functions.dates import to_month_index
from rentmart.operators.frames import union_by_name
from rentmart.operators.ordered import (
    WindowFrame,
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from rentmart.sources.store import StoreOrPath, open_store

MONTHLY_INTEREST = Decimal("0.015")
_COMPOUND_AMOUNT_TYPE = "decimal(38,2)"


def tenant_ledger(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Build each tenancy's account statement with a running balance, by date, invoices first."""
    entries = get_account_entries(open_store(spark, store)).dropna()
    ledger = with_running_aggregates(
        entries,
        ["tenancy_id"],
        ["entry_date", "entry_type", "source_id"],
        entry_no=running_count(),
        balance=running_sum("amount"),
    )
    return ledger.selectExpr(
        "tenancy_id",
        "entry_no",
        *entries.columns[1:],
        f"CAST(balance AS {TOTAL_TYPE}) AS balance",
    )


def oldest_first_allocation(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Allocate each tenancy's receipts to its invoices FIFO, ignoring the invoice they reference.

    Running totals map invoices and receipts to consecutive intervals, each series starting at 0.
    The allocated amount is the overlap of a receipt's and an invoice's intervals, so no loop is
    needed. Overpayments fall into an unbounded sentinel interval whose ``invoice_id`` is null.
    """
    store = open_store(spark, store)
    invoices = get_billed_invoices(store).selectExpr(
        "tenancy_id",
        "false AS is_receipt",
        "CAST(invoice_date AS timestamp_ntz) AS at",
        "invoice_id AS id",
        "billed AS amount",
    )
    payments = store.live("receipts").selectExpr(
        "tenancy_id",
        "true AS is_receipt",
        "transaction_date AS at",
        "id",
        "receipt_amount AS amount",
    )
    overpayment_sentinels = (
        store.typed_newest("receipts")
        .selectExpr(
            "tenancy_id", "false AS is_receipt", "TIMESTAMP_NTZ '9999-01-01' AS at"
        )
        .dropna()
        .distinct()
    )
    entries = union_by_name(
        [
            union_by_name([invoices, payments]).dropna().filter("amount > 0"),
            overpayment_sentinels,
        ]
    )
    intervals = with_running_aggregates(
        entries,
        ["tenancy_id", "is_receipt"],
        ["at", "id"],
        start=running_sum("amount", WindowFrame.BEFORE),
    ).selectExpr(
        "tenancy_id",
        "is_receipt",
        "id",
        f"CAST(start AS {TOTAL_TYPE}) AS start",
        f"CAST(start + amount AS {TOTAL_TYPE}) AS stop",
    )

    # At each interval start, pair the most recently started receipt and invoice intervals.
    interval = F.struct("start", "stop", "id")
    interval_pairs = with_running_aggregates(
        intervals,
        ["tenancy_id"],
        ["start", "is_receipt"],
        receipt=running_max(F.when(F.col("is_receipt"), interval)),
        invoice=running_max(F.when(~F.col("is_receipt"), interval)),
    )
    return interval_pairs.filter("receipt.stop > start").selectExpr(
        "receipt.id AS receipt_id",
        "invoice.id AS invoice_id",
        "tenancy_id",
        f"CAST(least(receipt.stop, invoice.stop) - start AS {MONEY}) AS allocated",
    )


def late_payment_streaks(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return each tenancy's late invoice count and its longest and latest late streaks."""
    invoices = get_due_invoices(open_store(spark, store)).filter(
        "tenancy_id IS NOT NULL"
    )
    # Each on-time invoice starts a new streak, so their running count identifies the streak.
    invoice_streaks = with_running_aggregates(
        invoices.select("tenancy_id", "due_date", "invoice_id", "is_late"),
        ["tenancy_id"],
        ["due_date", "invoice_id"],
        streak_no=running_sum(F.expr("IF(is_late, 0, 1)")),
    )
    return (
        invoice_streaks.groupBy("tenancy_id", "streak_no")
        .agg(F.count("*").alias("invoices"), F.count_if("is_late").alias("late"))
        .groupBy("tenancy_id")
        .agg(
            F.sum("invoices").alias("invoices_due"),
            F.sum("late").alias("late_count"),
            F.max("late").alias("longest_streak"),
            F.max_by("late", "streak_no").alias("latest_streak"),
        )
    )


def arrears_interest_accrual(
    spark: SparkSession, store: StoreOrPath, monthly_rate: Decimal = MONTHLY_INTEREST
) -> DataFrame:
    """Accrue compound interest on each tenancy's balance from its first month to the report month.

    Rounding to cents makes each month depend on the previous one. Entries are therefore netted per
    month first, so the sequential fold handles at most one value per tenancy and calendar month.
    """
    store = open_store(spark, store)
    net_by_month = F.collect_list(F.struct("month", F.expr("billed - paid")))
    accounts = (
        aggregate_monthly_activity(
            get_account_entries(store).filter("tenancy_id IS NOT NULL")
        )
        .withColumn("month", to_month_index("month"))
        .withColumn("last_month", to_month_index(store.report_date("invoices")))
        .filter("month <= last_month")
        .groupBy("tenancy_id", "last_month")
        .agg(
            F.min("month").alias("first_month"),
            total("billed").alias("billed"),
            total("paid").alias("paid"),
            F.map_from_entries(net_by_month).alias("net"),
        )
    )

    def compute_closing_balance(opening_balance: Column, month: Column) -> Column:
        interest = F.round(
            F.greatest(opening_balance, F.lit(0)) * F.lit(monthly_rate), 2
        )
        return (
            opening_balance + interest + F.zeroifnull(F.try_element_at("net", month))
        ).cast(_COMPOUND_AMOUNT_TYPE)

    months = F.sequence("first_month", "last_month")
    return accounts.withColumn(
        "closing_balance",
        F.aggregate(
            months, F.lit(0).cast(_COMPOUND_AMOUNT_TYPE), compute_closing_balance
        ),
    ).selectExpr(
        "tenancy_id",
        "last_month - first_month + 1 AS months",
        "billed",
        "paid",
        f"CAST(closing_balance - (billed - paid) AS {_COMPOUND_AMOUNT_TYPE}) AS interest",
        "closing_balance",
    )
