"""Aggregations over the mobile-money statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import total
from rentmart.functions.dates import day_of
from rentmart.functions.text import folded, equals_normalized
from rentmart.sources.store import StoreOrPath, open_store


def is_payment() -> Column:
    """Return a predicate matching tenant payments, excluding reversals, fees and withdrawals."""
    return equals_normalized("transaction_type", "payment")


def statement_daily(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the line count, total amount and distinct tenancies per day and transaction type."""
    return (
        open_store(spark, store)
        .current("mpesa_statements")
        .groupBy(
            day_of("transaction_date").alias("day"),
            folded("transaction_type").alias("kind"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("total"),
            F.count_distinct("tenant_id").alias("tenant_count"),
        )
    )
