"""Receipt audits: duplicate detection, sequence gaps and monetary-unit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import TOTAL_TYPE
from rentmart.functions.text import folded_code
from rentmart.operators.joins import lookup_join
from rentmart.operators.ordered import (
    WindowFrame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from rentmart.runtime.scratch import materialize
from rentmart.sources.store import StoreOrPath, open_store

SAMPLING_INTERVAL = 500_000
_DOCUMENT_NUMBER_PATTERN = r"^ *[A-Za-z]+-[0-9]{1,18} *\z"


def double_captured_receipts(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Find live receipts that duplicate the transaction code and amount of one with a lower id."""
    payment_keys = ["reference", "amount"]
    receipts_df = materialize(
        open_store(spark, store)
        .live("receipts")
        .select(
            F.col("id").alias("receipt_id"),
            "tenancy_id",
            folded_code("reference_no").alias("reference"),
            F.col("receipt_amount").alias("amount"),
        )
        .filter("reference IS NOT NULL AND amount IS NOT NULL")
    )
    originals_df = (
        receipts_df.groupBy(*payment_keys)
        .agg(
            F.min("receipt_id").alias("original_id"),
            F.max("receipt_id").alias("last_id"),
            F.min_by("tenancy_id", "receipt_id").alias("original_tenancy_id"),
        )
        .filter("original_id < last_id")
    )
    matched_df = lookup_join(
        receipts_df, originals_df, payment_keys, spread_by="receipt_id", how="inner"
    )
    return matched_df.filter("receipt_id != original_id").selectExpr(
        "receipt_id",
        "original_id",
        *payment_keys,
        "(tenancy_id = original_tenancy_id) IS TRUE AS same_tenancy",
    )


def find_sequence_gaps(df: DataFrame, number_col: str) -> DataFrame:
    """Return the missing serial ranges in each series of document numbers like ``RC-000123``."""
    serials_df = (
        df.filter(F.col(number_col).rlike(_DOCUMENT_NUMBER_PATTERN))
        .selectExpr(
            f"upper(substring_index(trim({number_col}), '-', 1)) AS series",
            f"try_cast(substring_index({number_col}, '-', -1) AS bigint) AS serial",
        )
        .distinct()
    )
    return (
        with_running_aggregates(
            serials_df,
            ["series"],
            ["serial"],
            previous=running_max("serial", WindowFrame.BEFORE),
        )
        .filter("serial - previous > 1")
        .selectExpr(
            "series",
            "previous + 1 AS gap_from",
            "serial - 1 AS gap_to",
            "serial - previous - 1 AS missing_count",
        )
    )


def receipt_number_gaps(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Find receipt number gaps per series across current receipts, including cancelled ones."""
    return find_sequence_gaps(open_store(spark, store).newest("receipts"), "receiptno")


def receipt_audit_sample(
    spark: SparkSession, store: StoreOrPath, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Select a monetary-unit sample of receipts at the midpoint of each sampling ``interval``.

    Intervals are measured on the running total of live receipts ordered by id, so larger receipts
    are more likely to be selected and the sample is deterministic.
    """
    receipts_df = (
        open_store(spark, store)
        .live("receipts")
        .selectExpr("id AS receipt_id", "receipt_amount AS amount")
        .filter("amount > 0")
    )

    def count_sample_points(total_expr: str) -> Column:
        return F.expr(f"({total_expr} + {interval - interval // 2}) DIV {interval}")

    return (
        with_running_aggregates(
            receipts_df, [], ["receipt_id"], running_total=running_sum("amount")
        )
        .withColumn("running_total", F.col("running_total").cast(TOTAL_TYPE))
        .withColumn(
            "hits",
            count_sample_points("running_total")
            - count_sample_points("running_total - amount"),
        )
        .filter("hits > 0")
    )
