"""Approximate receipt aggregates, computed with sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import MONEY, count_or_zero
from rentmart.functions.dates import truncate_to_month
from rentmart.functions.text import folded
from rentmart.operators.frames import compute_subtotals
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_GROUP_KEYS = ["month", "payment_mode"]


def _receipts_with_month(store: ExtractStore) -> DataFrame:
    return (
        store.live("receipts")
        .withColumn("month", truncate_to_month("transaction_date"))
        .withColumn("payment_mode", folded("payment_mode"))
        .filter("month IS NOT NULL")
    )


def approx_distinct_payers(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Estimate distinct paying tenancies per month and payment mode, per month, and overall.

    Distinct counts are not additive, but HLL sketches can be merged. ``payer_sketches`` stores one
    sketch per month and mode, and ``payer_estimates`` is derived entirely from that table.
    """
    sketches = (
        _receipts_with_month(open_store(spark, store))
        .filter("tenancy_id IS NOT NULL")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("receipt_count"),
            F.hll_sketch_agg("tenancy_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    warehouse = open_warehouse(spark, warehouse)
    estimates = compute_subtotals(
        warehouse.publish("payer_sketches", sketches),
        {"mode": _GROUP_KEYS, "month": ["month"], "total": []},
        count_or_zero(F.sum("receipt_count")).alias("receipt_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("payers"),
    )
    return warehouse.publish("payer_estimates", estimates)


def approx_receipt_quantiles(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Estimate the median and upper quantiles of receipt amounts per month and payment mode.

    Quantiles are computed on integer cents, so each estimate exactly equals an input amount.
    """
    cents = (F.col("receipt_amount") * 100).cast("bigint")
    summaries = (
        _receipts_with_month(open_store(spark, store))
        .filter("receipt_amount IS NOT NULL")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("receipt_count"),
            F.min("receipt_amount").alias("min_amount"),
            F.max("receipt_amount").alias("max_amount"),
            F.percentile_approx(
                cents, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    return summaries.withColumns(
        {
            name: (F.col("cents")[index].cast("decimal(16,0)") / 100).cast(MONEY)
            for index, name in enumerate(QUANTILES)
        }
    ).drop("cents")
