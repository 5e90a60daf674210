"""Rent roll report on listed rents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import count_or_zero, safe_divide, total
from rentmart.operators.frames import compute_subtotals
from rentmart.sources.store import StoreOrPath, open_store


def rent_roll(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Roll up units, listed rent and deposits by building and type, by building, and overall."""
    aggregated_df = (
        open_store(spark, store)
        .current("apartments")
        .groupBy("building_id", "apartment_type_id")
        .agg(
            F.count("*").alias("units"),
            F.count("monthly_rent").alias("priced_units"),
            F.sum("monthly_rent").alias("rent"),
            F.sum("deposit").alias("deposit"),
        )
    )
    return compute_subtotals(
        aggregated_df,
        {
            "type": ["building_id", "apartment_type_id"],
            "building": ["building_id"],
            "total": [],
        },
        count_or_zero(F.sum("units")).alias("units"),
        count_or_zero(F.sum("priced_units")).alias("priced_units"),
        total("rent").alias("rent_total"),
        total("deposit").alias("deposit_total"),
    ).withColumn("mean_rent", safe_divide("rent_total", "priced_units"))
