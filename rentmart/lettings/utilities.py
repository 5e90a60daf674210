"""Reports on water, electricity, garbage and other utility charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.functions.amounts import safe_divide
from rentmart.lettings.tenancies import get_tenancy_buildings
from rentmart.operators.joins import lookup_join
from rentmart.operators.ordered import with_preceding_values
from rentmart.operators.quantiles import array_median, count_total_and_median
from rentmart.sources.store import StoreOrPath, open_store

# Maps each utility's report label to its column in the typed bills table.
UTILITIES = {
    "water": "water",
    "electricity": "electricity",
    "garbage": "garbage",
    "otherfees": "others",
}

BASELINE_BILLS = 6
MIN_BASELINE_BILLS = 3
LEAK_FACTOR = 3


def utility_cost_by_building(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compute the count, total, exact median and share of charges per building and utility."""
    store = open_store(spark, store)
    bills_df = store.live("utility_bills").selectExpr(
        "id",
        "tenant_id AS tenancy_id",
        *(f"{column} AS {utility}" for utility, column in UTILITIES.items()),
    )
    extract_df = store.typed_newest("utility_bills").selectExpr(
        "tenant_id AS tenancy_id"
    )
    bills_df = lookup_join(
        bills_df,
        get_tenancy_buildings(store),
        "tenancy_id",
        spread_by="id",
        keys_like=extract_df,
    )
    charges_df = bills_df.unpivot("building_id", list(UTILITIES), "utility", "amount")
    building_total = F.sum("total").over(Window.partitionBy("building_id"))
    return count_total_and_median(
        charges_df, ["building_id", "utility"], "amount"
    ).select(
        "building_id",
        "utility",
        F.col("count").alias("bill_count"),
        "total",
        F.col("median").cast("double").alias("median_amount"),
        safe_divide("total", building_total).alias("share"),
    )


def water_bill_outliers(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return water bills that exceed three times the median of the tenancy's previous six bills.

    Using the median prevents an earlier leak from inflating the baseline and masking a later one.
    """
    bills_df = (
        open_store(spark, store)
        .live("utility_bills")
        .selectExpr("id AS bill_id", "tenant_id", "water")
        .dropna()
    )
    return (
        with_preceding_values(
            bills_df, ["tenant_id"], ["bill_id"], "water", BASELINE_BILLS, "recent"
        )
        .filter(F.size("recent") >= MIN_BASELINE_BILLS)
        .withColumn("baseline", array_median("recent"))
        .filter(f"baseline > 0 AND water > {LEAK_FACTOR} * baseline")
        .select(
            *bills_df.columns,
            F.col("baseline").cast("double").alias("baseline"),
            safe_divide("water", "baseline").alias("ratio"),
        )
    )
