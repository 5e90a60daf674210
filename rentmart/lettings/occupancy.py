"""Building occupancy, vacancy periods and tenancy survival analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.functions.amounts import (
    TOTAL_TYPE,
    count_or_zero,
    amount_or_zero,
    safe_divide,
    total,
)
from rentmart.functions.dates import explode_range, to_month_index, from_month_index
from rentmart.lettings.tenancies import get_tenancy_periods
from rentmart.operators.intervals import find_gaps
from rentmart.operators.joins import lookup_join
from rentmart.sources.store import StoreOrPath, open_store


def monthly_occupancy(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compute occupied units and rent lost to vacancy per building at each month end."""
    store = open_store(spark, store)
    periods_df = get_tenancy_periods(store)
    first_month = to_month_index(periods_df.agg(F.min("first_day")).scalar())
    last_month = to_month_index(store.report_date("tenants"))
    # Wrap building_id in a struct to get a null-safe join key for units without a building.
    apartments_df = store.current("apartments").selectExpr(
        "id AS apartment_id", "struct(building_id) AS building", "monthly_rent"
    )

    # Reduce each apartment's tenancies to non-overlapping ranges of month ends, at most one per
    # calendar month. Explode them into months only after the join, directly before aggregating.
    apartment_window = Window.partitionBy("apartment_id").orderBy("since")
    covered_until = F.max("until").over(
        apartment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    month_ranges_df = (
        periods_df.withColumn(
            "until", F.least(to_month_index(F.col("last_day") + 1) - 1, last_month)
        )
        .groupBy("apartment_id", to_month_index("first_day").alias("since"))
        .agg(F.max("until").alias("until"))
        .withColumn("since", F.greatest("since", covered_until + 1))
    )
    months = explode_range(F.col("since"), F.col("until"))
    occupied_df = (
        month_ranges_df.join(apartments_df, "apartment_id")
        .withColumn("month", months)
        .groupBy("building", "month")
        .agg(
            F.count("*").alias("occupied_units"),
            F.sum("monthly_rent").alias("occupied_rent"),
        )
    )
    capacity_df = (
        apartments_df.groupBy("building")
        .agg(F.count("*").alias("units"), total("monthly_rent").alias("full_rent"))
        .withColumns({"since": first_month, "until": last_month})
        .withColumn("month", months)
    )
    return (
        capacity_df.join(occupied_df, ["building", "month"], "left")
        .withColumn("occupied_units", count_or_zero("occupied_units"))
        .select(
            "building.building_id",
            from_month_index("month").alias("month"),
            "units",
            "occupied_units",
            safe_divide("occupied_units", "units").alias("occupancy_rate"),
            (F.col("full_rent") - amount_or_zero("occupied_rent"))
            .cast(TOTAL_TYPE)
            .alias("vacant_rent"),
        )
    )


def vacancy_spells(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return each apartment's vacancy periods between its first tenancy and the report date."""
    store = open_store(spark, store)
    apartments_df = store.current("apartments").selectExpr("id AS apartment_id")
    return (
        find_gaps(
            get_tenancy_periods(store), "apartment_id", store.report_date("tenants")
        )
        .join(apartments_df, "apartment_id")
        .selectExpr(
            "apartment_id",
            "gap_from AS vacant_from",
            "gap_to AS vacant_to",
            "datediff(gap_to, gap_from) + 1 AS vacant_days",
            "gap_to = until AS is_ongoing",
        )
    )


def tenancy_survival(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Compute Kaplan-Meier curves of tenancy length per apartment type.

    Ongoing tenancies are right-censored. The window functions run over counts per length in days,
    so partition size is bounded by the date range.
    """
    store = open_store(spark, store)
    apartment_types_df = store.current("apartments").selectExpr(
        "id AS apartment_id", "apartment_type_id"
    )
    tenancies_df = (
        get_tenancy_periods(store)
        .withColumn("until", store.report_date("tenants"))
        .filter("first_day <= until")
        .selectExpr(
            "id",
            "apartment_id",
            "datediff(least(last_day, until), first_day) + 1 AS length_days",
            "last_day <= until AS has_ended",
        )
    )
    type_window = Window.partitionBy("apartment_type_id")
    conditional_survival = 1 - safe_divide("ended", "at_risk")
    return (
        lookup_join(tenancies_df, apartment_types_df, "apartment_id", spread_by="id")
        .groupBy("apartment_type_id", "length_days")
        .agg(F.count("*").alias("tenancies"), F.count_if("has_ended").alias("ended"))
        .withColumn(
            "at_risk",
            F.sum("tenancies").over(type_window.orderBy(F.desc("length_days"))),
        )
        .filter("ended > 0")
        .select(
            "apartment_type_id",
            "length_days",
            "at_risk",
            "ended",
            F.product(conditional_survival)
            .over(type_window.orderBy("length_days"))
            .alias("survival"),
        )
    )
