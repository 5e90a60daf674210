"""Overlaps and gaps in date intervals. Bounds are inclusive; a null end date means open-ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.functions.dates import to_month_index
from rentmart.operators.joins import lookup_join, many_to_many_join
from rentmart.runtime.scratch import materialize


def find_overlapping_pairs(periods: DataFrame, key: str) -> DataFrame:
    """Return pairs of overlapping periods with the same ``key``, as ``earlier`` and ``later``.

    ``periods`` has the key, ``id``, ``first_day`` and ``last_day``. Two periods overlap if and only
    if the later one starts within the earlier. Each period is therefore joined only to those that
    start in a month it covers, so cost scales with the number of overlaps, not group size squared.
    """
    period = F.struct("first_day", "id", "last_day")
    periods = materialize(periods.select(key, "id", "first_day", "last_day"), "periods")
    starts = periods.select(
        key, to_month_index("first_day").alias("month"), period.alias("later")
    )
    is_covered = (F.col("month") >= to_month_index("first_day")) & (
        F.col("last_day").isNull() | (F.col("month") <= to_month_index("last_day"))
    )
    covered_months = (
        lookup_join(
            periods,
            starts.select(key, "month").distinct(),
            key,
            spread_by="id",
            how="inner",
        )
        .filter(is_covered)
        .select(key, "month", period.alias("earlier"))
    )
    return (
        many_to_many_join(covered_months, starts, [key, "month"], spread_by="earlier")
        .filter("earlier < later")
        .filter("earlier.last_day IS NULL OR later.first_day <= earlier.last_day")
        .select(key, "earlier", "later")
    )


def find_overlap_spans(periods: DataFrame, key: str) -> DataFrame:
    """Return the maximal spans where a ``key``'s periods overlap, with peak concurrency ``most``.

    Starts and ends are pre-aggregated into a net change per day, so the sort sees at most one row
    per key and calendar day, and no self-join is needed.
    """
    by_day = Window.partitionBy(key).orderBy("day")
    is_overlap_start = F.expr("running >= 2 AND running - change < 2")
    return (
        periods.selectExpr(
            key, "stack(2, first_day, 1, last_day + 1, -1) AS (day, change)"
        )
        .filter("day IS NOT NULL")
        .groupBy(key, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("running", F.sum("change").over(by_day))
        .withColumn("until", F.lead("day").over(by_day) - 1)
        .withColumn(
            "first_day", F.max(F.when(is_overlap_start, F.col("day"))).over(by_day)
        )
        .filter("running >= 2")
        .groupBy(key, "first_day")
        .agg(F.max_by("until", "day").alias("last_day"), F.max("running").alias("most"))
    )


def find_gaps(periods: DataFrame, key: str, end_date: Column) -> DataFrame:
    """Return the maximal spans that no period covers, from a key's first start to ``end_date``.

    Periods that start on the same day are merged first, so the sort sees at most one row per key
    and calendar day.
    """
    by_start = Window.partitionBy(key).orderBy("first_day")
    return (
        periods.withColumn("until", end_date)
        .filter("first_day <= until")
        .groupBy(key, "until", "first_day")
        .agg(F.max(F.coalesce("last_day", "until")).alias("last_day"))
        .select(
            key,
            (F.max("last_day").over(by_start) + 1).alias("gap_from"),
            F.coalesce(F.lead("first_day").over(by_start) - 1, "until").alias("gap_to"),
            "until",
        )
        .filter("gap_from <= gap_to")
    )
