"""Running totals of the mobile-money feed, maintained without losing late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import FEED_SOURCE
from rentmart.functions.amounts import MONEY, TOTAL_TYPE, total
from rentmart.functions.cells import typed
from rentmart.functions.dates import day_of, explode_range, hours_interval
from rentmart.functions.text import folded
from rentmart.operators.frames import union_by_name
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.payments.statement import is_payment
from rentmart.sinks.increments import KeyedTable
from rentmart.streaming.arrivals import collect_distinct_dates, date_in, expand_dates
from rentmart.streaming.tables import FeedTable

LATE_AFTER_HOURS = 72
WINDOW_DAYS = 7


class DailyTotals(FeedTable):
    """Daily line counts and totals by transaction type. Very late or undated lines are quarantined.

    Lateness is computed from each line's own timestamps, so file arrival order has no effect.
    """

    schema = f"day date, kind string, line_count bigint, total {TOTAL_TYPE}"
    key = ("day", "kind")
    line_schema = f"kind string, amount {MONEY}"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.set_aside = KeyedTable(
            spark,
            f"{self.folder}/set_aside",
            f"{FEED_SOURCE.stored_schema}, reason string",
            [FEED_SOURCE.key.raw_name],
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        is_late = F.col(FEED_SOURCE.stamp) > F.col("transaction_date") + hours_interval(
            LATE_AFTER_HOURS
        )
        reason = F.when(F.col("transaction_date").isNull(), "undated").when(
            is_late, "late"
        )
        return typed(feed_df.withColumn("line", F.struct("*")), FEED_SOURCE).select(
            "mpesa_id",
            day_of("transaction_date").alias("day"),
            folded("transaction_type").alias("kind"),
            "amount",
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("line")).alias("line"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.filter("reason IS NOT NULL").select(
            "line.*", "reason"
        )
        self.set_aside.upsert(
            batch_id, deduplicate_by_key(quarantined_df, [FEED_SOURCE.key.raw_name])
        )
        super().store(
            batch_df.filter("reason IS NULL").drop("line", "reason"), batch_id
        )

    def changes(self, lines_df: DataFrame) -> DataFrame:
        existing_df = self.table.read(date_in("day", collect_distinct_dates(lines_df)))
        return _aggregate_totals(
            union_by_name([existing_df, _lines_to_totals(lines_df)]), *self.key
        )


class TenantTotals(FeedTable):
    """Each tenancy's net mobile-money total and its latest line by transaction time."""

    schema = (
        f"tenant_id bigint, line_count bigint, net_total {TOTAL_TYPE}, first_at timestamp_ntz,"
        f" last_at timestamp_ntz, last_mpesa_id string, last_amount {MONEY}"
    )
    key = ("tenant_id",)
    line_schema = f"tenant_id bigint, transaction_date timestamp_ntz, amount {MONEY}"

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        lines_df = typed(feed_df, FEED_SOURCE).select(
            "mpesa_id", "tenant_id", "transaction_date", "amount"
        )
        return lines_df.dropna().withColumn("day", day_of("transaction_date"))

    def changes(self, lines_df: DataFrame) -> DataFrame:
        existing_df = self.table.read(keys=lines_df.select("tenant_id").distinct())
        time_col = "transaction_date"
        amount_col = "amount"
        line_totals_df = lines_df.select(
            "tenant_id",
            F.lit(1),
            amount_col,
            time_col,
            time_col,
            "mpesa_id",
            amount_col,
        )
        return (
            existing_df.union(line_totals_df)
            .groupBy("tenant_id")
            .agg(
                F.sum("line_count").alias("line_count"),
                total("net_total").alias("net_total"),
                F.min("first_at").alias("first_at"),
                F.max(F.struct("last_at", "last_mpesa_id", "last_amount")).alias(
                    "last"
                ),
            )
            .select("tenant_id", "line_count", "net_total", "first_at", "last.*")
        )


class BuildingCollections(FeedTable):
    """Payment totals per building over a seven-day sliding window.

    ``buildings`` maps each ``tenancy_id`` to its ``building_id``. Each batch is pre-aggregated by
    tenancy and day so that a high-volume account does not skew the join, then aggregated by
    building and day before each row is exploded into its seven windows.
    """

    schema = f"building_id bigint, first_day date, last_day date, line_count bigint, total {TOTAL_TYPE}"
    key = ("building_id", "first_day")
    line_schema = f"tenant_id bigint, amount {MONEY}"

    def __init__(self, spark: SparkSession, folder: str, buildings: DataFrame) -> None:
        super().__init__(spark, folder)
        self._buildings = buildings.withColumnRenamed("tenancy_id", "tenant_id")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return (
            typed(feed_df, FEED_SOURCE)
            .filter(is_payment() & F.col("transaction_date").isNotNull())
            .select(
                "mpesa_id",
                "tenant_id",
                day_of("transaction_date").alias("day"),
                "amount",
            )
        )

    def changes(self, lines_df: DataFrame) -> DataFrame:
        tenant_totals_df = _aggregate_totals(
            _lines_to_totals(lines_df), "tenant_id", "day"
        )
        increments_df = (
            _aggregate_totals(
                tenant_totals_df.join(self._buildings, "tenant_id", "left"),
                "building_id",
                "day",
            )
            .withColumn("days_in", explode_range(F.lit(0), F.lit(WINDOW_DAYS - 1)))
            .withColumn("first_day", F.date_sub("day", "days_in"))
        )
        existing_df = self.table.read(
            date_in(
                "first_day",
                expand_dates(collect_distinct_dates(lines_df), WINDOW_DAYS - 1, 0),
            )
        )
        return (
            union_by_name([existing_df, increments_df])
            .groupBy(*self.key)
            .agg(*_sum_aggregates(), F.count("day").alias("days_added"))
            .filter("days_added > 0")
            .withColumn("last_day", F.date_add("first_day", WINDOW_DAYS - 1))
        )


def _lines_to_totals(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_count", F.lit(1)).withColumnRenamed(
        "amount", "total"
    )


def _sum_aggregates() -> tuple[Column, Column]:
    return F.sum("line_count").alias("line_count"), total("total").alias("total")


def _aggregate_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    return totals_df.groupBy(*keys).agg(*_sum_aggregates())
