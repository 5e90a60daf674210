"""Sessionization of payments that a tenant splits up because of the per-transfer limit."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.catalog import FEED_SOURCE
from rentmart.functions.amounts import MONEY, TOTAL_TYPE, amount_or_zero, total
from rentmart.functions.cells import typed
from rentmart.functions.dates import day_of, minutes_interval, time_literal
from rentmart.operators.frames import union_by_name
from rentmart.payments.statement import is_payment
from rentmart.sinks.increments import TOMBSTONE_COL
from rentmart.streaming.arrivals import collect_distinct_dates, date_in, expand_dates
from rentmart.streaming.tables import FeedTable

SESSION_GAP_MINUTES = 30


class PaymentSessions(FeedTable):
    """Groups each tenant's payments into sessions with a maximum gap of 30 minutes.

    Spark's session windows require a watermark and so drop late data. Here a line can extend a
    stored session or merge two, however late it arrives. A tenant's lines in the same fixed
    30-minute slot always share a session and are pre-aggregated, so even a high-volume account
    contributes at most 48 rows per day to the sort.
    """

    schema = (
        "tenant_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
        f" line_count bigint, total {TOTAL_TYPE}, first_day date, last_day date"
    )
    key = ("tenant_id", "session_start")
    line_schema = f"tenant_id bigint, transaction_date timestamp_ntz, amount {MONEY}"

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return (
            typed(feed_df, FEED_SOURCE)
            .filter(is_payment())
            .select("mpesa_id", "tenant_id", "transaction_date", "amount")
            .dropna(subset=["tenant_id", "transaction_date"])
            .withColumn("day", day_of("transaction_date"))
        )

    def changes(self, lines_df: DataFrame) -> DataFrame:
        minute_offset_sql = (
            "timestampdiff(MINUTE, TIMESTAMP_NTZ '1900-01-01', transaction_date)"
        )
        slot = F.expr(f"{minute_offset_sql} DIV {SESSION_GAP_MINUTES} AS slot")
        slots_df = lines_df.groupBy("tenant_id", slot).agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            F.count("*").alias("line_count"),
            total("amount").alias("total"),
        )
        tenants_df = lines_df.select("tenant_id").distinct()
        existing_df = self.table.read(
            _may_overlap_dates(expand_dates(collect_distinct_dates(lines_df), 1, 1)),
            tenants_df,
        )
        date_cols = {
            "first_day": day_of("session_start"),
            "last_day": day_of("session_end"),
        }
        return _merge_sessions(union_by_name([existing_df, slots_df])).withColumns(
            date_cols
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("first_day", "last_day")


def _may_overlap_dates(dates: Collection[date]) -> Column:
    """Build a predicate for stored sessions that may overlap the dates. Most span a single day."""
    if not dates:
        return F.lit(False)
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    overlaps = (last_day >= time_literal(min(dates))) & (
        first_day <= time_literal(max(dates))
    )
    return overlaps & (date_in("first_day", dates) | (first_day < last_day))


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the stored sessions merged into them."""
    tenant_window = Window.partitionBy("tenant_id").orderBy("session_start", "slot")
    prev_max_end = F.max("session_end").over(
        tenant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= prev_max_end + minutes_interval(
        SESSION_GAP_MINUTES
    )
    session_window = Window.partitionBy("tenant_id", "start")
    is_superseded = F.expr("slot IS NULL AND session_start > start")
    return (
        intervals_df.withColumn("is_first", ~is_within_gap.eqNullSafe(True))
        .withColumn(
            "start",
            F.max(F.expr("IF(is_first, session_start, NULL)")).over(tenant_window),
        )
        .select(
            "tenant_id",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("line_count").over(session_window).alias("line_count"),
            amount_or_zero(F.sum("total").over(session_window)).alias("total"),
            F.count("slot").over(session_window).alias("slots_gained"),
            "is_first",
            is_superseded.alias(TOMBSTONE_COL),
        )
        .filter(f"slots_gained > 0 AND (is_first OR {TOMBSTONE_COL})")
    )
