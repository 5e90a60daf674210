"""Incremental matching of the payment feed against the receipts stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import FEED_SOURCE, SOURCES
from rentmart.functions.amounts import MONEY
from rentmart.functions.cells import typed
from rentmart.functions.dates import day_of, hours_interval
from rentmart.functions.text import folded, folded_code
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.payments.statement import is_payment
from rentmart.sinks.increments import TOMBSTONE_COL
from rentmart.sources.store import is_live
from rentmart.streaming.arrivals import (
    DeduplicatedLog,
    collect_distinct_dates,
    reused,
    expand_dates,
)
from rentmart.streaming.tables import StreamingTable

RECEIPT_WINDOW_DAYS = 2
_EVENT_SCHEMA = f"mpesa_id string, receipt_id bigint, code string, at timestamp_ntz, day date, amount {MONEY}"


class ReceiptedPayments(StreamingTable):
    """Joins each payment line to every receipt that references its code within the next two days.

    An unmatched line gets a row with a null receipt, which is deleted if a match arrives later.
    Spark's stream-stream outer join could emit that row only after a watermark had ruled out late
    receipts, so both sides are written to an event log instead. New lines are joined to receipts
    from the following two days, and new receipts to previously stored lines from the preceding two
    days. Previously stored rows are never rejoined to each other.
    """

    schema = (
        "mpesa_id string, receipt_id bigint, line_time timestamp_ntz, receipt_time timestamp_ntz,"
        f" line_amount {MONEY}, receipt_amount {MONEY}"
    )
    key = ("mpesa_id", "receipt_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._arrivals = DeduplicatedLog(
            spark, f"{self.folder}/arrivals", _EVENT_SCHEMA, self.key
        )

    def prepare(self, feed_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        event_time = F.col("transaction_date").alias("at")
        lines_df = typed(feed_df, FEED_SOURCE).filter(is_payment())
        lines_df = lines_df.select(
            "mpesa_id", folded("mpesa_id").alias("code"), event_time, "amount"
        )
        receipts_df = (
            typed(receipts_df, SOURCES["receipts"])
            .filter(is_live())
            .withColumnsRenamed({"id": "receipt_id", "receipt_amount": "amount"})
            .select(
                "receipt_id",
                folded_code("reference_no").alias("code"),
                event_time,
                "amount",
            )
            .filter("code IS NOT NULL")
        )
        return (
            union_by_name([lines_df, receipts_df])
            .filter("at IS NOT NULL")
            .withColumn("day", day_of("at"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._arrivals.add(batch_id, batch_df)
        new_lines_df = _lines(new_events_df, is_new=True)
        new_receipts_df = _select_receipts(new_events_df)
        window_days = RECEIPT_WINDOW_DAYS
        lookahead_dates = expand_dates(
            collect_distinct_dates(new_lines_df, "line_day"), 0, window_days
        )
        lookback_dates = expand_dates(
            collect_distinct_dates(new_receipts_df, "receipt_day"), window_days, 0
        )
        old_lines_df = _lines(
            self._arrivals.before(batch_id, lookback_dates), is_new=False
        )
        all_receipts_df = new_receipts_df.union(
            _select_receipts(self._arrivals.before(batch_id, lookahead_dates))
        )
        matches_df = union_by_name(
            [
                _match_receipts(new_lines_df, all_receipts_df),
                _match_receipts(old_lines_df, new_receipts_df),
            ]
        )
        # Insert a null-receipt row for new unmatched lines; tombstone it for newly matched old lines.
        unmatched_changes_df = (
            union_by_name([matches_df, new_lines_df])
            .groupBy("mpesa_id", "line_time", "line_amount", "is_new_line")
            .agg((F.count("receipt_id") > 0).alias(TOMBSTONE_COL))
            .filter(F.col(TOMBSTONE_COL) != F.col("is_new_line"))
        )
        with reused(matches_df):
            self.table.upsert(
                batch_id, union_by_name([matches_df, unmatched_changes_df])
            )


def _lines(events_df: DataFrame, is_new: bool) -> DataFrame:
    return events_df.filter("mpesa_id IS NOT NULL").selectExpr(
        "code",
        "mpesa_id",
        "at AS line_time",
        "day AS line_day",
        "amount AS line_amount",
        f"{is_new} AS is_new_line",
    )


def _select_receipts(events_df: DataFrame) -> DataFrame:
    return events_df.filter("receipt_id IS NOT NULL").selectExpr(
        "code",
        "receipt_id",
        "at AS receipt_time",
        "day AS receipt_day",
        "amount AS receipt_amount",
    )


def _match_receipts(lines_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    window_end = F.col("line_time") + hours_interval(24 * RECEIPT_WINDOW_DAYS)
    candidates_df = lookup_join(
        receipts_df, lines_df, "code", spread_by="receipt_id", how="inner"
    )
    return candidates_df.filter(
        F.col("receipt_time").between(F.col("line_time"), window_end)
    )
