"""Stream deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.operators.repeats import deduplicate_by_key
from rentmart.sinks.increments import BatchLog


class DeduplicatedLog(BatchLog):
    """A log that stores each row of a stream once, in the batch where it first appeared.

    Rows with the same ``key`` are duplicates and so share the same ``date_col`` value. Each batch
    is therefore checked only against stored rows with matching dates. This needs no watermark or
    state store, and duplicates are reduced before the shuffle, so heavy duplication causes no skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        date_col: str = "day",
    ) -> None:
        super().__init__(spark, folder, schema)
        self._key = list(key)
        self._day = date_col

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append and return the previously unseen rows. A replayed batch returns the same rows."""
        if not self.batches():
            self.append(batch_id, deduplicate_by_key(rows, self._key))
        elif not self.holds(batch_id):
            join_key = F.struct(*self._key)
            with reused(deduplicate_by_key(rows, self._key)) as incoming_df:
                existing_df = self.read().filter(
                    date_in(self._day, collect_distinct_dates(incoming_df, self._day))
                )
                seen_keys_df = existing_df.select(join_key.alias("known"))
                self.append(
                    batch_id,
                    incoming_df.join(
                        seen_keys_df, join_key == F.col("known"), "left_anti"
                    ),
                )
        return self.read([batch_id])

    def before(self, batch_id: int, dates: Iterable[date | None]) -> DataFrame:
        """Return the rows for the given dates from batches before ``batch_id``."""
        earlier_ids = [
            stored_id for stored_id in self.batches() if stored_id < batch_id
        ]
        return self.read(earlier_ids).filter(date_in(self._day, dates))


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block to avoid recomputing it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_distinct_dates(rows: DataFrame, date_col: str = "day") -> set[date | None]:
    """Collect the distinct values of a date column, which is safe given its low cardinality.

    Data skipping works on dates but not on ``timestamp_ntz``, so the stored tables have a date
    column alongside each timestamp that batches use for lookups.
    """
    return {day for (day,) in rows.select(date_col).distinct().collect()}


def expand_dates(dates: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return the dates plus the given number of days before and after each."""
    return {
        day + timedelta(offset)
        for day in dates
        for offset in range(-days_before, days_after + 1)
    }


def date_in(date_col: str, dates: Iterable[date | None]) -> Column:
    """Build a null-aware IN predicate on a date column that supports data skipping."""
    dates = set(dates)
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)
    return predicate | F.isnull(date_col) if None in dates else predicate
