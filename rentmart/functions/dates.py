"""Date and timestamp helpers. Nothing here depends on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(value: date | datetime) -> Column:
    """Build a ``date`` or ``timestamp_ntz`` literal."""
    sql_type = "timestamp_ntz" if isinstance(value, datetime) else "date"
    return F.expr(f"{sql_type} '{value}'")


def moments(times: Iterable[datetime]) -> Column:
    """Build a literal array of ``timestamp_ntz`` values."""
    literals = ", ".join(f"'{time}'" for time in times)
    return F.expr(f"CAST(array({literals}) AS array<timestamp_ntz>)")


def is_time_in(column: str, times: Iterable[datetime]) -> Column:
    """Build an ``IN`` predicate on a timestamp column that allows partition pruning."""
    return F.col(column).isin([time_literal(time) for time in times])


def format_partition_name(column: str, value: date | datetime) -> str:
    """Return Spark's partition directory name for a date or timestamp value."""
    text = str(value).rstrip("0") if "." in str(value) else str(value)
    return f"{column}={text.replace(':', '%3A')}"


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp with optional seconds and up to six fractional digits."""
    datetime_part, _, fraction = text.partition(".")
    return datetime.fromisoformat(datetime_part).replace(
        microsecond=int(f"{fraction:0<6}")
    )


def day_of(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({time} AS date)")


def truncate_to_month(time: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.expr(f"trunc(CAST({time} AS date), 'month')")


def to_month_index(column: Column | str) -> Column:
    """Convert a date to months since January of year 0, so consecutive months differ by one."""
    return F.year(column) * 12 + F.month(column) - 1


def from_month_index(column: str) -> Column:
    """Convert a ``to_month_index`` value back to the first day of its month."""
    return F.expr(f"make_date(CAST({column} DIV 12 AS int), {column} % 12 + 1, 1)")


def explode_range(start: Column, end: Column) -> Column:
    """Explode an inclusive range into one row per integer or day; no rows if reversed or null."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def minutes_interval(minutes: int) -> Column:
    """Build an interval literal of the given number of minutes."""
    return F.expr(f"INTERVAL {minutes} MINUTES")


def hours_interval(hours: int) -> Column:
    """Build an interval literal of the given number of hours."""
    return F.expr(f"INTERVAL {hours} HOURS")
