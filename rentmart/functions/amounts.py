"""Money arithmetic. Amounts stay decimal, so totals never depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
