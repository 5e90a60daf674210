"""Normalize and compare manually entered text, ignoring case and surrounding spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({column})), '')")


def folded_code(column: str) -> Column:
    """Trim and lowercase a code. Values without a digit, such as ``N/A``, become null."""
    return F.expr(f"CASE WHEN {column} RLIKE '[0-9]' THEN lower(trim({column})) END")


def equals_normalized(column: str, expected: str) -> Column:
    """Check whether the normalized text equals the lowercase ``expected`` value. Never null."""
    return F.expr(f"lower(trim({column}))").eqNullSafe(expected)
