"""Normalized match keys and hashes for identifying people and rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmart.functions.text import folded

SUBSCRIBER_DIGITS = 9


def phone_key(column: str) -> Column:
    """Extract the subscriber number without country code or punctuation; null if too short."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(
        F.length(digits) >= SUBSCRIBER_DIGITS, F.right(digits, F.lit(SUBSCRIBER_DIGITS))
    )


def email_key(column: str) -> Column:
    """Normalize an email address, returning null for placeholders without ``@``."""
    return F.when(F.col(column).contains("@"), folded(column))


def salted_hash(column: str, salt: Column) -> Column:
    """Return the hex SHA-256 of the salt plus the normalized text; null for null or blank text."""
    return F.sha2(F.concat(salt, folded(column)), 256)


def hash_row(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 row hash for change detection.

    Values are length-prefixed, so the serialization is unambiguous and null differs from any string.
    """
    string_exprs = (f"CAST({name} AS string)" for name in columns)
    concat_args = ", ".join(
        f"CAST(nvl(octet_length({expr}), -1) AS string), {expr}"
        for expr in string_exprs
    )
    return F.expr(f"unhex(sha2(concat_ws(':', {concat_args}), 256))")
