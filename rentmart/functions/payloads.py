"""Helpers for document payloads, which the source exports as JSON arrays of byte values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejects input that the JSON parser tolerates, such as null elements and trailing text.
_INTEGER_ARRAY_PATTERN = r"^[ \t\n\r]*+\[[-0123456789, \t\n\r]*+\][ \t\n\r]*+\z"


def decode_payload(column: str) -> Column:
    """Decode a JSON array of integers from -128 to 255 into binary; null for any other input.

    Negative values are treated as signed bytes. Latin-1 maps the first 256 code points to the
    bytes of the same value, which converts the array to binary without leaving the JVM.
    """

    def to_binary(values: Column) -> Column:
        is_out_of_range = (F.array_min(values) < -128) | (F.array_max(values) > 255)
        characters = F.transform(values, lambda value: F.char(value.bitwiseAND(255)))
        content = F.encode(F.array_join(characters, ""), "ISO-8859-1")
        return F.when(is_out_of_range, None).otherwise(content)

    # Wrap in a single-element array so the JSON is parsed once, however often it is referenced.
    wrapped_values = F.array(F.from_json(column, "array<int>"))
    return F.when(
        F.col(column).rlike(_INTEGER_ARRAY_PATTERN),
        F.transform(wrapped_values, to_binary)[0],
    )


def chunk_text(column: str, chunk_size: int) -> Column:
    """Split text into chunks of ``chunk_size`` code points. Null or empty text is one chunk."""
    chunks = F.regexp_extract_all(column, F.lit(f"(?s).{{1,{chunk_size}}}+"), 0)
    return F.when(F.length(column) > chunk_size, chunks).otherwise(F.array(column))
