"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operators' columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a document join key that works even if the id is null or shared by different texts."""
    # Cast to the exact type the key has once materialized, so joins can reuse an earlier shuffle.
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
