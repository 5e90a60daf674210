"""Track row changes across successive full snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.catalog import SNAPSHOT_TS_COLUMN


def with_previous_version(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's version per snapshot as ``now``, with its previous version as ``before``.

    Both are structs of the snapshot timestamp and ``columns``. Duplicates are removed map-side
    before the single shuffle, so a key has one element per snapshot however often its rows repeat.
    """
    versions = df.groupBy(*keys).agg(
        F.collect_set(F.struct(SNAPSHOT_TS_COLUMN, *columns)).alias("seen")
    )
    by_snapshot = Window.partitionBy(*keys).orderBy(f"now.{SNAPSHOT_TS_COLUMN}")
    return versions.select(*keys, F.explode("seen").alias("now")).withColumn(
        "before", F.lag("now").over(by_snapshot)
    )


def differs(old_col: str, new_col: str, columns: Sequence[str]) -> Column:
    """Return whether two structs differ in any of ``columns``, using null-safe equality."""
    return ~F.expr(
        " AND ".join(f"{old_col}.{name} <=> {new_col}.{name}" for name in columns)
    )


def differing_columns(old_col: str, new_col: str, columns: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of the columns in which two structs differ."""
    changed_names = (
        F.when(differs(old_col, new_col, [name]), name) for name in sorted(columns)
    )
    return F.concat_ws(",", *changed_names)


def join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, with the rows as ``old`` and ``new`` structs, null if absent."""
    return old_df.select(key, F.struct("*").alias("old")).join(
        new_df.select(key, F.struct("*").alias("new")), key, "full"
    )
