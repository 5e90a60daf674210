"""Remove duplicate and superseded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], greatest: str | None = None
) -> DataFrame:
    """Keep each key's row with the highest value in column ``greatest``, or any row if omitted.

    Spark applies the rank limit both before and after the shuffle, so at most one row per key and
    input partition is shuffled, even for hot keys. Shuffling whole rows is faster than
    ``dropDuplicates``, which aggregates each string column separately.
    """
    partition_by = ", ".join(keys)
    order_by = f"{greatest} DESC" if greatest else partition_by
    rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_sql} AS _rank").filter("_rank = 1").drop("_rank")
