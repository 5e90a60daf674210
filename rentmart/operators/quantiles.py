"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.functions.amounts import total
from rentmart.operators.ordered import WindowFrame, running_sum, with_running_aggregates


def count_total_and_median(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the ``count``, ``total`` and exact ``median`` of each group's non-null amounts.

    Spark's built-in median collects all distinct values of a group in one task. This function
    instead counts each value and finds where the cumulative count crosses the midpoint.
    """
    value_counts = (
        df.filter(F.col(amount_col).isNotNull()).groupBy(*keys, amount_col).count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [amount_col],
        last_place=running_sum("count"),
        places=running_sum("count", WindowFrame.WHOLE),
    )
    lower_median = F.min(F.when(F.expr("2 * last_place >= places"), F.col(amount_col)))
    upper_median = F.min(F.when(F.expr("2 * last_place > places"), F.col(amount_col)))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        total(F.col(amount_col) * F.col("count")).alias("total"),
        ((lower_median + upper_median) / 2).alias("median"),
    )


def array_median(array_col: str) -> Column:
    """Return the exact median of a short array, or null if it is empty."""
    sorted_values = F.sort_array(array_col)
    size = F.size(array_col)
    lower_median = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper_median = F.get(sorted_values, F.shiftright(size, 1))
    return (lower_median + upper_median) / 2
