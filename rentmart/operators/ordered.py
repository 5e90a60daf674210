"""Running totals and other ordered computations over groups of any size.

A plain window sorts a whole group in one task. Here the rows are first range-partitioned by (group,
order) into ranges of similar size, so a large group spans many ranges. Each range is handled by an
ordinary window, then combined with a summary of partial aggregates from the group's other ranges.
Only the first and last group of a range can extend into another range, so the summary has at most
two rows per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentmart.runtime.scratch import materialize
from rentmart.runtime.session import get_shuffle_partitions

_RANGE_ID_COL = "_range"


class WindowFrame(Enum):
    """The rows of a group that a running aggregate covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    ONWARD = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    reach: WindowFrame


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running sum of the non-null values, which is 0 if there are none."""
    return RunningAggregate(
        F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), value, frame
    )


def running_count(frame: WindowFrame = WindowFrame.SO_FAR) -> RunningAggregate:
    """Define a running row count. With the default frame it numbers a group's rows from 1."""
    return running_sum(F.lit(1), frame)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running maximum of the non-null values."""
    return RunningAggregate(F.max, F.greatest, value, frame)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Define a running minimum of the non-null values."""
    return RunningAggregate(F.min, F.least, value, frame)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within a group. With no keys, all rows form one group.
    """
    ranged_df = _assign_range_ids(df, keys, order_by)
    partials = ranged_df.groupBy(*keys, _RANGE_ID_COL).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_range_cols, result_cols = {}, {}
    for name, spec in aggregates.items():
        cross_range_cols[f"_outside_{name}"] = _cross_range_aggregate(spec, name, keys)
        within_range = spec.aggregate(spec.value).over(
            _within_range_window(spec.reach, keys, order_by)
        )
        result_cols[name] = spec.combine(F.col(f"_outside_{name}"), within_range)
    return (
        _join_range_summary(ranged_df, partials, keys, cross_range_cols)
        .withColumns(result_cols)
        .drop(_RANGE_ID_COL, *cross_range_cols)
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Collect ``value_col`` from up to ``count`` preceding rows into ``output_col``, oldest first.

    ``order_by`` must be unique within a group, and ``value_col`` must not contain nulls.
    """
    ranged_df = _assign_range_ids(df, keys, order_by)
    range_window = Window.partitionBy(*keys, _RANGE_ID_COL)
    reverse_rank = F.row_number().over(range_window.orderBy(*map(F.desc, order_by)))
    range_tails = (
        _repartition_by_range_id(ranged_df)
        .withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") <= count)
        .groupBy(*keys, _RANGE_ID_COL)
        .agg(
            F.sort_array(F.collect_list(F.struct("_from_end", value_col)), False)[
                value_col
            ].alias(output_col)
        )
    )
    preceding_ranges = (
        Window.partitionBy(*keys).orderBy(_RANGE_ID_COL).rowsBetween(-count, -1)
    )
    cross_range_cols = {
        "_outside": F.flatten(F.collect_list(output_col).over(preceding_ranges))
    }
    within_range = F.collect_list(value_col).over(
        range_window.orderBy(*order_by).rowsBetween(-count, -1)
    )
    return (
        _join_range_summary(ranged_df, range_tails, keys, cross_range_cols)
        .withColumn(
            output_col, F.concat(F.coalesce("_outside", F.array()), within_range)
        )
        .withColumn(
            output_col,
            F.slice(
                output_col, F.greatest(F.size(output_col) - count + 1, F.lit(1)), count
            ),
        )
        .drop(_RANGE_ID_COL, "_outside")
    )


def _assign_range_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Spark resamples range bounds on every evaluation, so materialize the ids before reusing them.
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_ID_COL, F.spark_partition_id()
    )
    return materialize(ranged_df, "ranges")


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    # A window's own hash partitioning would assign several ranges to some tasks.
    return ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), _RANGE_ID_COL
    )


def _within_range_window(
    frame: WindowFrame, keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*keys, _RANGE_ID_COL)
    if frame is WindowFrame.WHOLE:
        return window
    # Spark recomputes a shrinking frame for every row, so reverse the sort to get a growing frame.
    window = window.orderBy(
        *(map(F.desc, order_by) if frame is WindowFrame.ONWARD else order_by)
    )
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if frame is WindowFrame.BEFORE else 0
    )


def _cross_range_aggregate(
    spec: RunningAggregate, partial_col: str, keys: Sequence[str]
) -> Column:
    preceding, following = (
        spec.aggregate(partial_col).over(
            Window.partitionBy(*keys)
            .orderBy(direction)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for direction in (F.asc(_RANGE_ID_COL), F.desc(_RANGE_ID_COL))
    )
    if spec.reach is WindowFrame.WHOLE:
        return spec.combine(preceding, following)
    return following if spec.reach is WindowFrame.ONWARD else preceding


def _join_range_summary(
    ranged_df: DataFrame,
    partials: DataFrame,
    keys: Sequence[str],
    cross_range_cols: dict[str, Column],
) -> DataFrame:
    """Join ``cross_range_cols`` by group and range onto groups that span multiple ranges."""
    # A struct join key is null-safe: it matches even if one of its fields is null.
    join_key = F.struct(*keys, _RANGE_ID_COL).alias("_part")
    summary = (
        partials.withColumns(
            {
                **cross_range_cols,
                "_ranges": F.count("*").over(Window.partitionBy(*keys)),
            }
        )
        .filter("_ranges > 1")
        .select(join_key, *cross_range_cols)
    )
    keyed_df = _repartition_by_range_id(ranged_df).select("*", join_key)
    return keyed_df.join(F.broadcast(summary), "_part", "left").drop("_part")
