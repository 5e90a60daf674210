"""A nearest-timestamp (as-of) join that avoids generating candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.functions.amounts import count_or_zero
from rentmart.functions.dates import hours_interval
from rentmart.operators.frames import union_by_name
from rentmart.operators.ordered import (
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)

# Sort order for events with the same timestamp. It makes both window bounds inclusive.
_OPENS, _CANDIDATE, _CENTRE, _CLOSES = range(4)


def find_nearest_in_time(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], within_hours: int
) -> DataFrame:
    """Return each probe's ``id``, ``nearest`` candidate with equal keys, and ``candidate_count``.

    Both DataFrames have ``id``, ``at`` and the keys; nulls never match. Ties go to the earlier
    candidate and then to the smaller id.

    Uses a sweep line: each probe emits events at its window start, its own timestamp and its window
    end. Running aggregates per key give the previous and next candidate, and the count as a
    difference of running totals. This takes one sort, however many rows share a key.
    """
    tolerance = hours_interval(within_hours)
    candidate_events = (
        candidates.dropna(subset=[*keys, "at"])
        .groupBy(*keys, "at")
        .agg(F.count("*").alias("candidates"), F.min("id").alias("candidate_id"))
        .withColumn("mark", F.lit(_CANDIDATE))
    )
    timestamp = F.col("at")
    event_times = {
        _OPENS: timestamp - tolerance,
        _CENTRE: timestamp,
        _CLOSES: timestamp + tolerance,
    }
    events = [
        F.struct(F.lit(kind).alias("mark"), time.alias("at"))
        for kind, time in event_times.items()
    ]
    probe_events = probes.select("id", *keys, F.inline(F.array(*events)))

    candidate = F.when(
        F.col("mark") == _CANDIDATE,
        F.struct(timestamp, F.col("candidate_id").alias("id")),
    )
    timeline = with_running_aggregates(
        union_by_name([probe_events, candidate_events]),
        keys,
        ["at", "mark", "id"],
        passed=running_sum("candidates"),
        before=running_max(candidate),
        after=running_min(candidate, WindowFrame.ONWARD),
    )
    is_next_nearer = F.expr("before IS NULL OR after.at - at < at - before.at")
    nearest = F.when(is_next_nearer, F.col("after")).otherwise(F.col("before"))
    signed_count = F.expr(
        f"CASE mark WHEN {_CLOSES} THEN passed WHEN {_OPENS} THEN -passed END"
    )
    return (
        timeline.filter(F.col("mark") != _CANDIDATE)
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("mark") == _CENTRE, nearest)).alias("nearest"),
            count_or_zero(F.sum(signed_count)).alias("candidate_count"),
        )
        .withColumn("nearest", F.when(F.col("candidate_count") > 0, F.col("nearest")))
    )
