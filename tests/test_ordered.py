"""Tests for ordered operators on groups spanning partitions, checked against plain Python."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rentmart.operators.frames import create_literal_df
from rentmart.operators.nearest import find_nearest_in_time
from rentmart.operators.ordered import (
    WindowFrame,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_preceding_values,
    with_running_aggregates,
)
from rentmart.operators.quantiles import count_total_and_median
from rentmart.operators.repeats import deduplicate_by_key
from tests.support.comparison import get_final_plan, collect_sorted_rows
from tests.support.sessions import settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "id bigint, key bigint, value bigint"
_rng = random.Random(3)
ROWS = [
    (
        row_id,
        _rng.choice([1, 1, 1, 1, None, None, 2, row_id]),
        _rng.choice([None, *range(-5, 20)]),
    )
    for row_id in range(10, 310)
]


def get_non_null_values(key, since=0, before=1_000) -> list[int]:
    rows = (row for row in ROWS if since <= row[0] < before)
    return [value for _, row_key, value in rows if row_key == key and value is not None]


def test_running_aggregates_for_each_window_frame(spark):
    result_df = with_running_aggregates(
        create_literal_df(spark, ROWS, SCHEMA),
        ["key"],
        ["id"],
        so_far=running_sum("value"),
        before=running_max("value", WindowFrame.BEFORE),
        onward=running_min("value", WindowFrame.ONWARD),
        whole=running_sum("value", WindowFrame.WHOLE),
    )
    assert collect_sorted_rows(
        result_df, "id", "so_far", "before", "onward", "whole"
    ) == [
        (
            row_id,
            sum(get_non_null_values(key, before=row_id + 1)),
            max(get_non_null_values(key, before=row_id), default=None),
            min(get_non_null_values(key, since=row_id), default=None),
            sum(get_non_null_values(key)),
        )
        for row_id, key, _ in ROWS
    ]


def test_global_row_numbering_is_evenly_partitioned(spark):
    numbered_df = with_running_aggregates(
        create_literal_df(spark, ROWS, SCHEMA), [], ["id"], number=running_count()
    )
    rows = collect_sorted_rows(
        numbered_df.select("id", "number", F.spark_partition_id().alias("task"))
    )
    assert [row_number for _, row_number, _ in rows] == list(range(1, len(ROWS) + 1))
    assert (
        sorted(Counter(partition for *_, partition in rows).values())
        == [len(ROWS) // 4] * 4
    )


@pytest.mark.parametrize("partitions", ["4", "80"])
def test_preceding_values_span_range_partitions(spark, partitions):
    df = create_literal_df(spark, ROWS, SCHEMA).filter("value IS NOT NULL")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = collect_sorted_rows(
            with_preceding_values(df, ["key"], ["id"], "value", 6, "last"), "id", "last"
        )
    assert result == [
        (row_id, get_non_null_values(key, before=row_id)[-6:])
        for row_id, key, value in ROWS
        if value is not None
    ]


def test_median_is_exact(spark):
    result_df = count_total_and_median(
        create_literal_df(spark, ROWS, SCHEMA), ["key"], "value"
    )
    groups = {
        key: get_non_null_values(key) for _, key, value in ROWS if value is not None
    }
    assert {
        key: tuple(aggregates) for key, *aggregates in collect_sorted_rows(result_df)
    } == {
        key: (len(values), sum(values), statistics.median(values))
        for key, values in groups.items()
    }


def test_deduplication_applies_partial_limit_before_shuffle(spark):
    latest_df = deduplicate_by_key(
        create_literal_df(spark, ROWS + ROWS, SCHEMA), ["key"], greatest="id"
    )
    assert collect_sorted_rows(latest_df) == sorted(
        {row[1]: row for row in ROWS}.values()
    )
    assert "row_number(), 1, Partial" in get_final_plan(latest_df)


def test_finds_nearest_candidate_and_candidate_count(spark):
    rng = random.Random(5)
    start = datetime(2025, 3, 8)

    def generate_events(count: int) -> list[tuple]:
        timestamps = [None, *(start + timedelta(hours=hour) for hour in range(80))]
        return [
            (i, rng.choice([1, 1, 2, None]), rng.choice(timestamps))
            for i in range(count)
        ]

    events = generate_events(80)
    candidates = generate_events(60)
    expected = []
    for event_id, key, event_ts in events:
        matches = sorted(
            (abs(candidate_ts - event_ts), candidate_ts, candidate_id)
            for candidate_id, candidate_key, candidate_ts in candidates
            if None not in (key, event_ts, candidate_ts)
            if candidate_key == key
            and abs(candidate_ts - event_ts) <= timedelta(hours=2)
        )
        expected.append((event_id, matches[0][2] if matches else None, len(matches)))

    schema = "id bigint, key bigint, at timestamp_ntz"
    input_dfs = (
        create_literal_df(spark, rows, schema) for rows in (events, candidates)
    )
    result_df = find_nearest_in_time(*input_dfs, ["key"], within_hours=2)
    assert (
        collect_sorted_rows(
            result_df.selectExpr("id", "nearest.id AS nearest", "candidate_count")
        )
        == expected
    )
