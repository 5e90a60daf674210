"""Tests for interval overlap and gap detection against a brute-force, day-by-day reference."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations, groupby

import pytest

from rentmart.functions.dates import time_literal
from rentmart.operators.frames import create_literal_df
from rentmart.operators.intervals import (
    find_overlap_spans,
    find_overlapping_pairs,
    find_gaps,
)
from tests.support.comparison import collect_sorted_rows

KEYS = range(12)
DAYS = [date(2024, 1, 20) + timedelta(offset) for offset in range(160)]


def random_periods() -> list[tuple]:
    rng, periods = random.Random(11), []
    for period_id in range(70):
        first_day = rng.choice(DAYS[:100])
        length = rng.choice([0, 0, 1, 2, 5, 10, 10, 20, 45, None])
        last_day = None if length is None else first_day + timedelta(length)
        periods.append(
            (period_id, rng.choice([0, 0, 0, 0, *KEYS]), first_day, last_day)
        )
    return periods


PERIODS = random_periods()


@pytest.fixture
def periods(spark, as_on_a_cluster):
    return create_literal_df(
        spark, PERIODS, "id bigint, key bigint, first_day date, last_day date"
    )


def covered_days(period: tuple) -> set[date]:
    *_, first_day, last_day = period
    return {day for day in DAYS if first_day <= day <= (last_day or day)}


def occupancy(key: int) -> list[tuple[date, int]]:
    day_sets = [covered_days(period) for period in PERIODS if period[1] == key]
    return [(day, sum(day in days for days in day_sets)) for day in DAYS]


def test_overlapping_pairs_match_brute_force(periods):
    pairs_df = find_overlapping_pairs(periods, "key").selectExpr(
        "earlier.id AS a", "later.id AS b"
    )
    assert sorted(map(sorted, collect_sorted_rows(pairs_df))) == [
        [a[0], b[0]]
        for a, b in combinations(PERIODS, 2)
        if a[1] == b[1] and covered_days(a) & covered_days(b)
    ]


def test_overlap_spans_match_brute_force(periods):
    expected = []
    for key in KEYS:
        for is_overlap, run in groupby(occupancy(key), lambda entry: entry[1] > 1):
            days, counts = zip(*run)
            if is_overlap:
                last_day = None if days[-1] == DAYS[-1] else days[-1]
                expected.append((key, days[0], last_day, max(counts)))
    assert collect_sorted_rows(find_overlap_spans(periods, "key")) == expected


def test_gaps_match_brute_force(periods):
    cutoff_date, expected = DAYS[90], []
    for key in KEYS:
        was_occupied = False
        for is_occupied, run in groupby(
            occupancy(key)[:91], lambda entry: entry[1] > 0
        ):
            days = [day for day, _ in run]
            if was_occupied and not is_occupied:
                expected.append((key, days[0], days[-1], cutoff_date))
            was_occupied |= is_occupied
    assert (
        collect_sorted_rows(find_gaps(periods, "key", time_literal(cutoff_date)))
        == expected
    )
