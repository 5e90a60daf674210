"""Fuzzy matching of strings within edit distance 2, using blocking keys to avoid a cross join."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.operators.joins import many_to_many_join
from rentmart.runtime.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5


def find_fuzzy_matches(texts: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return ``text_a``, ``text_b`` and ``distance`` for each pair at Levenshtein distance 1 or 2.

    ``texts`` must have distinct values in ``text``. If the shorter string of a pair is split into
    segments, two edits affect at most two of them, and the rest appear in the longer string at
    known offsets. Each string is therefore indexed with every pair of segments omitted, and probes
    for the keys it would share with a string up to two characters shorter. No pair is missed.
    Increasing ``num_segments`` gives more blocking keys per string but fewer false candidates.
    """
    # Each string expands to about 60 keys, so even a small input is worth repartitioning.
    texts = texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")
    omitted_pairs = list(combinations(range(num_segments), MAX_EDIT_DISTANCE))
    probe_patterns = [
        (first, second, length_diff, shift)
        for first, second in omitted_pairs
        for length_diff in range(MAX_EDIT_DISTANCE + 1)
        for shift in _candidate_offsets(length_diff, has_middle=second > first + 1)
    ]
    index_patterns = [(first, second, 0, 0) for first, second in omitted_pairs]
    index_df = _with_blocking_keys(texts, index_patterns, num_segments).toDF(
        "key", "text_a"
    )
    probe_df = _with_blocking_keys(texts, probe_patterns, num_segments).toDF(
        "key", "text_b"
    )
    return (
        many_to_many_join(index_df, probe_df, "key", spread_by="text_a")
        .filter("length(text_a) < length(text_b) OR text_a < text_b")
        .select(
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _candidate_offsets(length_diff: int, has_middle: bool) -> list[int]:
    """Return the one-edit shifts of the middle part that let a second edit reach ``length_diff``."""
    return (
        [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
        if has_middle
        else [0]
    )


def _with_blocking_keys(
    texts: DataFrame, patterns: list[tuple[int, int, int, int]], num_segments: int
) -> DataFrame:
    """Return one row per string and pattern, keyed by a hash of all but the two omitted segments."""

    def segment_start(segment: str) -> str:
        return f"CAST(({segment}) * size DIV {num_segments} AS int)"

    patterns_sql = ", ".join(f"struct{pattern}" for pattern in patterns)
    middle_start = segment_start("gap_1 + 1")
    prefix = f"left(text, {segment_start('gap_1')})"
    middle = f"substr(text, {middle_start} + shift + 1, {segment_start('gap_2')} - {middle_start})"
    suffix = f"right(text, size - {segment_start('gap_2 + 1')})"
    return (
        texts.selectExpr(
            "text", f"inline(array({patterns_sql})) AS (gap_1, gap_2, longer_by, shift)"
        )
        .withColumn("size", F.length("text") - F.col("longer_by"))
        .filter("size >= 0")
        .selectExpr(
            f"xxhash64(size, gap_1, gap_2, {prefix}, {middle}, {suffix}) AS key", "text"
        )
    )
