"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentmart.operators.frames import create_literal_df
from rentmart.operators.joins import (
    semi_join,
    lookup_join,
    many_to_many_join,
    left_join_children,
)
from tests.support.comparison import get_final_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are 1, a quarter are null; hot key 9 has no parent."""
    keys = (
        [1] * 200 + [None] * 150 + [9] * 50 + [2, 3, 4, 8] * 3 + list(range(100, 288))
    )
    return create_literal_df(spark, enumerate(keys), "id bigint, key bigint")


@pytest.fixture
def parents(spark):
    rows = [(key, f"parent {key}") for key in (1, 2, 3, 5, None, 100)]
    return create_literal_df(spark, rows, "key bigint, label string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(as_on_a_cluster, facts, parents, how):
    salted_df = lookup_join(facts, parents, "key", spread_by="id", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(parents, "key", how)
    )


def test_inaccurate_key_counts_do_not_affect_join_result(
    as_on_a_cluster, spark, facts, parents
):
    unrepresentative_df = create_literal_df(
        spark, [(5,)] * 40 + [(2,)] * 40, "key bigint"
    )
    salted_df = lookup_join(
        facts, parents, "key", spread_by="id", keys_like=unrepresentative_df
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(parents, "key", "left")
    )


def test_hot_and_null_keys_are_distributed_across_all_partitions(
    as_on_a_cluster, facts, parents
):
    joined_df = lookup_join(facts, parents, "key", spread_by="id")
    key_partitions = collect_sorted_rows(
        joined_df.select("key", F.spark_partition_id().alias("task"))
    )
    for hot_key in (1, None):
        assert {partition for key, partition in key_partitions if key == hot_key} == {
            0,
            1,
            2,
            3,
        }


def test_small_dimension_is_broadcast_without_counting_keys(facts, parents):
    plan = get_final_plan(lookup_join(facts, parents, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_left_join_children_emits_no_spurious_unmatched_rows(
    as_on_a_cluster, spark, facts, parents
):
    # Duplicate child rows share a salt, so the other salt buckets for key 5 have no match.
    children_df = facts.union(
        create_literal_df(spark, [(900, 5)] * 30, "id bigint, key bigint")
    )
    joined_df = left_join_children(parents, children_df, "key", child_key="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        parents.join(children_df, "key", "left")
    )


def test_many_to_many_join_matches_plain_join(facts, parents):
    right_df = parents.union(parents.withColumn("label", F.upper("label")))
    joined_df = many_to_many_join(facts, right_df, "key", spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(right_df, "key")
    )


def test_semi_join_with_key_set_too_large_to_broadcast(spark, as_on_a_cluster):
    df = spark.range(-500, 500).selectExpr(
        "string(id % 3) AS kind", "nullif(id, 0) AS id"
    )
    keys_df = spark.range(-700, 700, 7).selectExpr("nullif(id, 0) AS id", "'0' AS kind")
    assert collect_sorted_rows(semi_join(df, keys_df), "id") == [
        (n,) for n in range(-483, 500, 21) if n
    ]
