"""Tests that results are unchanged when lost shuffle output is recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from rentmart.operators.joins import lookup_join, left_join_children
from rentmart.operators.ordered import running_sum, with_running_aggregates
from rentmart.sources.csv_records import read_records
from tests.support.sessions import settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_shuffle_ids(spark: SparkSession) -> set[int]:
    registered_ids = (
        spark._jsc.env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, registered_ids.split()))


def assert_recovers_from_shuffle_loss(df: DataFrame) -> None:
    """Assert that `df` returns the same rows after losing the first map output of each shuffle."""
    spark = df.sparkSession
    existing_ids = get_shuffle_ids(spark)
    expected = df.collect()

    spark_env = spark._jsc.env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = get_shuffle_ids(spark) - existing_ids
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
    remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))

    assert sorted(df.collect(), key=str) == sorted(expected, key=str)
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) > remaining_outputs


@pytest.fixture
def facts(spark) -> DataFrame:
    return spark.range(600, numPartitions=5).selectExpr(
        "id", "IF(id % 3 = 0, 1, id % 40) AS key"
    )


@pytest.fixture
def parents(spark) -> DataFrame:
    return spark.range(50, numPartitions=3).selectExpr("id AS key", "id * 10 AS label")


def test_salted_joins_recover_from_shuffle_loss(facts, parents):
    assert_recovers_from_shuffle_loss(
        lookup_join(facts, parents, "key", spread_by="id")
    )
    assert_recovers_from_shuffle_loss(
        left_join_children(parents, facts, "key", child_key="id")
    )


def test_running_totals_recover_from_shuffle_loss(facts):
    assert_recovers_from_shuffle_loss(
        with_running_aggregates(facts, ["key"], ["id"], so_far=running_sum("id"))
    )


def test_split_csv_read_recovers_from_shuffle_loss(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("".join(f'{i},"on\nthree\nlines"\n' for i in range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_recovers_from_shuffle_loss(
            read_records(spark, {str(path): path.stat().st_size})
        )
