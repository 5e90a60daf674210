"""SparkSession setup and temporary configuration overrides for tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rentmart.operators.joins import ROWS_PER_SALT_CONF_KEY
from rentmart.runtime.scratch import SHARED_FOLDER_SETTING
from rentmart.runtime.session import get_or_create_session

# Exercises large-data code paths on small inputs: automatic broadcast joins are off, hot keys are
# salted and groups span several partitions. Also sets a non-UTC session time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    ROWS_PER_SALT_CONF_KEY: "5",
}


def start_session(shared_folder: Path) -> SparkSession:
    """Get or create a local session that allows two attempts per task to mimic cluster retries."""
    conf = {
        SHARED_FOLDER_SETTING: str(shared_folder),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    spark = SparkSession.getActiveSession() or get_or_create_session(
        "tests", "local[8,2]", conf
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def precompute_results(
    request: pytest.FixtureRequest, job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Run ``job`` for the ``name`` parameter of each selected test that uses the calling fixture.

    Stage scheduling dominates runtime on small data, so running jobs concurrently saves minutes.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda name=name: job(name).toArrow()) for name in names
        }
