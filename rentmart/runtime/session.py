"""Spark session helpers and the default configuration for these jobs.

The defaults only affect performance. The jobs produce the same results in any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single star schema load compiles more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "rentmart",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus ``overrides``, without affecting running jobs."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with tasks as threads in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
