"""Resumable star schema load, published atomically so that readers never see a partial load."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.plans.star import (
    SNAPSHOT_TARGETS,
    TargetTable,
    split_dimensions_and_facts,
)
from rentmart.runtime.parallel import MAX_CONCURRENT_JOBS, parallel_map
from rentmart.runtime.scratch import scratch_path
from rentmart.sinks.releases import PublishedTables, Release
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store


class LoadStopped(Exception):
    """Raised by an ``after_write`` hook to stop a load, for example on a timeout."""


def get_release(store: ExtractStore, root: str) -> Release:
    """Return the release for the store's latest extracts.

    Its name is a hash of their timestamps and files, so a restart finds its earlier progress but
    never reuses tables built from extracts that have since been superseded or corrected.
    """
    stamps_by_table = store.stamps_by_table(
        target.source for target in SNAPSHOT_TARGETS
    )
    fingerprint = repr(
        [
            (stamps[-1:], store.newest_files(name))
            for name, stamps in stamps_by_table.items()
        ]
    )
    return Release(
        store.spark, root, hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
    )


def load_star(
    spark: SparkSession,
    store: StoreOrPath,
    root: str,
    after_write: Callable[[TargetTable], None] = lambda target: None,
    facts_at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[str, int]:
    """Load any incomplete tables, then publish all ten atomically.

    Incomplete tables are rewritten from scratch, ignoring partial output. ``after_write`` is called
    after a table is written and before it is marked complete. Lowering ``facts_at_once`` limits the
    work lost to an interruption. Returns the attempt number that completed each table.
    """
    store = open_store(spark, store)
    release = get_release(store, root)
    attempt = release.begin_attempt()
    completed = release.completed()

    def load_table(target: TargetTable) -> None:
        release.tables.replace(target.name, target.build(store.current))
        after_write(target)
        release.complete(target.name, attempt)

    dimensions, facts = split_dimensions_and_facts(
        [target for target in SNAPSHOT_TARGETS if target.name not in completed]
    )
    parallel_map(spark, load_table, dimensions)
    parallel_map(spark, load_table, facts, facts_at_once)
    release.publish(target.name for target in SNAPSHOT_TARGETS)
    return release.completed()


def star_load_resume(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Test recovery: stop a load at its first fact, resume it, and report visible row counts."""
    root = scratch_path(spark, "restart-drill")

    def stop_at_first_fact(target: TargetTable) -> None:
        if not target.is_dimension:
            raise LoadStopped(target.name)

    with suppress(LoadStopped):
        load_star(spark, store, root, stop_at_first_fact, facts_at_once=1)
    visible_after_stop = _count_published_rows(spark, root, "after_stop")
    completed = load_star(spark, store, root)
    visible_after_resume = _count_published_rows(spark, root, "at_end")

    completion_df = create_literal_df(
        spark, completed.items(), "table_name string, completed_in int"
    )
    return (
        union_by_name([completion_df, *visible_after_stop, *visible_after_resume])
        .groupBy("table_name")
        .agg(
            F.max("completed_in").alias("completed_in"),
            F.count_if(F.col("seen") == "after_stop").alias("rows_visible_after_stop"),
            F.count_if(F.col("seen") == "at_end").alias("row_count"),
        )
    )


def _count_published_rows(
    spark: SparkSession, root: str, phase: str
) -> list[DataFrame]:
    published = PublishedTables(spark, root)

    def read_tagged_rows(table: str) -> DataFrame:
        return published.read(table).selectExpr(
            f"'{table}' AS table_name", f"'{phase}' AS seen"
        )

    return parallel_map(spark, read_tagged_rows, published.names())
