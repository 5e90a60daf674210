"""Pre-load validation of the latest extracts.

A load overwrites the warehouse with its input. An export that is truncated, is missing a column or
has a new date format is still valid CSV, and is only caught by comparison with the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES, SNAPSHOT_TS_COLUMN, Field, SourceTable
from rentmart.functions.cells import build_parse_sql
from rentmart.functions.dates import day_of, time_literal
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.sources.store import StoreOrPath, open_store

# Maximum value at which each check still passes.
THRESHOLDS = {
    "days_behind": 0,
    "rows_lost": 0.05,
    "cells_emptied": 0.2,
    "cells_unreadable": 0.05,
}


def extract_fitness(
    spark: SparkSession, store: StoreOrPath, limits: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Return one row per check and table or column, with ``measured`` and ``passed`` results.

    ``days_behind`` is how far a table's latest extract lags the latest of any table. The other
    metrics are fractions: the drop in distinct ids and in fill rate since the previous extract, and
    the share of non-null values that fail to parse. Only the latest two extracts are read, and only
    their ids are shuffled.
    """
    store = open_store(spark, store)
    timestamps_by_table = store.stamps_by_table(
        table.name for table in EXTRACTED_SOURCES
    )
    snapshots = [
        (name, ts)
        for name, timestamps in timestamps_by_table.items()
        for ts in timestamps[-2:]
    ]
    latest_ts = max((ts for _, ts in snapshots), default=datetime.min)
    # Add a placeholder row per extract so that empty extracts are counted too.
    snapshots_df = create_literal_df(
        spark, snapshots, f"table_name string, {SNAPSHOT_TS_COLUMN} timestamp_ntz"
    )

    def read_latest_two(table: SourceTable) -> DataFrame:
        df = store.extracts(table.name, timestamps_by_table[table.name][-2:])
        return df.withColumn("table_name", F.lit(table.name))

    extracts = {table: read_latest_two(table) for table in EXTRACTED_SOURCES}
    ids_df = union_by_name(
        [
            snapshots_df,
            *(df.select(*snapshots_df.columns, "id") for df in extracts.values()),
        ]
    )
    threshold_map = F.create_map(
        *(F.lit(item) for entry in limits.items() for item in entry)
    )
    return (
        union_by_name([_column_checks(extracts), _table_checks(ids_df, latest_ts)])
        .withColumn(
            "allowed", F.try_element_at(threshold_map, "check_name").cast("double")
        )
        .withColumn("passed", F.col("measured") <= F.col("allowed"))
        .filter("passed IS NOT NULL")
    )


def _table_checks(ids_df: DataFrame, latest_ts: datetime) -> DataFrame:
    id_counts_df = ids_df.groupBy("table_name", SNAPSHOT_TS_COLUMN).agg(
        F.count_distinct("id").alias("ids")
    )
    metrics = {
        "days_behind": F.datediff(
            time_literal(latest_ts.date()), day_of(SNAPSHOT_TS_COLUMN)
        ),
        "rows_lost": 1 - F.try_divide("ids", "before"),
    }
    return (
        _get_latest_with_previous(id_counts_df, ["table_name"], "ids")
        .withColumns(metrics)
        .unpivot("table_name", list(metrics), "check_name", "measured")
    )


def _column_checks(extracts: Mapping[SourceTable, DataFrame]) -> DataFrame:
    def compute_rates(table: SourceTable) -> DataFrame:
        rates_expr = F.expr(
            f"array({', '.join(map(_fill_and_unreadable_rates_sql, table.fields[1:]))}) AS columns"
        )
        rates_df = (
            extracts[table].groupBy("table_name", SNAPSHOT_TS_COLUMN).agg(rates_expr)
        )
        return rates_df.select("table_name", SNAPSHOT_TS_COLUMN, F.inline("columns"))

    key_cols = ["table_name", "column_name"]
    return (
        _get_latest_with_previous(
            union_by_name(map(compute_rates, extracts)), key_cols, "filled"
        )
        .withColumn("cells_emptied", F.col("before") - F.col("filled"))
        .unpivot(
            key_cols, ["cells_emptied", "cells_unreadable"], "check_name", "measured"
        )
    )


def _fill_and_unreadable_rates_sql(column: Field) -> str:
    """Build aggregate SQL for a column's fill rate and its parse failure rate among non-nulls."""
    filled_count_sql = f"count({column.raw_name})"
    parsed_count_sql = (
        f"count({build_parse_sql(column.raw_name, column.kind)})"
        if column.is_parsed
        else "NULL"
    )
    return (
        f"struct('{column.raw_name}' AS column_name, {filled_count_sql} / count(*) AS filled,"
        f" try_divide({filled_count_sql} - {parsed_count_sql}, {filled_count_sql}) AS cells_unreadable)"
    )


def _get_latest_with_previous(
    df: DataFrame, key_cols: Sequence[str], metric_col: str
) -> DataFrame:
    """Return the latest row per key, with the previous extract's ``metric_col`` as ``before``."""
    window = Window.partitionBy(*key_cols).orderBy(SNAPSHOT_TS_COLUMN)
    return (
        df.withColumn("before", F.lag(metric_col).over(window))
        .withColumn("is_newest", F.lead(SNAPSHOT_TS_COLUMN).over(window).isNull())
        .filter("is_newest")
    )
