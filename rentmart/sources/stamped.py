"""Helpers for extract files named by timestamp and table, e.g. ``2025-06-30_23-35_Tenants.csv``.

Seconds and fractional seconds are optional, as in ``23-35-07.25``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import (
    CSV_SUFFIX_PATTERN,
    EXTRACTED_SOURCES,
    SNAPSHOT_TS_COLUMN,
    SourceTable,
)
from rentmart.functions.dates import parse_time
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.sources.csv_extracts import SOURCE_FILE, read_layouts
from rentmart.sources.headers import find_layouts

_FILENAME_PATTERN = (
    r"(\d{4}-\d\d-\d\d)_(\d\d-\d\d(?:-\d\d(?:\.\d{1,6})?)?)_([A-Za-z]+)"
    + CSV_SUFFIX_PATTERN
)
_PATH_PATTERN = rf"/{_FILENAME_PATTERN}(?:/[^/]+)?$"


def format_timestamped_name(timestamp: datetime, file_stem: str) -> str:
    """Return the file name for an extract of table ``file_stem`` taken at ``timestamp``."""
    seconds = f"-{timestamp:%S.%f}" if timestamp.second or timestamp.microsecond else ""
    return f"{timestamp:%Y-%m-%d_%H-%M}{seconds}_{file_stem}.csv"


def stamp_of(path: str) -> datetime:
    """Parse the timestamp from a file's name, or from a part file's parent directory name."""
    date_part, time_part, _ = re.search(_PATH_PATTERN, path).groups()
    return parse_time(f"{date_part} {time_part.replace('-', ':')}")


def timestamp_from_path(path: str) -> Column:
    """Parse timestamps from a column of paths; the Column equivalent of ``stamp_of``."""
    path_suffix = F.substring_index(path, "/", -3)
    date_part = F.regexp_extract(path_suffix, _PATH_PATTERN, 1)
    time_part = F.replace(
        F.regexp_extract(path_suffix, _PATH_PATTERN, 2), F.lit("-"), F.lit(":")
    )
    return F.concat_ws(" ", date_part, time_part).cast("timestamp_ntz")


def list_timestamped_files(
    spark: SparkSession, folder: str, tables: Iterable[SourceTable]
) -> dict[SourceTable, list[str]]:
    """List the timestamped extracts in ``folder`` by table, ignoring non-matching file names."""
    tables_by_stem = {table.file_stem: table for table in tables}
    paths_by_table = defaultdict(list)
    for name in HadoopFileSystem(spark).names(folder):
        match = re.fullmatch(_FILENAME_PATTERN, name)
        if match and match[3].lower() in tables_by_stem:
            paths_by_table[tables_by_stem[match[3].lower()]].append(f"{folder}/{name}")
    return dict(paths_by_table)


def read_timestamped_files(
    spark: SparkSession, table: SourceTable, paths: list[str]
) -> DataFrame:
    """Read one table's timestamped files, tagging each raw row with its file's timestamp."""
    df = read_layouts(spark, find_layouts(spark, paths, table))
    return df.withColumn(table.stamp, timestamp_from_path(SOURCE_FILE)).drop(
        SOURCE_FILE
    )


def catalogue_timestamped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, key count and ID range of each timestamped extract in ``folder``."""
    paths_by_table = list_timestamped_files(spark, folder, EXTRACTED_SOURCES)

    def read_ids(table: SourceTable) -> DataFrame:
        df = read_timestamped_files(spark, table, paths_by_table[table])
        return df.selectExpr(
            f"'{table.file_stem}' AS table_name",
            SNAPSHOT_TS_COLUMN,
            "id",
            "true AS is_row",
        )

    # Add a placeholder row per file so that header-only files still appear in the catalogue.
    placeholders_df = create_literal_df(
        spark,
        [
            (table.file_stem, path)
            for table, paths in paths_by_table.items()
            for path in paths
        ],
        "table_name string, path string",
    ).select(
        "table_name",
        timestamp_from_path("path").alias(SNAPSHOT_TS_COLUMN),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(False).alias("is_row"),
    )
    return (
        union_by_name([placeholders_df, *parallel_map(spark, read_ids, paths_by_table)])
        .groupBy("table_name", SNAPSHOT_TS_COLUMN)
        .agg(
            F.count_if("is_row").alias("row_count"),
            F.count_distinct("id").alias("key_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
