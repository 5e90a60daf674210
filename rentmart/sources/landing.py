"""Ingest CSV extracts into an extract store.

Each extract is written as one partition, so ingestion is idempotent. Statement lines use their
download's timestamp as the received time. Downstream jobs treat an extract's rows with the same key
as duplicates, so a table is rejected if such rows conflict or if any record is malformed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, SourceTable
from rentmart.functions.dates import time_literal
from rentmart.functions.identifiers import hash_row
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.sources.csv_extracts import (
    SOURCE_FILE,
    find_extracts,
    read_layouts,
    refusing_broken_records,
)
from rentmart.sources.headers import ExtractError
from rentmart.sources.stamped import (
    read_timestamped_files,
    stamp_of,
    list_timestamped_files,
)
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store


def ingest_timestamped_files(
    spark: SparkSession, folder: str, store: StoreOrPath
) -> list[str]:
    """Ingest files with a timestamp in their name and return the table names."""
    paths_by_table, store = list_timestamped_files(
        spark, folder, SOURCES.values()
    ), open_store(spark, store)

    def ingest(table: SourceTable) -> str:
        paths = paths_by_table[table]
        return _ingest_table(
            store,
            table,
            read_timestamped_files(spark, table, paths),
            map(stamp_of, paths),
        )

    return parallel_map(spark, ingest, paths_by_table)


def ingest_folder(
    spark: SparkSession, folder: str, snapshot_ts: datetime, store: StoreOrPath
) -> list[str]:
    """Ingest each file named like ``Tenants.csv`` as one extract and return the table names."""
    file_names, store = HadoopFileSystem(spark).names(folder), open_store(spark, store)
    tables = [
        table for table in SOURCES.values() if any(map(table.is_in_file, file_names))
    ]
    layouts = find_extracts(spark, folder, tables)

    def ingest(table: SourceTable) -> str:
        df = read_layouts(spark, layouts[table.name]).drop(SOURCE_FILE)
        return _ingest_table(
            store,
            table,
            df.withColumn(table.stamp, time_literal(snapshot_ts)),
            [snapshot_ts],
        )

    return parallel_map(spark, ingest, tables)


def _ingest_table(
    store: ExtractStore,
    table: SourceTable,
    df: DataFrame,
    timestamps: Iterable[datetime],
) -> str:
    key_column = table.key.raw_name
    row_hashes_df = df.select(
        table.stamp, key_column, hash_row(table.raw_names[1:])
    ).distinct()
    conflicts_df = (
        row_hashes_df.groupBy(table.stamp, key_column).count().filter("count > 1")
    )
    with refusing_broken_records(table):
        conflict_count, first_key = conflicts_df.agg(
            F.count("*"), F.min(key_column)
        ).first()
    if conflict_count:
        raise ExtractError(f"{table.name}: different records have the key {first_key}")
    store.put(table.name, df)
    if table.is_extracted:
        for timestamp in set(timestamps) - set(store.stamps(table.name)):
            store.put_empty(table.name, timestamp)
    return table.name
