"""Streaming file sources that pick up new files regardless of their modification time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmart.catalog import SourceTable
from rentmart.operators.frames import create_literal_df
from rentmart.sources.stamped import read_timestamped_files

# By default, Spark silently skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "365000d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw, timestamped rows from the Parquet files found recursively under ``input_dir``."""
    options = {"recursiveFileLookup": True, **_stream_options(files_per_batch)}
    return spark.readStream.load(input_dir, "parquet", table.stored_schema, **options)


def stream_timestamped_csv_paths(
    spark: SparkSession,
    input_dir: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``path`` of each of the table's timestamped CSV files, for ``read_batch_rows``.

    Other tables' files in ``input_dir`` are ignored.
    """
    case_insensitive_name = "".join(
        f"[{char}{char.upper()}]" for char in f"{table.file_stem}.csv"
    )
    pattern = f"{input_dir}/*_{case_insensitive_name}{{,.gz,.bz2}}"
    files_df = spark.readStream.load(
        pattern, "binaryFile", _FILE_SCHEMA, **_stream_options(files_per_batch)
    )
    return files_df.select("path")


def read_batch_rows(batch_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the raw, timestamped rows of a micro-batch from a Parquet or CSV path stream.

    CSV files are read as in batch jobs: split across tasks, with columns mapped by header. A header
    mismatch or a malformed record fails the stream.
    """
    if batch_df.columns != ["path"]:
        return batch_df
    spark = batch_df.sparkSession
    paths = [row.path for row in batch_df.collect()]
    return (
        read_timestamped_files(spark, table, paths)
        if paths
        else create_literal_df(spark, [], table.stored_schema)
    )


def _stream_options(files_per_batch: int | None) -> dict[str, object]:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": _MAX_FILE_AGE, **rate_limit}
