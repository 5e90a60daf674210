"""Lossless reading and writing of CSV extracts with headers.

All readers accept either a single file or a directory of part files that each have a header.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rentmart.catalog import Field, FieldType, SourceTable
from rentmart.functions.cells import typed
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.operators.ordered import running_count, with_running_aggregates
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import scratch_path
from rentmart.runtime.session import clone_session
from rentmart.sinks.warehouse import Warehouse
from rentmart.sources.csv_records import read_records
from rentmart.sources.headers import ExtractError, CsvLayout, find_layouts

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"
RECORD_ERRORS = ("too_few_cells", "too_many_cells", "bad_id")

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
WRITE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "emptyValue": "",
    "lineSep": "\n",
}
# With a negligible file open cost, Spark splits even a small file across all cores.
_MAX_PARALLELISM_CONF = {"spark.sql.files.openCostInBytes": "1"}


def write_extract(
    raw_df: DataFrame,
    table: SourceTable,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write raw rows to a new directory of part files, using the source system's headers."""
    select_exprs = (f"{column.raw_name} AS {column.header}" for column in table.fields)
    writer = raw_df.selectExpr(*select_exprs, *partition_by).write.partitionBy(
        *partition_by
    )
    writer.options(**WRITE_OPTIONS).csv(location)


def read_extract(spark: SparkSession, location: str, table: SourceTable) -> DataFrame:
    """Read an extract's raw rows: IDs as integers, other columns as strings, empty cells as null.

    Raises ``ExtractError`` if a header has missing or unknown columns. A record with any of the
    ``RECORD_ERRORS`` fails the job that reads it.
    """
    return read_layouts(spark, find_layouts(spark, [location], table)).drop(SOURCE_FILE)


def read_numbered_records(
    spark: SparkSession, location: str, table: SourceTable
) -> DataFrame:
    """Read all records, even malformed ones, with a 1-based ``record_no`` and a ``cell_count``.

    All cells are strings. Empty or missing cells are null, and cells beyond the header are dropped.
    The read is split across all cores. Raises ``ExtractError`` if the header is invalid.
    """
    read_session = clone_session(spark, _MAX_PARALLELISM_CONF)
    path = scratch_path(spark, "records")
    records_df = union_by_name(
        read_layout_records(read_session, layout).selectExpr(
            "file",
            "place",
            "size(cells) AS cell_count",
            *(
                f"{cell_sql(layout, column)} AS {column.raw_name}"
                for column in table.fields
            ),
        )
        for layout in find_layouts(spark, [location], table)
    )
    records_df.write.parquet(path)
    staged_df = spark.read.schema(records_df.schema).parquet(path)
    numbered_df = with_running_aggregates(
        staged_df, [], ["file", "place"], record_no=running_count()
    )
    return numbered_df.select("record_no", "cell_count", *table.raw_names)


def read_extract_with_schema_drift(
    location: str, table: SourceTable, warehouse: Warehouse
) -> DataFrame:
    """Read files with differing headers into typed rows tagged with their ``source_file``.

    Only the key column is required. Other missing columns are null, and unknown columns are
    dropped. A drift report with one row per layout is written to ``<table>_header_drift``.
    """
    spark = warehouse.spark
    layouts = find_layouts(spark, [location], table, may_drift=True)
    drift_rows = [
        (
            layout.first_file,
            len(layout.files),
            *map(",".join, (layout.missing, layout.extra, layout.misspelt)),
        )
        for layout in layouts
    ]
    for first_file, _, *drift in drift_rows:
        if any(drift):
            log.warning(
                "header of %s: missing [%s], extra [%s], misspelt [%s]",
                first_file,
                *drift,
            )
    schema = "first_file string, file_count int, missing string, extra string, misspelt string"
    warehouse.replace(
        f"{table.name}_header_drift", create_literal_df(spark, drift_rows, schema)
    )
    return typed(read_layouts(spark, layouts), table)


def find_extracts(
    spark: SparkSession, folder: str, tables: Iterable[SourceTable]
) -> dict[str, list[CsvLayout]]:
    """Find each table's ``<table>.csv`` in ``folder``, ignoring case, and validate its header.

    Raises a single ``ExtractError`` listing all missing files and invalid headers.
    """
    file_names = HadoopFileSystem(spark).names(folder)

    def try_find_layouts(table: SourceTable) -> list[CsvLayout] | ExtractError:
        matching_names = list(filter(table.is_in_file, file_names))
        if not matching_names:
            return ExtractError(f"no file {table.file_stem}.csv")
        try:
            return find_layouts(
                spark, [f"{folder}/{name}" for name in matching_names], table
            )
        except ExtractError as exc:
            return exc

    results = parallel_map(spark, try_find_layouts, tables)
    errors = [str(result) for result in results if isinstance(result, ExtractError)]
    if errors:
        raise ExtractError(f"{folder}: {'; '.join(errors)}")
    return {layouts[0].table.name: layouts for layouts in results}


def read_layouts(spark: SparkSession, layouts: Sequence[CsvLayout]) -> DataFrame:
    """Read one table's raw rows with their ``source_file``. A malformed record fails the job.

    For tables with a string key, an empty key is valid.
    """
    require_key = layouts[0].table.key.kind is FieldType.ID
    raise_error_sql = (
        f"raise_error('broken record <' || fault || ' in ' || {SOURCE_FILE} || '>')"
    )
    valid_df = validate_records(spark, layouts, require_key).filter(
        f"IF(fault IS NULL, true, {raise_error_sql})"
    )
    return valid_df.drop("record", "fault")


def validate_records(
    spark: SparkSession, layouts: Sequence[CsvLayout], require_key: bool = True
) -> DataFrame:
    """Return all raw rows with their ``source_file``, record text and ``fault`` (null if valid).

    A valid ID consists of digits with an optional minus sign and fits in a bigint. An empty key is
    also flagged as ``bad_id`` when ``require_key`` is set.
    """
    return union_by_name(
        _validate_layout_records(spark, layout, require_key) for layout in layouts
    )


def read_layout_records(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    """Read all files of one layout with ``read_records``."""
    files_by_termination: dict[bool, dict[str, int]] = defaultdict(dict)
    for path, size in layout.files.items():
        files_by_termination[path not in layout.unterminated][path] = size
    return union_by_name(
        read_records(spark, files, layout.separator, is_terminated)
        for is_terminated, files in files_by_termination.items()
    )


def cell_sql(layout: CsvLayout, column: Field) -> str:
    """Return SQL that selects a column from a record's ``cells``, or null if empty or missing."""
    if column not in layout.fields:
        return "CAST(NULL AS string)"
    return f"get(cells, {layout.fields.index(column)})"


@contextmanager
def refusing_broken_records(table: SourceTable) -> Iterator[None]:
    """Re-raise Spark failures caused by the table's malformed records as ``ExtractError``.

    The message omits the record because it may contain personal data.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        match = re.search(
            rf"broken record <((?:{'|'.join(RECORD_ERRORS)}) in .*?)>", str(exc)
        )
        if not match:
            raise
        raise ExtractError(f"{table.name}: a record is broken: {match[1]}") from exc


def _validate_layout_records(
    spark: SparkSession, layout: CsvLayout, require_key: bool
) -> DataFrame:
    table = layout.table
    column_count = len(layout.fields)
    column_exprs = {column: cell_sql(layout, column) for column in table.fields}
    bad_id_conditions = [f"{require_key} AND {column_exprs[table.key]} IS NULL"]
    for column, cell in column_exprs.items():
        if column.kind is FieldType.ID:
            column_exprs[column] = f"try_cast({cell} AS bigint)"
            is_unparseable = (
                f"{column_exprs[column]} IS NULL OR ltrim('-0123456789', {cell}) != ''"
            )
            bad_id_conditions.append(f"{cell} IS NOT NULL AND ({is_unparseable})")
    fault_sql = f"""CASE
        WHEN size(cells) < {column_count} THEN 'too_few_cells'
        WHEN size(cells) > {column_count} THEN 'too_many_cells'
        WHEN {" OR ".join(bad_id_conditions)} THEN 'bad_id'
    END"""
    return read_layout_records(spark, layout).selectExpr(
        *(f"{expr} AS {column.raw_name}" for column, expr in column_exprs.items()),
        f"file AS {SOURCE_FILE}",
        "make_valid_utf8(record) AS record",
        f"{fault_sql} AS fault",
    )
