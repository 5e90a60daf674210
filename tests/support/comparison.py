"""Helpers for comparing results with each other, with literal rows and with DuckDB output."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rentmart.catalog import SOURCES


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(store: str, query: str) -> pa.Table:
    """Run a DuckDB query against the store's tables and return an Arrow table."""
    return pa.table(_connect_duckdb(store).sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    assert collect_sorted_rows(actual, *exact_cols) == collect_sorted_rows(
        expected, *exact_cols
    )
    for name in float_cols:
        pairs = zip(
            collect_sorted_rows(actual, *exact_cols, name),
            collect_sorted_rows(expected, *exact_cols, name),
        )
        for (*row, left), (*_, right) in pairs:
            assert (
                left is right if None in (left, right) else math.isclose(left, right)
            ), row


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return each file's modification time, so tests can check that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the DataFrame and return the total shuffle bytes from its final plan statistics."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    sizes = re.findall(r"ShuffleQueryStage.*?sizeInBytes=(\S+) (.)", plan.getvalue())
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


@cache
def _connect_duckdb(store: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCES:
        connection.read_parquet(f"{store}/{name}.parquet").create_view(name)
    return connection
