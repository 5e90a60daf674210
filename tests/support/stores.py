"""Helpers for writing small extract stores and CSV extracts from dictionaries, without Spark."""

from __future__ import annotations

import csv
import os
import time
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentmart.catalog import SOURCES, FieldType, SourceTable

APRIL = datetime(2025, 4, 30, 23, 0)
MAY = datetime(2025, 5, 31, 23, 0)
JUNE = datetime(2025, 6, 30, 23, 0)

Rows = Iterable[Mapping[str, object]]


def write_rows(path: Path, table: SourceTable, rows: Rows) -> None:
    """Write raw rows to a Parquet file. The timestamp defaults to ``JUNE``, the rest to null."""
    types = {
        column.raw_name: pa.int64() if column.kind is FieldType.ID else pa.string()
        for column in table.fields
    }
    schema = pa.schema({**types, table.stamp: pa.timestamp("us")})
    records = [{table.stamp: JUNE, **row} for row in rows]
    assert {name for record in records for name in record} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def backdate(path: Path | str, days: int) -> None:
    """Set a file's timestamps to ``days`` days ago, simulating a copy that preserves mtime."""
    mtime = time.time() - days * 24 * 3600
    os.utime(path, (mtime, mtime))


def write_store(folder: Path, **tables: Rows) -> str:
    """Write an extract store with the given rows. Unspecified tables are created empty."""
    assert set(tables) <= set(SOURCES)
    for name, table in SOURCES.items():
        write_rows(folder / f"{name}.parquet", table, tables.get(name, []))
    return str(folder)


def write_csv(
    path: Path, table: SourceTable, rows: Rows, line_terminator: str = "\n"
) -> str:
    """Write raw rows to a CSV file with a header, in the source system's export format."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerow(column.header for column in table.fields)
        writer.writerows([row.get(name) for name in table.raw_names] for row in rows)
    return str(path)


def write_csv_folder(folder: Path, without: str | None = None, **tables: Rows) -> str:
    """Write a CSV extract of every table except ``without``. Unspecified tables are header-only."""
    for name, table in SOURCES.items():
        if name != without:
            write_csv(
                folder / f"{table.file_stem.title()}.csv", table, tables.get(name, [])
            )
    return str(folder)
