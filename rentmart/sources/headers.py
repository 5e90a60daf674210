"""Match CSV headers to a source table's schema.

Exports are subject to schema drift: columns get reordered, recased, misspelt, added or removed.
Spark applies a declared schema by position, which would silently load data into the wrong columns.
To prevent this, each file's header is read up front and files are grouped by layout.
"""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rentmart.catalog import Field, SourceTable
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map

_FILES_PER_READER = 16
_MAX_READERS = 32


class ExtractError(ValueError):
    """Raised for invalid extracts, such as a missing file or column, rather than a job defect."""


@dataclass(frozen=True)
class CsvLayout:
    """A group of files with an identical header line, along with their sizes in bytes.

    ``separator`` is the header's line terminator, and ``unterminated`` holds the files that do not
    end with it. ``fields`` gives the column for each header, or ``None`` for an unknown header.
    """

    table: SourceTable
    files: Mapping[str, int]
    separator: str
    unterminated: frozenset[str]
    headers: tuple[str, ...]
    fields: tuple[Field | None, ...]

    @property
    def first_file(self) -> str:
        return next(iter(self.files))

    @property
    def missing(self) -> list[str]:
        return [
            column.header for column in self.table.fields if column not in self.fields
        ]

    @property
    def extra(self) -> list[str]:
        return [
            header
            for header, column in zip(self.headers, self.fields)
            if column is None
        ]

    @property
    def misspelt(self) -> list[str]:
        return [
            header
            for header, column in zip(self.headers, self.fields)
            if column is not None and header.lower() in column.misspellings
        ]


def find_layouts(
    spark: SparkSession,
    locations: Sequence[str],
    table: SourceTable,
    may_drift: bool = False,
) -> list[CsvLayout]:
    """Detect the CSV layouts at ``locations``, each a file or a directory of part files.

    Raises ``ExtractError`` if a location has no files, or a header has duplicate, missing or
    unknown columns. With ``may_drift``, unknown columns are allowed and only the key is required.
    """
    fs = HadoopFileSystem(spark)
    file_sizes: dict[str, int] = {}
    for location in locations:
        data_files = fs.data_files(location) if fs.exists(location) else {}
        if not data_files:
            raise ExtractError(f"{table.name}: no file at {location}")
        file_sizes |= data_files

    def inspect_file(path: str) -> tuple[bytes, bool]:
        header_line = fs.first_line(path)
        # Compressed files are not seekable, so assume they end with a line terminator.
        can_seek = header_line and path.lower().endswith(".csv")
        return (
            header_line,
            not can_seek or fs.byte_at(path, file_sizes[path] - 1) == header_line[-1:],
        )

    reader_count = min(1 + len(file_sizes) // _FILES_PER_READER, _MAX_READERS)
    files_by_header: dict[bytes, dict[str, int]] = defaultdict(dict)
    unterminated = set()
    for path, (header_line, is_terminated) in zip(
        file_sizes, parallel_map(spark, inspect_file, file_sizes, reader_count)
    ):
        files_by_header[header_line][path] = file_sizes[path]
        if not is_terminated:
            unterminated.add(path)

    layouts = [
        _parse_layout(table, header_line, files, unterminated)
        for header_line, files in files_by_header.items()
    ]
    for layout in layouts:
        _validate_layout(layout, may_drift)
    return layouts


def _parse_layout(
    table: SourceTable,
    header_line: bytes,
    files: Mapping[str, int],
    unterminated: set[str],
) -> CsvLayout:
    text = header_line.decode("utf-8-sig", errors="replace")
    headers = tuple(
        header.strip() for header in next(csv.reader([text.rstrip("\r\n")]), [])
    )
    fields_by_alias = {
        alias: column
        for column in table.fields
        for alias in (column.header.lower(), column.raw_name, *column.misspellings)
    }
    fields = tuple(fields_by_alias.get(header.lower()) for header in headers)
    separator = "\r" if text.endswith("\r") else "\n"
    return CsvLayout(
        table, files, separator, frozenset(unterminated & files.keys()), headers, fields
    )


def _validate_layout(layout: CsvLayout, may_drift: bool) -> None:
    error_prefix = f"{layout.table.name}: {layout.first_file}"
    required = [layout.table.key] if may_drift else layout.table.fields
    missing = [column.header for column in required if column not in layout.fields]
    if missing:
        raise ExtractError(f"{error_prefix} has no column {', '.join(missing)}")
    if layout.extra and not may_drift:
        raise ExtractError(
            f"{error_prefix} has the unknown column {', '.join(layout.extra)}"
        )
    header_counts = Counter(
        column.header for column in layout.fields if column is not None
    )
    duplicates = [header for header, count in header_counts.items() if count > 1]
    if duplicates:
        raise ExtractError(
            f"{error_prefix} has more than one column {', '.join(duplicates)}"
        )
