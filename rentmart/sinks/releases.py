"""Publish multiple tables atomically from a resumable load.

Spark has no multi-table transactions. A *release* therefore writes its tables to its own folder,
records each one as it completes, and becomes visible through a small pointer file written last::

    releases/<name>/attempts/<number>   one marker per load attempt
    releases/<name>/tables/<table>/     the table data, in ``FolderWarehouse`` layout
    releases/<name>/completed/<table>   the number of the attempt that completed the table
    published/<sequence>                the name of a release; the highest sequence is current
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rentmart.runtime.files import HadoopFileSystem
from rentmart.sinks.warehouse import FolderWarehouse


class PublishedTables:
    """Reader that exposes only the tables of the current release under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        fs = HadoopFileSystem(spark)
        history = fs.names(f"{root}/published")
        self.sequence = int(history[-1]) if history else 0
        self.name = fs.read_text(f"{root}/published/{history[-1]}") if history else None
        self._release = Release(spark, root, self.name) if self.name else None

    def names(self) -> list[str]:
        """Return the published table names, or an empty list before the first release."""
        return list(self._release.completed()) if self._release else []

    def read(self, table: str) -> DataFrame:
        if self._release is None:
            raise LookupError("nothing has been published yet")
        return self._release.tables.read(table)


class Release:
    """Writer for a single release. All of its state is persisted in files."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._root = root
        self._name = name
        self._folder = f"{root}/releases/{name}"
        self.tables = FolderWarehouse(spark, f"{self._folder}/tables")

    def begin_attempt(self) -> int:
        """Record the start of a load attempt and return its 1-based number."""
        attempt = len(self._files.names(f"{self._folder}/attempts")) + 1
        self._files.create_marker(f"{self._folder}/attempts/{attempt:06}")
        return attempt

    def completed(self) -> dict[str, int]:
        """Map each completed table to the number of the attempt that completed it."""
        folder = f"{self._folder}/completed"
        tables = self._files.names(folder)
        return {
            table: int(self._files.read_text(f"{folder}/{table}")) for table in tables
        }

    def complete(self, table: str, attempt: int) -> None:
        self._files.create_text(f"{self._folder}/completed/{table}", str(attempt))

    def publish(self, tables: Iterable[str]) -> None:
        """Make this the current release for readers. All of ``tables`` must be complete."""
        incomplete_tables = sorted(set(tables) - set(self.completed()))
        if incomplete_tables:
            raise RuntimeError(f"cannot publish without {', '.join(incomplete_tables)}")
        current = PublishedTables(self._spark, self._root)
        if current.name != self._name:
            self._files.create_text(
                f"{self._root}/published/{current.sequence + 1:09}", self._name
            )
