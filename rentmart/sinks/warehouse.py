"""The warehouse interface used by load jobs, and its Parquet-backed implementation."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentmart.functions.dates import time_literal, format_partition_name
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import scratch_path
from rentmart.sinks.versions import VersionedFolder, get_current_partitions


class TableLayoutError(ValueError):
    """Raised on overwriting a partitioned table or adding a partition to an unpartitioned one."""


def validate_identifier(name: str) -> str:
    """Check that a table or column name is safe to use in paths and SQL, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table or column name")
    return name


@dataclass(frozen=True)
class TablePartition:
    """The partition written by a single load: the rows where ``column`` equals ``value``."""

    column: str
    value: date | datetime

    def __str__(self) -> str:
        return f"{self.column}={self.value}"

    def tag(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, time_literal(self.value))


class Warehouse(ABC):
    """A set of named tables that are either fully overwritten or appended to by partition."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table from storage."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist.

        A failed write leaves the existing data intact. Partitioned tables are rejected.
        """

    @abstractmethod
    def has_slices(self, table: str) -> bool:
        """Return whether any partition has been loaded into the table."""

    @abstractmethod
    def holds(self, table: str, partition: TablePartition) -> bool:
        """Return whether the partition has been fully loaded into the table."""

    @abstractmethod
    def append_once(self, table: str, df: DataFrame, partition: TablePartition) -> bool:
        """Append ``df`` as this partition unless it is already loaded. Return True if appended."""

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite independent tables in parallel. Nothing is written if any is partitioned."""
        for table in tables:
            self._refuse_slices(table)
        parallel_map(self.spark, lambda name: self.replace(name, tables[name]), tables)

    def append_all_once(
        self, tables: Mapping[str, DataFrame], partition: TablePartition
    ) -> None:
        """Idempotently append one partition to several independent tables in parallel."""
        parallel_map(
            self.spark,
            lambda name: self.append_once(name, tables[name], partition),
            tables,
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back from storage."""
        self.replace(table, df)
        return self.read(table)

    def _refuse_slices(self, table: str) -> None:
        if self.has_slices(table):
            raise TableLayoutError(
                f"{table} holds dated history, which replacing it would erase"
            )


class FolderWarehouse(Warehouse):
    """Stores each table or partition as a versioned Parquet directory under ``root``.

    Without a root, tables go to scratch space and last only for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str, partition: TablePartition | None = None) -> str:
        table_path = f"{self.root}/{validate_identifier(table)}"
        return (
            table_path
            if partition is None
            else f"{table_path}/{format_partition_name(partition.column, partition.value)}"
        )

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        table_path = self.path(table)
        if partition_paths := get_current_partitions(self._files, table_path):
            return reader.option("basePath", table_path).parquet(
                *partition_paths.values()
            )
        return reader.parquet(self.content_path(table) or table_path)

    def content_path(
        self, table: str, partition: TablePartition | None = None
    ) -> str | None:
        """Return the current Parquet path of a table or partition, for use by external tools."""
        return self._folder(table, partition).current()

    def replace(self, table: str, df: DataFrame) -> None:
        self._refuse_slices(table)
        with self._folder(table).new_version() as path:
            df.write.parquet(path)
        self._schemas[table] = df.schema

    def replace_slice(
        self, table: str, df: DataFrame, partition: TablePartition
    ) -> None:
        """Overwrite only the given partition with ``df``, even if ``df`` is empty."""
        if self._folder(table).is_published():
            raise TableLayoutError(
                f"{table} is replaced whole, so it cannot take {partition}"
            )
        with self._folder(table, partition).new_version() as path:
            df.drop(partition.column).write.parquet(path)
        self._schemas[table] = partition.tag(df.drop(partition.column)).schema

    def has_slices(self, table: str) -> bool:
        return bool(self._files.names(self.path(table), "*=*"))

    def holds(self, table: str, partition: TablePartition) -> bool:
        return self._folder(table, partition).is_published()

    def append_once(self, table: str, df: DataFrame, partition: TablePartition) -> bool:
        if self.holds(table, partition):
            return False
        self.replace_slice(table, df, partition)
        return True

    def _folder(
        self, table: str, partition: TablePartition | None = None
    ) -> VersionedFolder:
        return VersionedFolder(self._files, self.path(table, partition))


WarehouseLocation = Warehouse | str | None


def open_warehouse(spark: SparkSession, location: WarehouseLocation) -> Warehouse:
    """Resolve a warehouse from an instance or a path, or create one in scratch space."""
    return (
        location
        if isinstance(location, Warehouse)
        else FolderWarehouse(spark, location)
    )


def open_folder_warehouse(
    spark: SparkSession, location: WarehouseLocation
) -> FolderWarehouse:
    """Like ``open_warehouse``, for jobs that need file storage for more than plain tables."""
    warehouse = open_warehouse(spark, location)
    if not isinstance(warehouse, FolderWarehouse):
        raise ValueError("this job needs a warehouse in a folder, not in a database")
    return warehouse
