"""Audit outputs of a load: rejected cells and control totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES
from rentmart.functions.amounts import MONEY, total
from rentmart.functions.cells import get_rejected_cells
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.plans.star import TargetTable
from rentmart.sinks.warehouse import Warehouse

REJECTS_TABLE = "rejects"


def rejects_of(parsed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``parse_with_rejects`` failures, deduplicating only this small set of cells."""
    return union_by_name(
        get_rejected_cells(df, SOURCES[name])
        for name, df in parsed_tables.items()
        if SOURCES[name].parsed_fields
    ).distinct()


def read_keys_and_amounts(
    warehouse: Warehouse, targets: Iterable[TargetTable], *extra_cols: str
) -> DataFrame:
    """Read the ``key`` and ``amount`` of every row in the target tables, for control totals."""
    return union_by_name(
        warehouse.read(target.name).selectExpr(
            f"'{target.name}' AS table_name",
            f"coalesce(CAST({target.key} AS string), '') AS key",
            f"CAST({target.amount or 'NULL'} AS {MONEY}) AS amount",
            *extra_cols,
        )
        for target in targets
    )


def compute_control_totals(
    warehouse: Warehouse, targets: Sequence[TargetTable]
) -> DataFrame:
    """Return each stored target's row count, distinct key count and total amount, even if empty."""
    table_names = create_literal_df(
        warehouse.spark, [(target.name,) for target in targets], "table_name string"
    )
    return (
        union_by_name([read_keys_and_amounts(warehouse, targets), table_names])
        .groupBy("table_name")
        .agg(
            F.count("key").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            total("amount").alias("amount_total"),
        )
    )
