"""Load the records of a CSV extract in which every cell parses, and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SourceTable
from rentmart.functions.cells import parse_column
from rentmart.operators.frames import union_by_name
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import Warehouse
from rentmart.sources.csv_extracts import cell_sql, read_layout_records
from rentmart.sources.headers import CsvLayout, find_layouts

VALID_OUTCOME = "ok"


def classify_lines(spark: SparkSession, location: str, table: SourceTable) -> DataFrame:
    """Return each record's text (``line``), its ``outcome`` and, if ``ok``, its typed values.

    The error outcomes are ``too_few_cells``, ``too_many_cells`` and ``bad_<column>`` for the first
    cell that fails to parse. Line breaks inside quotes are valid.
    """
    return union_by_name(
        _classify(spark, layout) for layout in find_layouts(spark, [location], table)
    )


def load_with_quarantine(
    location: str, table: SourceTable, warehouse: Warehouse
) -> DataFrame:
    """Load valid records into the table and invalid records into ``<table>_quarantine``.

    Returns the union of both stored tables, so every input record is accounted for.
    """
    classified_df = materialize(
        classify_lines(warehouse.spark, location, table), "lines"
    )
    is_valid = F.col("outcome") == VALID_OUTCOME
    tables = {
        table.name: classified_df.filter(is_valid),
        f"{table.name}_quarantine": classified_df.filter(~is_valid).select(
            "line", "outcome"
        ),
    }
    warehouse.replace_all(tables)
    return union_by_name(warehouse.read(name) for name in tables)


def _classify(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    cell_exprs = {column: cell_sql(layout, column) for column in layout.table.fields}
    parsed_values = {
        column: parse_column(expr, column.kind) for column, expr in cell_exprs.items()
    }
    cell_count_diff = F.size("cells") - len(layout.fields)
    outcome = F.when(cell_count_diff < 0, "too_few_cells").when(
        cell_count_diff > 0, "too_many_cells"
    )
    for column, value in parsed_values.items():
        is_unparseable = F.expr(cell_exprs[column]).isNotNull() & value.isNull()
        outcome = outcome.when(is_unparseable, f"bad_{column.name}")

    is_valid = F.col("outcome") == VALID_OUTCOME
    return (
        read_layout_records(spark, layout)
        .withColumn("outcome", outcome.otherwise(VALID_OUTCOME))
        .select(
            F.make_valid_utf8("record").alias("line"),
            "outcome",
            *(
                F.when(is_valid, value).alias(column.name)
                for column, value in parsed_values.items()
            ),
        )
    )
