"""Full refresh job: rebuild the eleven star schema tables from a folder of twelve CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmart.catalog import SOURCES
from rentmart.plans.controls import compute_control_totals
from rentmart.plans.staging import StagedExtracts
from rentmart.plans.star import (
    FULL_REFRESH_TARGETS,
    build_targets,
    split_dimensions_and_facts,
)
from rentmart.runtime.scratch import scratch_scope
from rentmart.sinks.warehouse import Warehouse, open_warehouse


def refresh_star(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | str,
    quarantine: bool = False,
) -> DataFrame:
    """Overwrite the star schema with the extracts in ``folder`` and return its control totals.

    Raises ``ExtractError`` before anything is written if a file is missing or a header is invalid.
    Malformed and conflicting records also raise, unless they are routed to the ``quarantine``
    table, in which case ``record_counts`` accounts for every record. Unparseable cells are loaded
    as null and listed in ``rejects``. The job is idempotent.
    """
    warehouse = open_warehouse(spark, warehouse)
    dimensions, facts = split_dimensions_and_facts(FULL_REFRESH_TARGETS)
    with scratch_scope(spark):
        extracts = StagedExtracts(
            spark, folder, SOURCES.values(), FULL_REFRESH_TARGETS, quarantine
        )
        warehouse.replace_all(
            extracts.side_tables() | build_targets(dimensions, extracts.typed)
        )
        warehouse.replace_all(build_targets(facts, extracts.typed))
    return compute_control_totals(warehouse, FULL_REFRESH_TARGETS)
