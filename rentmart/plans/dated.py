"""Daily snapshot job: idempotently append one day's eleven CSV extracts to the star schema."""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES
from rentmart.functions.amounts import total
from rentmart.plans.controls import read_keys_and_amounts
from rentmart.plans.staging import StagedExtracts
from rentmart.plans.star import (
    SNAPSHOT_TARGETS,
    DOCUMENTS,
    build_targets,
    split_dimensions_and_facts,
)
from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.scratch import scratch_scope
from rentmart.sinks.warehouse import TablePartition, Warehouse, open_warehouse
from rentmart.sources.headers import ExtractError

log = logging.getLogger(__name__)

SNAPSHOT_DATE = "snapshot_date"


def append_snapshot(
    spark: SparkSession,
    root: str,
    snapshot_date: date,
    warehouse: Warehouse | str,
    with_documents: bool = False,
    quarantine: bool = False,
) -> list[str]:
    """Append the extracts in ``root/<snapshot_date>`` and return the names of the tables written.

    Tables that already have the partition are skipped, so reruns are idempotent and resume an
    interrupted load. Raises ``ExtractError`` before anything is written if a file is missing or a
    header is invalid. Malformed and conflicting records also raise, unless they are routed to the
    ``quarantine`` table. Documents are large and are only written if ``with_documents`` is set.
    """
    warehouse = open_warehouse(spark, warehouse)
    partition = TablePartition(SNAPSHOT_DATE, snapshot_date)
    targets = (*SNAPSHOT_TARGETS, DOCUMENTS) if with_documents else SNAPSHOT_TARGETS
    pending = [
        target for target in targets if not warehouse.holds(target.name, partition)
    ]
    if not pending:
        log.info("%s is loaded already", snapshot_date)
        return []

    dimensions, facts = split_dimensions_and_facts(pending)
    with scratch_scope(spark):
        extracts = StagedExtracts(
            spark, f"{root}/{snapshot_date}", EXTRACTED_SOURCES, targets, quarantine
        )
        warehouse.append_all_once(
            extracts.side_tables() | build_targets(dimensions, extracts.typed),
            partition,
        )
        warehouse.append_all_once(build_targets(facts, extracts.typed), partition)
    return [target.name for target in pending]


def append_all_snapshots(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | str,
    with_documents: bool = False,
    quarantine: bool = False,
) -> dict[date, str | None]:
    """Append every snapshot folder under ``root``, oldest first, skipping any that fail validation.

    Returns a mapping from each date to its error message, or to ``None`` if it is loaded.
    """
    warehouse = open_warehouse(spark, warehouse)
    folders = [
        name
        for name in HadoopFileSystem(spark).names(root)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]
    errors_by_date: dict[date, str | None] = {}
    for snapshot_date in map(date.fromisoformat, folders):
        try:
            append_snapshot(
                spark, root, snapshot_date, warehouse, with_documents, quarantine
            )
            errors_by_date[snapshot_date] = None
        except ExtractError as exc:
            log.warning("refused %s: %s", snapshot_date, exc)
            errors_by_date[snapshot_date] = str(exc)
    return errors_by_date


def compute_snapshot_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored row count and total amount per table and snapshot date."""
    return (
        read_keys_and_amounts(warehouse, SNAPSHOT_TARGETS, SNAPSHOT_DATE)
        .groupBy("table_name", SNAPSHOT_DATE)
        .agg(F.count("*").alias("row_count"), total("amount").alias("amount_total"))
    )
