"""The command line. Each command is a function below, whose docstring is its help."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import EXTRACTED_SOURCES, FEED_SOURCE, SOURCES
from rentmart.history.archive import ExtractArchive, archive_store
from rentmart.jobs import LOADS, REPORTS, run_jobs
from rentmart.lettings.tenancies import get_tenancy_buildings
from rentmart.plans.dated import append_all_snapshots, append_snapshot
from rentmart.plans.refresh import refresh_star
from rentmart.plans.resume import load_star
from rentmart.plans.smoke import first_five_squares
from rentmart.plans.verification import find_star_discrepancies
from rentmart.privacy.pseudonyms import tenant_pseudonymize
from rentmart.privacy.retention import (
    RETENTION_DAYS,
    purge_store,
    tenant_retention_purge,
)
from rentmart.quality.fitness import extract_fitness
from rentmart.runtime.scratch import materialize
from rentmart.runtime.session import get_or_create_session
from rentmart.sinks.database import Connection, DatabaseWarehouse
from rentmart.sinks.increments import OutOfOrderError
from rentmart.sinks.warehouse import FolderWarehouse, TableLayoutError, Warehouse
from rentmart.sources import upkeep
from rentmart.sources.csv_extracts import write_extract
from rentmart.sources.headers import ExtractError
from rentmart.sources.landing import ingest_folder, ingest_timestamped_files
from rentmart.sources.stamped import format_timestamped_name
from rentmart.sources.store import ExtractStore
from rentmart.streaming.extracts import ExtractHistory, LatestRows
from rentmart.streaming.inboxes import read_parquet_stream, stream_timestamped_csv_paths
from rentmart.streaming.matching import ReceiptedPayments
from rentmart.streaming.sessions import PaymentSessions
from rentmart.streaming.totals import BuildingCollections, DailyTotals, TenantTotals

log = logging.getLogger(__name__)

SALT_ENV_VAR = "RENTMART_SALT"
EXTRACT_TABLES = {"history": ExtractHistory, "latest": LatestRows}
FEED_TABLES = {
    "daily": DailyTotals,
    "tenants": TenantTotals,
    "sessions": PaymentSessions,
}

_PATH_ARGUMENT_HELP = {
    "folder": "the folder of CSV extracts",
    "root": "the folder that holds one folder of CSV extracts per date, named yyyy-MM-dd",
    "store": "the folder of the extract store",
    "archive": "the folder of the archive of extracts",
    "warehouse": "a folder for Parquet tables, or a jdbc: URL",
    "inbox": "the folder in which new files arrive",
    "receipts": "the folder in which Parquet files of receipts arrive",
    "target": "the folder for the result and the record of its progress",
}
_MAX_DISPLAY_ROWS = 1_000


def smoke(spark: SparkSession, options: Namespace) -> None:
    """Square the numbers 1 to 5 on the executors, to see that the cluster works."""
    print(first_five_squares(spark))


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Replace the whole star with the twelve CSV extracts in a folder."""
    totals = refresh_star(
        spark, options.folder, _open_warehouse(spark, options), options.quarantine
    )
    _show(totals.orderBy("table_name"))


def append(spark: SparkSession, options: Namespace) -> None:
    """Append one date's folder of CSV extracts to the dated star, unless it is loaded."""
    warehouse = _open_warehouse(spark, options)
    extras = (options.with_documents, options.quarantine)
    grown = append_snapshot(spark, options.root, options.date, warehouse, *extras)
    print(f"{options.date}: appended to {len(grown)} tables")


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append every dated folder that is not loaded yet, oldest first."""
    warehouse = _open_warehouse(spark, options)
    extras = (options.with_documents, options.quarantine)
    refusals = append_all_snapshots(spark, options.root, warehouse, *extras)
    if refused := [str(day) for day, reason in refusals.items() if reason]:
        raise ExtractError(f"all dates are loaded but {', '.join(refused)}")


def land(spark: SparkSession, options: Namespace) -> None:
    """Put a folder of CSV extracts into an extract store, each under the time it was taken."""
    if options.taken_at:
        tables = ingest_folder(spark, options.folder, options.taken_at, options.store)
    else:
        tables = ingest_timestamped_files(spark, options.folder, options.store)
    if not tables:
        raise ExtractError(f"{options.folder}: no file is named like an extract")
    print(f"landed: {', '.join(tables)}")


def check(spark: SparkSession, options: Namespace) -> None:
    """Fail if the store's newest extracts look stale, cut short or garbled."""
    failed = materialize(extract_fitness(spark, options.store).filter("NOT passed"))
    if not failed.isEmpty():
        _show(failed)
        raise ExtractError("the newest extracts are not fit to load")


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the star from a store and publish it at one stroke, resuming a load that stopped."""
    for table, attempt in load_star(spark, options.store, options.target).items():
        print(f"{table}: completed in attempt {attempt}")


def verify(spark: SparkSession, options: Namespace) -> None:
    """Fail if a row of the star that `load` published differs from the store's newest extracts."""
    found = materialize(find_star_discrepancies(spark, options.store, options.target))
    if not found.isEmpty():
        _show(
            found.groupBy("table_name", "finding").agg(
                F.count("id"), F.min("id"), F.max("id")
            )
        )
        raise ExtractError("the published star does not match the newest extracts")


def run(spark: SparkSession, options: Namespace) -> None:
    """Run reports, checks, models or single loads by name and store their results."""
    run_jobs(spark, options.store, _open_warehouse(spark, options), options.jobs)


def pseudonymize(spark: SparkSession, options: Namespace) -> None:
    """Publish the tenants with hashed details, salted with the variable RENTMART_SALT."""
    salt = os.environ.get(SALT_ENV_VAR, "")
    tenant_pseudonymize(spark, options.store, _open_warehouse(spark, options), salt)


def purge(spark: SparkSession, options: Namespace) -> None:
    """Report the erasure of long-ended tenancies' personal data; carry it out with --in-place."""
    erase = purge_store if options.in_place else tenant_retention_purge
    _show(
        erase(spark, options.store, options.days).orderBy("table_name", "snapshot_ts")
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Add a store's new extracts to an archive that keeps unchanged rows once, and verify them."""
    for each in archive_store(spark, options.store, options.archive):
        print(f"{each.table.name}: {len(each.stamps())} extracts")


def restore(spark: SparkSession, options: Namespace) -> None:
    """Write one archived extract as a new time-stamped folder of CSV files."""
    table = SOURCES[options.table]
    stamp = options.taken_at
    rows = ExtractArchive(spark, options.archive, table).restore(stamp)
    write_extract(
        rows,
        table,
        f"{options.folder}/{format_timestamped_name(stamp, table.file_stem)}",
    )


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Expire a store's old extracts, but for each month's last, and merge the others' files."""
    report = upkeep.expire_and_compact_store(
        spark, options.store, options.days, options.file_mib * 1024**2
    )
    _show(report.orderBy("table_name", "snapshot_ts"))


def watch_extracts(spark: SparkSession, options: Namespace) -> None:
    """Keep a table's history, or its latest rows, from arriving time-stamped CSV extracts."""
    source = SOURCES[options.table]
    table = EXTRACT_TABLES[options.keep](spark, options.target, source)
    extracts = stream_timestamped_csv_paths(spark, options.inbox, source)
    table.start(extracts, every=options.every).awaitTermination()


def watch_feed(spark: SparkSession, options: Namespace) -> None:
    """Keep daily totals, tenancy totals or payment sessions from the mobile-money feed."""
    table = FEED_TABLES[options.keep](spark, options.target)
    table.start(
        read_parquet_stream(spark, options.inbox, FEED_SOURCE), every=options.every
    ).awaitTermination()


def watch_buildings(spark: SparkSession, options: Namespace) -> None:
    """Keep each building's seven-day collections from the mobile-money feed."""
    buildings = materialize(
        get_tenancy_buildings(ExtractStore(spark, options.store)), "buildings"
    )
    table = BuildingCollections(spark, options.target, buildings)
    table.start(
        read_parquet_stream(spark, options.inbox, FEED_SOURCE), every=options.every
    ).awaitTermination()


def watch_receipts(spark: SparkSession, options: Namespace) -> None:
    """Match the mobile-money feed with arriving receipts."""
    feed = read_parquet_stream(spark, options.inbox, FEED_SOURCE)
    receipts = read_parquet_stream(spark, options.receipts, SOURCES["receipts"])
    table = ReceiptedPayments(spark, options.target)
    table.start(feed, receipts, every=options.every).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rentmart", description="Load and analyse rental-property extracts."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        action=None
    )

    def command(
        action: Callable[[SparkSession, Namespace], None], *places: str
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        text = action.__doc__
        arguments = commands.add_parser(name, help=text, description=text)
        arguments.set_defaults(action=action)
        for place in places:
            arguments.add_argument(place, help=_PATH_ARGUMENT_HELP[place])
        if "root" in places:
            arguments.add_argument(
                "--with-documents", action="store_true", help="load them too"
            )
        if action in (refresh, append, backfill):
            arguments.add_argument(
                "--quarantine", action="store_true", help="set bad records aside"
            )
        if "inbox" in places:
            arguments.add_argument(
                "--every", help="keep running at this pace, e.g. '1 minute'"
            )
        return arguments

    command(smoke)
    command(refresh, "folder", "warehouse")
    arguments = command(append, "root", "warehouse")
    arguments.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="or today"
    )
    command(backfill, "root", "warehouse")
    arguments = command(land, "folder", "store")
    arguments.add_argument(
        "--taken-at", type=datetime.fromisoformat, help="for names without time"
    )
    command(check, "store")
    command(load, "store", "target")
    command(verify, "store", "target")
    arguments = command(run, "store", "warehouse")
    arguments.add_argument("jobs", nargs="+", choices=[*REPORTS, *LOADS], metavar="job")
    command(pseudonymize, "store", "warehouse")
    arguments = command(purge, "store")
    arguments.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="how long data is kept"
    )
    arguments.add_argument(
        "--in-place", action="store_true", help="rewrite the store for good"
    )
    extracted = [table.name for table in EXTRACTED_SOURCES]
    command(archive, "store", "archive")
    arguments = command(restore, "archive", "folder")
    arguments.add_argument("--table", required=True, choices=extracted)
    arguments.add_argument("--taken-at", required=True, type=datetime.fromisoformat)
    arguments = command(tidy, "store")
    arguments.add_argument(
        "--days", type=int, default=upkeep.RETENTION_DAYS, help="days to keep"
    )
    arguments.add_argument(
        "--file-mib", type=int, default=upkeep.TARGET_FILE_BYTES // 1024**2
    )
    arguments = command(watch_extracts, "inbox", "target")
    arguments.add_argument("--table", required=True, choices=extracted)
    arguments.add_argument("--keep", required=True, choices=EXTRACT_TABLES)
    arguments = command(watch_feed, "inbox", "target")
    arguments.add_argument("--keep", required=True, choices=FEED_TABLES)
    command(watch_buildings, "inbox", "store", "target")
    command(watch_receipts, "inbox", "receipts", "target")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, which is 1 for a refusal or a failed check."""
    options = build_parser().parse_args(argv)
    if options.action is None:
        for name, job in {**LOADS, **REPORTS}.items():
            print(f"{name:34}{job.__doc__.splitlines()[0].replace('``', '')}")
        return 0
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        spark = get_or_create_session()
    try:
        options.action(spark, options)
    except (ExtractError, OutOfOrderError, TableLayoutError) as problem:
        log.error("%s", problem)
        return 1
    return 0


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        return DatabaseWarehouse(spark, Connection.from_environment(options.warehouse))
    return FolderWarehouse(spark, options.warehouse)


def _show(summary: DataFrame) -> None:
    summary.show(_MAX_DISPLAY_ROWS, truncate=False)
