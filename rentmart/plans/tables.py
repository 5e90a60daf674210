"""Jobs that load individual star schema tables from the latest extracts in the store.

Each job overwrites its table and returns the stored result. Without a ``warehouse``, the table is
written to the application's scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmart.operators.frames import union_by_name
from rentmart.plans import joins, star
from rentmart.plans.controls import rejects_of
from rentmart.plans.star import TargetTable
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store


def _load(
    spark: SparkSession,
    store: StoreOrPath,
    warehouse: WarehouseLocation,
    target: TargetTable,
) -> DataFrame:
    df = target.build(open_store(spark, store).current)
    return open_warehouse(spark, warehouse).publish(target.name, df)


def dim_tenants_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load tenants with parsed tenancy dates. Unparseable dates go to ``dim_tenants_rejects``."""
    store = open_store(spark, store)
    warehouse = open_warehouse(spark, warehouse)
    name = star.TENANTS.name
    rejects = rejects_of({"tenants": store.checked_newest("tenants")})
    warehouse.replace_all(
        {name: star.TENANTS.build(store.current), f"{name}_rejects": rejects}
    )
    return warehouse.read(name)


def dim_tenants_described(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load tenants with their identification type description, or null if the type is unknown."""
    target = TargetTable(
        "dim_tenants_described", "tenants", join=joins.described_tenants
    )
    return _load(spark, store, warehouse, target)


def dim_apartments_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load apartments with unmatched building and type foreign keys set to null."""
    return _load(spark, store, warehouse, star.APARTMENTS)


def dim_apartments_described(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load apartments with building and type details, preserving unmatched foreign keys."""
    target = TargetTable(
        "dim_apartments_described", "apartments", join=joins.described_apartments
    )
    return _load(spark, store, warehouse, target)


def dim_buildings_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load buildings, keeping their numbers as strings to preserve leading zeros."""
    return _load(spark, store, warehouse, star.BUILDINGS)


def dim_lookups_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load apartment and identification types, and return their union tagged by table name."""
    store, warehouse = open_store(spark, store), open_warehouse(spark, warehouse)
    tables = star.build_targets(
        [star.APARTMENT_TYPES, star.IDENTIFICATION_TYPES], store.current
    )
    warehouse.replace_all(tables)
    return union_by_name(
        warehouse.read(name).selectExpr(f"'{name}' AS table_name", "*")
        for name in tables
    )


def dim_documents_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load documents with their payload unchanged, regardless of its size."""
    return _load(spark, store, warehouse, star.DOCUMENTS)


def fact_statements_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load the mobile-money statement with one typed row per transaction."""
    return _load(
        spark, store, warehouse, TargetTable("dim_mpesastatements", "mpesa_statements")
    )


def fact_invoice_payments_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load the invoice fact at the full refresh job's grain: one row per invoice and receipt."""
    target = TargetTable(star.INVOICES.name, "invoices", join=joins.invoice_payments)
    return _load(spark, store, warehouse, target)


def fact_invoices_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load the invoice fact at the snapshot job's grain: one row per invoice."""
    return _load(spark, store, warehouse, star.INVOICES)


def fact_receipts_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load receipts with the columns of both warehouse layouts, including ``invoice_id``."""
    return _load(spark, store, warehouse, TargetTable(star.RECEIPTS.name, "receipts"))


def fact_utility_bills_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load utility bills with four typed charge columns. A missing charge is null, not 0."""
    return _load(spark, store, warehouse, star.UTILITY_BILLS)


def fact_exits_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load move-outs with typed dates and the deposit amounts reported by the source."""
    return _load(spark, store, warehouse, star.EXITS)


def fact_invoice_items_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load invoice line items with typed amounts."""
    return _load(spark, store, warehouse, star.INVOICE_ITEMS)
