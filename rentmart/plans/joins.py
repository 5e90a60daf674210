"""Star schema tables built by joining multiple sources.

Keys are unique in each typed source table, so lookup joins cannot fan out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rentmart.operators.joins import lookup_join, left_join_children

SourceReader = Callable[[str], DataFrame]


def resolved_apartments(sources: SourceReader) -> DataFrame:
    """Return apartments with unmatched building and type foreign keys set to null."""
    apartments = sources("apartments")
    df = apartments
    for join_key, parent_table in (
        ("building_id", "buildings"),
        ("apartment_type_id", "apartment_types"),
    ):
        parent_keys = sources(parent_table).selectExpr(
            f"id AS {join_key}", "id AS known_id"
        )
        df = lookup_join(
            df, parent_keys, join_key, spread_by="id", keys_like=apartments
        )
        df = df.drop(join_key).withColumnRenamed("known_id", join_key)
    return df.select(*apartments.columns)


def described_apartments(sources: SourceReader) -> DataFrame:
    """Enrich apartments with building and type details, preserving their original foreign keys."""
    buildings = sources("buildings").selectExpr(
        "id AS building_id", "building_name", "physical_address"
    )
    types = sources("apartment_types").selectExpr(
        "id AS apartment_type_id", "description AS apartment_type"
    )
    apartments = sources("apartments")
    df = lookup_join(apartments, buildings, "building_id", spread_by="id")
    df = lookup_join(
        df, types, "apartment_type_id", spread_by="id", keys_like=apartments
    )
    return df.selectExpr(
        "id AS apartment_id",
        *buildings.columns,
        *types.columns,
        "floor",
        "apartment_number",
        "monthly_rent",
        "deposit",
    )


def described_tenants(sources: SourceReader) -> DataFrame:
    """Enrich tenants with the description of their identification type."""
    tenants = sources("tenants")
    types = sources("identification_types").selectExpr(
        "id AS identification_type_id", "description AS identification_type"
    )
    df = lookup_join(tenants, types, "identification_type_id", spread_by="id")
    return df.select(*tenants.columns, "identification_type")


def invoice_payments(sources: SourceReader) -> DataFrame:
    """Left join invoices to receipts: one row per matching receipt, or one row if none match."""
    invoices = sources("invoices").selectExpr(
        "id AS invoice_id",
        "tenancy_id",
        "apartment_id",
        "invoice_date",
        "status",
        "due_date",
        "arrear_amount",
    )
    receipts = sources("receipts").selectExpr(
        "invoice_id", "id AS receipt_id", "receipt_amount AS paid_amount"
    )
    df = left_join_children(invoices, receipts, "invoice_id", child_key="receipt_id")
    return df.select("invoice_id", "receipt_id", *invoices.columns[1:], "paid_amount")
