"""Inferred dimension members for late-arriving or deleted tenancies that facts reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import count_or_zero
from rentmart.functions.text import folded_code
from rentmart.operators.frames import union_by_name
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store


def inferred_tenant_members(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Write ``dim_tenants_completed``, ensuring every tenancy referenced by a fact has a row.

    Inferred members take their identification number from the denormalized copies in their facts.
    """
    store = open_store(spark, store)
    fact_id_number = folded_code("id_number").alias("copied_number")
    tenant_id = F.col("tenancy_id").alias("tenant_id")
    facts = union_by_name(
        [
            store.current("invoices").select(tenant_id, fact_id_number),
            store.current("receipts").select(tenant_id, fact_id_number),
            store.current("utility_bills").select("tenant_id", fact_id_number),
            store.current("exits").select(tenant_id),
        ]
    )
    referenced_tenants = (
        facts.filter("tenant_id IS NOT NULL")
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("copied_number").alias("copied_number"),
        )
    )
    known_tenants = store.current("tenants").selectExpr(
        "id AS tenant_id", "identification_number", "true AS is_known"
    )
    members = known_tenants.join(referenced_tenants, "tenant_id", "full").select(
        "tenant_id",
        F.col("is_known").isNull().alias("is_inferred"),
        F.expr("IF(is_known, identification_number, copied_number) AS id_number"),
        count_or_zero("fact_rows").alias("fact_rows"),
    )
    return open_warehouse(spark, warehouse).publish("dim_tenants_completed", members)
