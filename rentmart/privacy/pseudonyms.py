"""A pseudonymized tenant dimension that can be joined on contact details without exposing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.identifiers import salted_hash
from rentmart.operators.frames import create_literal_df
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store

# This salt is public, so it is only accepted for test runs whose output is temporary.
TEST_SALT = "test-salt"

HASHED_COLUMNS = {
    "phone_number": "phone_hash",
    "email_address": "email_hash",
    "identification_number": "id_number_hash",
    "next_of_kin_phone": "kin_phone_hash",
    "next_of_kin_email": "kin_email_hash",
}


def pseudonymize(tenants: DataFrame, salt: str) -> DataFrame:
    """Drop names from typed tenants and replace contact and identity details with salted hashes.

    The salt is passed as data rather than a literal to keep it out of query plans and event logs.
    """
    salt_subquery = create_literal_df(
        tenants.sparkSession, [(salt,)], "salt string"
    ).scalar()
    return tenants.withColumn("salt", salt_subquery).select(
        "id",
        "apartment_id",
        "tenancy_from",
        "tenancy_to",
        *(
            salted_hash(pii_col, F.col("salt")).alias(hash_col)
            for pii_col, hash_col in HASHED_COLUMNS.items()
        ),
    )


def tenant_pseudonymize(
    spark: SparkSession,
    store: StoreOrPath,
    warehouse: WarehouseLocation = None,
    salt: str = TEST_SALT,
) -> DataFrame:
    """Publish ``dim_tenants_pseudonymized``. Writing to a ``warehouse`` requires a secret salt."""
    if warehouse is not None and salt in ("", TEST_SALT):
        raise ValueError("a table that is kept needs a secret salt")
    tenants = pseudonymize(open_store(spark, store).current("tenants"), salt)
    return open_warehouse(spark, warehouse).publish(
        "dim_tenants_pseudonymized", tenants
    )
