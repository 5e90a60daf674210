"""Date range and building lookups for the current tenancy records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentmart.operators.joins import lookup_join
from rentmart.sources.store import ExtractStore


def get_tenancy_periods(store: ExtractStore) -> DataFrame:
    """Return ``id``, ``apartment_id``, ``first_day`` and ``last_day`` for valid tenancy periods.

    Tenancies whose start date is missing, unparseable or after the end date are dropped. A null
    end date means the tenancy is open-ended.
    """
    return (
        store.current("tenants")
        .selectExpr(
            "id", "apartment_id", "tenancy_from AS first_day", "tenancy_to AS last_day"
        )
        .filter("first_day <= coalesce(last_day, first_day)")
    )


def get_tenancy_buildings(store: ExtractStore) -> DataFrame:
    """Return ``tenancy_id`` and ``building_id`` for tenancies whose apartment has a building id."""
    tenancies_df = store.current("tenants")
    extract_df = store.typed_newest("tenants")
    apartments_df = store.current("apartments").selectExpr(
        "id AS apartment_id", "building_id"
    )
    return (
        lookup_join(
            tenancies_df,
            apartments_df,
            "apartment_id",
            spread_by="id",
            keys_like=extract_df,
        )
        .filter("building_id IS NOT NULL")
        .selectExpr("id AS tenancy_id", "building_id")
    )
