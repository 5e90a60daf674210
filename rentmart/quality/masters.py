"""Consistency checks within master data and against its denormalized copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.text import folded
from rentmart.lettings.tenancies import get_tenancy_periods
from rentmart.operators.intervals import find_overlap_spans, find_overlapping_pairs
from rentmart.operators.joins import lookup_join
from rentmart.sources.store import StoreOrPath, open_store

_METER_KEYS = ["meter_kind", "meter_no"]


def shared_meter_units(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return one row per apartment and shared meter, with the meter's unit and building counts.

    This scales to any number of units per meter, which matters for placeholders such as ``0``.
    """
    apartments_df = open_store(spark, store).current("apartments")
    meters_df = (
        apartments_df.select(
            F.col("id").alias("apartment_id"),
            "building_id",
            folded("electricity_meter_no").alias("electricity"),
            folded("water_meter_no").alias("water"),
        )
        .unpivot(
            ["apartment_id", "building_id"], ["electricity", "water"], *_METER_KEYS
        )
        .filter("meter_no IS NOT NULL")
    )
    shared_meters_df = (
        meters_df.groupBy(*_METER_KEYS)
        .agg(
            F.count("*").alias("unit_count"),
            F.count_distinct("building_id").alias("building_count"),
        )
        .filter("unit_count > 1")
    )
    return lookup_join(
        meters_df, shared_meters_df, _METER_KEYS, spread_by="apartment_id", how="inner"
    )


def shared_meters(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return one row per meter shared by multiple apartments, with an array of their ids.

    Each array must fit in a single task's memory; ``shared_meter_units`` has no such limit.
    """
    return (
        shared_meter_units(spark, store)
        .groupBy(*_METER_KEYS, "unit_count", "building_count")
        .agg(F.sort_array(F.collect_list("apartment_id")).alias("apartment_ids"))
    )


def tenancy_overlaps(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return pairs of overlapping tenancies of the same apartment, with the overlap date range."""
    periods_df = get_tenancy_periods(open_store(spark, store)).filter(
        "apartment_id IS NOT NULL"
    )
    return (
        find_overlapping_pairs(periods_df, "apartment_id")
        .selectExpr(
            "least(earlier.id, later.id) AS tenant_id_a",
            "greatest(earlier.id, later.id) AS tenant_id_b",
            "apartment_id",
            "later.first_day AS overlap_from",
            "least(earlier.last_day, later.last_day) AS overlap_to",
        )
        .withColumn("overlap_days", F.datediff("overlap_to", "overlap_from") + 1)
    )


def double_let_spells(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the periods in which an apartment had multiple concurrent tenancies.

    ``let_to`` is null for an open-ended period. A bulk unit with thousands of concurrent tenancies
    produces one row here, but millions of pairs in ``tenancy_overlaps``.
    """
    periods_df = get_tenancy_periods(open_store(spark, store)).filter(
        "apartment_id IS NOT NULL"
    )
    return find_overlap_spans(periods_df, "apartment_id").selectExpr(
        "apartment_id",
        "first_day AS let_from",
        "last_day AS let_to",
        "datediff(last_day, first_day) + 1 AS let_days",
        "most AS most_tenancies",
    )


def invoice_copy_mismatches(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return the unit, building and identity numbers on invoices that differ from master data."""
    store = open_store(spark, store)
    buildings_df = store.current("buildings").selectExpr(
        "id AS building_id", "building_number"
    )
    apartments_df = store.current("apartments").selectExpr(
        "id AS apartment_id", "building_id", "apartment_number"
    )
    tenants_df = store.current("tenants").selectExpr(
        "id AS tenancy_id", "identification_number"
    )
    invoices_df = store.current("invoices").select(
        "id", "apartment_id", "tenancy_id", "apartment_no", "building_no", "id_number"
    )
    units_df = lookup_join(
        apartments_df, buildings_df, "building_id", spread_by="apartment_id"
    )
    extract_df = store.typed_newest("invoices")
    invoices_df = lookup_join(
        invoices_df, units_df, "apartment_id", spread_by="id", keys_like=extract_df
    )
    return (
        lookup_join(
            invoices_df, tenants_df, "tenancy_id", spread_by="id", keys_like=extract_df
        )
        .selectExpr(
            "id AS invoice_id",
            """stack(3,
                'apartmentno', apartment_no, apartment_number,
                'buildingno', building_no, building_number,
                'idnumber', id_number, identification_number
            ) AS (field, invoice_value, master_value)""",
        )
        .filter(folded("invoice_value") != folded("master_value"))
    )
