"""The calendar dimension, which lets reports group any fact by week, month or quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES, FieldType
from rentmart.functions.dates import day_of, explode_range
from rentmart.operators.frames import union_by_name
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store

DATED_FACTS = ("invoices", "receipts", "exits", "mpesa_statements")


def dim_calendar_load(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Write ``dim_calendar`` with one row per day for every year in the facts' date range."""
    store = open_store(spark, store)

    def read_fact_dates(name: str) -> DataFrame:
        date_cols = (
            field.name
            for field in SOURCES[name].fields
            if field.kind in (FieldType.DATE, FieldType.TIME)
        )
        return store.typed_newest(name).select(
            F.explode(F.array(*map(day_of, date_cols))).alias("day")
        )

    date_bounds = union_by_name(map(read_fact_dates, DATED_FACTS)).selectExpr(
        "trunc(min(day), 'year') AS first_day",
        "make_date(year(max(day)), 12, 31) AS last_day",
    )
    days = date_bounds.select(
        explode_range(F.col("first_day"), F.col("last_day")).alias("day")
    )
    calendar = days.selectExpr(
        "day",
        "year(day) AS year",
        "quarter(day) AS quarter",
        "trunc(day, 'month') AS month",
        "trunc(day, 'week') AS week",
        "weekday(day) + 1 AS day_of_week",
        "day = last_day(day) AS is_month_end",
    )
    return open_warehouse(spark, warehouse).publish("dim_calendar", calendar)
