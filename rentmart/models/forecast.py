"""Forecast each building's collections three months ahead using exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.amounts import total
from rentmart.functions.dates import to_month_index, from_month_index
from rentmart.lettings.tenancies import get_tenancy_buildings
from rentmart.models.records import ModelArtifacts
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import StoreOrPath, open_store

HORIZON_MONTHS = 3
# Candidate decay factors: a month's weight relative to the next month. Ties go to the first listed.
DECAYS = (0.8, 0.7, 0.9, 0.6, 0.5, 0.3, 0.0)


def collections_forecast(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Forecast the last three full months from earlier history and return them with the actuals.

    The decay factor is selected by backtesting each candidate three months earlier. A single pass
    over the monthly totals computes all candidates at both forecast origins.
    """
    store = open_store(spark, store)
    artifacts = ModelArtifacts(spark, warehouse, "collections_forecast")
    origin = to_month_index(store.report_date("receipts")) - HORIZON_MONTHS
    buildings_df = (
        store.live("receipts")
        .groupBy("tenancy_id", to_month_index("transaction_date").alias("month"))
        .agg(total("receipt_amount").alias("collected"))
        .join(get_tenancy_buildings(store), "tenancy_id")
        .groupBy("building_id", "month")
        .agg(total("collected").alias("collected"))
        .withColumns({"origin": origin, "step": F.col("month") - origin})
        .groupBy("building_id", "origin")
        .agg(
            F.min("step").alias("first_step"),
            _sum_collected_over_horizon(0).alias("actuals"),
            _weighted_mean_before(0).alias("forecasts"),
            _sum_collected_over_horizon(-HORIZON_MONTHS).alias("trial_actuals"),
            _weighted_mean_before(-HORIZON_MONTHS).alias("trial_forecasts"),
            _sum_collected_at(-1).alias("last_month"),
        )
        .filter("first_step < 0")
    )
    buildings_df = materialize(buildings_df, "collections")

    backtest_df = buildings_df.select(
        "trial_forecasts", F.explode("trial_actuals").alias("actual")
    )
    errors = backtest_df.agg(
        *(
            total(F.expr(f"abs(trial_forecasts[{index}] - actual)"))
            for index in range(len(DECAYS))
        )
    ).first()
    best_index = errors.index(min(errors))

    forecasts_df = (
        buildings_df.select("*", F.posexplode("actuals").alias("step", "actual"))
        .withColumn("month", F.col("origin") + F.col("step"))
        .withColumns(
            {
                "month": from_month_index("month"),
                "forecast": F.col("forecasts")[best_index],
            }
        )
    )
    artifacts.report_quality(
        forecasts_df.selectExpr(
            "count(*) AS cases",
            f"{DECAYS[best_index]}D AS decay",
            "avg(abs(forecast - actual)) AS mean_absolute_error",
            "CAST(avg(abs(last_month - actual)) AS double) AS error_of_repeating_last_month",
        )
    )
    return artifacts.keep_results(
        forecasts_df.select("building_id", "month", "actual", "forecast")
    )


def _sum_collected_at(step: int) -> Column:
    return total(F.expr(f"IF(step = {step}, collected, NULL)"))


def _sum_collected_over_horizon(step: int) -> Column:
    return F.array(
        *(_sum_collected_at(step + offset) for offset in range(HORIZON_MONTHS))
    )


def _weighted_mean_before(step: int) -> Column:
    """Aggregate the months before ``step`` into one exponentially weighted mean per decay factor.

    The weights extend back to the building's first month, so a month without receipts counts as 0.
    """

    def build_ewma_sql(decay: float) -> str:
        weighted_amount = (
            f"CAST(collected * pow({decay}D, {step} - 1 - step) AS decimal(28,6))"
        )
        weight_sum = f"(1 - pow({decay}D, {step} - min(step))) / (1 - {decay}D)"
        return f"greatest(try_divide(sum(IF(step < {step}, {weighted_amount}, NULL)), {weight_sum}), 0D)"

    return F.expr(f"array({', '.join(map(build_ewma_sql, DECAYS))})")
