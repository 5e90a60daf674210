"""Estimate a fair rent from an apartment's building, type and floor.

Rent is modelled as a base rent times one multiplier per factor, fitted by backfitting on log rent.
Each building has its own coefficient, so the model grows with the data. It is therefore stored as
a table and applied with joins, rather than as a vector that must fit on one machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.models.records import ModelArtifacts
from rentmart.operators.frames import create_literal_df, union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import StoreOrPath, open_store

FACTORS = ("apartment_type_id", "building_id", "floor")
HOLDOUT_MODULUS = 5
BACKFITTING_PASSES = 2
# Regularization: each level is fitted as if it had this many extra apartments with zero residual.
SHRINKAGE = 0.25

# Logarithms are summed as decimals so that the fit does not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(24,10)"


def fit_rent_effects(apartments: DataFrame) -> DataFrame:
    """Fit the model and return rows of ``factor``, ``level`` and ``effect`` on log rent."""
    cells = apartments.groupBy(*FACTORS).agg(
        F.count("*").alias("units"),
        F.sum(F.log("monthly_rent").cast(_EXACT_DECIMAL_TYPE)).alias("log_rents"),
    )
    cells = materialize(cells, "rent-cells")
    (intercept,) = cells.agg(F.sum("log_rents").cast("double") / F.sum("units")).first()

    effects: dict[str, DataFrame] = {}
    for factor in FACTORS * BACKFITTING_PASSES:
        other_effects = {
            name: levels for name, levels in effects.items() if name != factor
        }
        residual_sum = F.sum(
            F.expr("log_rents - units * expected").cast(_EXACT_DECIMAL_TYPE)
        ).cast("double")
        levels = (
            _with_expected_log_rent(cells, intercept, other_effects, spread_by=FACTORS)
            .filter(F.col(factor).isNotNull())
            .groupBy(F.col(factor).cast("bigint").alias("level"))
            .agg((residual_sum / (F.sum("units") + SHRINKAGE)).alias("effect"))
        )
        effects[factor] = materialize(levels, "rent-effects")

    schema = "factor string, level bigint, effect double"
    tables = (
        levels.withColumn("factor", F.lit(factor)) for factor, levels in effects.items()
    )
    return union_by_name(
        [
            create_literal_df(
                apartments.sparkSession, [("base", None, intercept)], schema
            ),
            *tables,
        ]
    )


def with_estimated_rent(apartments: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_rent`` to typed apartment rows. Null or unseen levels have no effect."""
    (intercept,) = model.filter("factor = 'base'").select("effect").first()
    effects = {factor: model.filter(F.col("factor") == factor) for factor in FACTORS}
    scored_df = _with_expected_log_rent(
        apartments, intercept, effects, spread_by=["id"]
    )
    return scored_df.select(
        *apartments.columns, F.exp("expected").alias("estimated_rent")
    )


def rent_estimate_model(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Estimate rent for unpriced apartments and for a 20% holdout set used for evaluation."""
    artifacts = ModelArtifacts(spark, warehouse, "rent_estimate")
    apartments = open_store(spark, store).current("apartments")
    apartments = apartments.select("id", "monthly_rent", *FACTORS)
    is_priced = F.expr("(monthly_rent > 0) IS TRUE")
    is_training = is_priced & (F.col("id") % HOLDOUT_MODULUS != 0)

    model = artifacts.keep_parameters(fit_rent_effects(apartments.filter(is_training)))
    results = artifacts.keep_results(
        with_estimated_rent(apartments.filter(~is_training), model).select(
            F.col("id").alias("apartment_id"),
            "monthly_rent",
            is_priced.alias("is_test"),
            "estimated_rent",
        )
    )
    artifacts.report_quality(
        results.filter("is_test").selectExpr(
            "count(*) AS cases",
            "avg(abs(estimated_rent - monthly_rent)) AS mean_absolute_error",
            "avg(abs(estimated_rent / monthly_rent - 1)) AS mean_relative_error",
        )
    )
    return results


def _with_expected_log_rent(
    df: DataFrame,
    intercept: float | None,
    effects: Mapping[str, DataFrame],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``expected``, the predicted log rent: the intercept plus the given effects."""
    scored_df = df.withColumn("expected", F.lit(intercept).cast("double"))
    for factor, levels in effects.items():
        levels = levels.selectExpr(f"level AS {factor}", "effect")
        scored_df = (
            lookup_join(scored_df, levels, factor, spread_by=spread_by, keys_like=df)
            .withColumn("expected", F.expr("expected + coalesce(effect, 0)"))
            .drop("effect")
        )
    return scored_df
