"""Churn model that predicts which active tenancies will end within 180 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.finance.books import get_billed_invoices, with_payment_timeliness
from rentmart.functions.dates import explode_range
from rentmart.lettings.tenancies import get_tenancy_periods
from rentmart.models.logistic import (
    evaluate_classifier,
    fit_logistic,
    smoothed_rate,
    with_probability,
)
from rentmart.models.records import ModelArtifacts
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

HORIZON_DAYS = 180
TRAINING_HORIZONS = 3
NEW_TENANCY_DAYS = 120
FEATURES = ("late_share", "ignored_share", "experience", "tenure", "newness")


def exit_risk_model(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Score the tenancies that were active 180 days before the report date, as of that date.

    The model is trained on observations from one, two and three horizons earlier, whose labels
    were all known by the scoring date. Features only use data from before each observation date.
    """
    store = open_store(spark, store)
    artifacts = ModelArtifacts(spark, warehouse, "exit_risk")
    observations_df = materialize(
        _build_tenancy_observations(store), "running-tenancies"
    )

    train_df = observations_df.filter("horizons_back > 1")
    model = fit_logistic(
        train_df.selectExpr("*", "1 AS cases", "moved_out AS events"), FEATURES
    )
    artifacts.keep_model(model)

    scored_df = with_probability(
        model, observations_df.filter("horizons_back = 1"), FEATURES, "exit_probability"
    )
    results_df = artifacts.keep_results(
        scored_df.select("tenancy_id", "moved_out", "exit_probability")
    )
    artifacts.report_quality(
        evaluate_classifier(results_df, "moved_out", "exit_probability")
    )
    return results_df


def _build_tenancy_observations(store: ExtractStore) -> DataFrame:
    """Return features and a label for each tenancy and observation date on which it was active."""
    report_date = store.report_date("tenants")
    invoices_df = with_payment_timeliness(
        get_billed_invoices(store), store.live("receipts")
    )
    payment_history_df = (
        _explode_observation_dates(invoices_df, report_date)
        .filter("invoice_date < asked_on AND due_date < asked_on")
        .groupBy("tenancy_id", "horizons_back")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if("is_late").alias("late"),
            F.expr("count_if(is_late AND paid_in_time <= 0) AS ignored"),
        )
    )
    tenure_days = F.datediff("asked_on", "first_day")
    return (
        _explode_observation_dates(get_tenancy_periods(store), report_date)
        .filter("asked_on BETWEEN first_day AND coalesce(last_day, asked_on)")
        .withColumnRenamed("id", "tenancy_id")
        .join(payment_history_df, ["tenancy_id", "horizons_back"], "left")
        .select(
            "tenancy_id",
            "horizons_back",
            F.expr(f"(last_day < asked_on + {HORIZON_DAYS}) IS TRUE AS moved_out"),
            smoothed_rate("late", "invoices").alias("late_share"),
            smoothed_rate("ignored", "invoices").alias("ignored_share"),
            F.least(F.zeroifnull("invoices") / 12, F.lit(1.0)).alias("experience"),
            F.log1p(tenure_days / 365).alias("tenure"),
            F.exp(-tenure_days / NEW_TENANCY_DAYS).alias("newness"),
        )
    )


def _explode_observation_dates(df: DataFrame, report_date: Column) -> DataFrame:
    df = df.withColumn(
        "horizons_back", explode_range(F.lit(1), F.lit(TRAINING_HORIZONS + 1))
    )
    lookback_days = F.col("horizons_back") * HORIZON_DAYS
    return df.withColumn("asked_on", F.date_sub(report_date, lookback_days))
