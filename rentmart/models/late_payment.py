"""Predict which invoices will not be paid by their due date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.finance.books import get_due_invoices
from rentmart.functions.dates import truncate_to_month
from rentmart.models.logistic import (
    evaluate_classifier,
    fit_logistic,
    smoothed_rate,
    with_probability,
)
from rentmart.models.records import ModelArtifacts
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import StoreOrPath, open_store

HOLDOUT_DAYS = 90
FEATURES = ("late_share", "ignored_share", "experience")

_PAYMENT_HISTORY_COLUMNS = ("invoices", "late", "ignored")


def late_payment_model(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Score invoices due in the last 90 days using each tenancy's earlier payment history.

    Training labels depend only on receipts up to the due date, so no data leaks from the holdout
    period. Training features likewise use only the months before the invoice's own. Invoices with
    no charge are excluded from the history and get a late probability of 0.
    """
    store = open_store(spark, store)
    artifacts = ModelArtifacts(spark, warehouse, "late_payment")
    cutoff = F.date_sub(store.report_date("invoices"), HOLDOUT_DAYS)
    invoices = get_due_invoices(store).select(
        "invoice_id",
        "tenancy_id",
        truncate_to_month("due_date").alias("month"),
        (F.col("due_date") >= cutoff).alias("is_held_out"),
        F.expr("billed > 0 AS has_charge"),
        F.expr("is_late AND paid_in_time <= 0 AS is_ignored"),
        "is_late",
    )
    invoices = materialize(invoices, "due-invoices")

    monthly_counts = (
        invoices.filter("has_charge AND NOT is_held_out")
        .groupBy("tenancy_id", "month")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if("is_late").alias("late"),
            F.count_if("is_ignored").alias("ignored"),
        )
    )
    by_month = Window.partitionBy("tenancy_id").orderBy("month")
    earlier_months = by_month.rowsBetween(Window.unboundedPreceding, -1)
    has_tenancy = F.col("tenancy_id").isNotNull()
    training_df = monthly_counts.select(
        F.col("invoices").alias("cases"),
        F.col("late").alias("events"),
        *(
            F.when(has_tenancy, F.sum(name).over(earlier_months)).alias(name)
            for name in _PAYMENT_HISTORY_COLUMNS
        ),
    )
    model = fit_logistic(_with_features(training_df), FEATURES)
    artifacts.keep_model(model)

    history = monthly_counts.groupBy("tenancy_id").agg(
        *(F.sum(name).alias(name) for name in _PAYMENT_HISTORY_COLUMNS)
    )
    holdout_df = lookup_join(
        invoices.filter("is_held_out"), history, "tenancy_id", spread_by="invoice_id"
    )
    scored_df = with_probability(
        model, _with_features(holdout_df), FEATURES, "if_charged"
    ).selectExpr(
        "invoice_id", "is_late", "IF(has_charge, if_charged, 0) AS late_probability"
    )
    results = artifacts.keep_results(scored_df)
    artifacts.report_quality(
        evaluate_classifier(results, "is_late", "late_probability")
    )
    return results


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "late_share": smoothed_rate("late", "invoices"),
            "ignored_share": smoothed_rate("ignored", "invoices"),
            "experience": F.log1p(F.zeroifnull("invoices")),
        }
    )
