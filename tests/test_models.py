"""Tests for model quality on holdout data and for data leakage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from rentmart.catalog import SOURCES
from rentmart.expected import with_views
from rentmart.jobs import LOADS
from rentmart.models.exit_risk import exit_risk_model
from rentmart.models.forecast import collections_forecast
from rentmart.models.late_payment import late_payment_model
from rentmart.models.rent_estimate import rent_estimate_model
from rentmart.models.segments import PAYMENT_FEATURES, tenant_payment_segments
from tests.support.awkward import EXTRACT_TIMESTAMPS
from tests.support.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.support.sessions import CLUSTER_LIKE_CONF, precompute_results, settings
from tests.support.stores import write_store

# Model name -> (output column, lower bound, upper bound).
MODEL_OUTPUTS = {
    "late_payment_model": ("late_probability", 0, 1),
    "exit_risk_model": ("exit_probability", 0, 1),
    "rent_estimate_model": ("estimated_rent", 1e-9, 1e15),
    "tenant_payment_segments": ("segment", 0, 3),
    "collections_forecast": ("forecast", 0, 1e15),
    "receipt_anomaly_scores": ("score", 0, 1_000),
    "tenant_record_linkage": ("tenancy_count", 1, 60),
}


def query_with_views(store: str, query: str):
    return run_sql(store, with_views(query))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def copy_store_with_changes(
    store: str, folder: Path, **changes: Callable[[dict], dict]
) -> str:
    """Copy a store, updating each row of the named tables with its change function's result."""
    tables = {
        name: pq.read_table(f"{store}/{name}.parquet").to_pylist() for name in SOURCES
    }
    for name, change_fn in changes.items():
        tables[name] = [{**row, **change_fn(row)} for row in tables[name]]
    return write_store(folder, **tables)


def override_from_date(
    cutoff: date, column: str, **overrides: object
) -> Callable[[dict], dict]:
    """Return a change function that overrides rows where ``column`` is on or after ``cutoff``."""
    return lambda row: (
        overrides if str(cutoff) <= (row[column] or "").strip() < "2100" else {}
    )


def test_late_payment_model_meets_auc_threshold(spark, large_sample_store, warehouse):
    scored_df = late_payment_model(spark, large_sample_store, warehouse)
    labels_sql = "SELECT id, is_late FROM due_invoices WHERE duedate >= (FROM invoices_report) - 90"
    assert collect_sorted_rows(
        scored_df, "invoice_id", "is_late"
    ) == collect_sorted_rows(query_with_views(large_sample_store, labels_sql))
    scored_pdf = scored_df.toPandas()
    auc = area_under_curve(scored_pdf.is_late, scored_pdf.late_probability)
    assert auc >= 0.6
    assert warehouse.read("late_payment_quality").first().auc == pytest.approx(
        auc, abs=1e-3
    )
    assert GeneralizedLinearRegressionModel.load(
        warehouse.path("late_payment_model")
    ).numFeatures


def test_exit_risk_model_meets_auc_threshold(spark, large_sample_store, warehouse):
    scored_df = exit_risk_model(spark, large_sample_store, warehouse)
    labels_sql = """
        SELECT id, coalesce(tenancyto < day, false) FROM tenancy_periods, tenants_report
        WHERE day - 180 BETWEEN tenancyfrom AND coalesce(tenancyto, day)
    """
    expected = query_with_views(large_sample_store, labels_sql)
    assert collect_sorted_rows(
        scored_df, "tenancy_id", "moved_out"
    ) == collect_sorted_rows(expected)
    scored_pdf = scored_df.toPandas()
    assert area_under_curve(scored_pdf.moved_out, scored_pdf.exit_probability) >= 0.55


def test_rent_estimate_beats_median_baseline(spark, large_sample_store):
    test_pdf = (
        rent_estimate_model(spark, large_sample_store).where("is_test").toPandas()
    )
    train_sql = "FROM current_apartments WHERE monthlyrent > 0 AND id % 5 != 0"
    [(median,)] = collect_sorted_rows(
        query_with_views(large_sample_store, f"SELECT median(monthlyrent) {train_sql}")
    )
    rents = test_pdf.monthly_rent.astype(float)
    assert (test_pdf.apartment_id % 5 == 0).all()
    assert (test_pdf.estimated_rent - rents).abs().mean() <= 0.6 * (
        rents - float(median)
    ).abs().mean()


def test_payment_segments_explain_most_variance(spark, large_sample_store, warehouse):
    segments_df = tenant_payment_segments(spark, large_sample_store, warehouse)
    features_sql = """
        SELECT
          tenancyid AS tenancy_id,
          avg(is_late::INT) AS late_share,
          avg(is_unpaid::INT) AS unpaid_share,
          avg((receipt_count >= 2)::INT) AS split_share
        FROM due_invoices WHERE tenancyid IS NOT NULL GROUP BY 1 HAVING count(*) >= 3
    """
    assert_same_table(
        segments_df.drop("segment").toArrow(),
        query_with_views(large_sample_store, features_sql),
    )
    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(PAYMENT_FEATURES)]
    inertia = (
        ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert inertia <= 0.45 * ((features - features.mean()) ** 2).sum().sum()
    assert warehouse.read("payment_segments_model").count() == 4


def test_forecast_beats_naive_baseline(spark, large_sample_store):
    monthly_totals_sql = """
        SELECT buildingid, strftime(transactiondate, '%Y-%m'), sum(receiptamount)
        FROM live_receipts JOIN tenancy_buildings USING (tenancyid) GROUP BY 1, 2
    """
    monthly_totals = {
        row[:2]: row[2] or 0
        for row in collect_sorted_rows(
            query_with_views(large_sample_store, monthly_totals_sql)
        )
    }
    forecast_df = collections_forecast(spark, large_sample_store)
    model_error = 0
    naive_error = 0
    for building_id, month, actual, forecast in collect_sorted_rows(forecast_df):
        assert actual == monthly_totals.get((building_id, f"{month:%Y-%m}"), 0)
        model_error += abs(float(actual) - forecast)
        naive_error += abs(actual - monthly_totals.get((building_id, "2025-02"), 0))
    assert 0 < model_error <= naive_error


@pytest.fixture(scope="module")
def awkward_answers(request, spark, awkward_store):
    with settings(spark, CLUSTER_LIKE_CONF):
        return precompute_results(
            request, lambda name: LOADS[name](spark, awkward_store)
        )


@pytest.fixture(scope="module")
def empty_answers(request, spark, tmp_path_factory):
    store = write_store(tmp_path_factory.mktemp("empty"))
    return precompute_results(request, lambda name: LOADS[name](spark, store))


@pytest.mark.parametrize("name", MODEL_OUTPUTS)
def test_edge_case_predictions_are_within_bounds(awkward_answers, name):
    column, lower_bound, upper_bound = MODEL_OUTPUTS[name]
    predictions = awkward_answers[name].result()[column].to_pylist()
    assert predictions
    assert all(
        value is not None and lower_bound <= value <= upper_bound
        for value in predictions
    )


@pytest.mark.parametrize("name", MODEL_OUTPUTS)
def test_empty_store_returns_no_rows(empty_answers, name):
    assert empty_answers[name].result().num_rows == 0


def days_ago(days: int) -> date:
    return EXTRACT_TIMESTAMPS[-1].date() - timedelta(days)


def override_payments_from_date(cutoff: date) -> Callable[[dict], dict]:
    """Override receipts from ``cutoff`` on as large payments of an unpaid invoice on that date."""
    overrides = {
        "transactiondate": str(cutoff),
        "receiptamount": "7777777",
        "invoiceid": 25,
    }
    return override_from_date(cutoff, "transactiondate", **overrides)


FUTURE_TENANCY_END_CHANGE = override_from_date(
    days_ago(180), "tenancyto", tenancyto="2030-01-01"
)
HELD_OUT_CHANGES = {
    "late_payment_model": {"receipts": override_payments_from_date(days_ago(90))},
    "collections_forecast": {"receipts": override_payments_from_date(date(2025, 3, 1))},
    "rent_estimate_model": {
        "apartments": lambda row: {} if row["id"] % 5 else {"monthlyrent": "1"},
    },
    "exit_risk_model": {
        "receipts": override_payments_from_date(days_ago(180)),
        "invoices": override_from_date(
            days_ago(180), "invoicedate", duedate="2024-01-01"
        ),
        "tenants": lambda row: {
            "status": "Moved out",
            **FUTURE_TENANCY_END_CHANGE(row),
        },
    },
}


@pytest.mark.parametrize("name", HELD_OUT_CHANGES)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_store, awkward_answers, tmp_path, name
):
    before = awkward_answers[name].result()
    after = LOADS[name](
        spark,
        copy_store_with_changes(awkward_store, tmp_path, **HELD_OUT_CHANGES[name]),
    ).toArrow()
    key_col = before.column_names[0]
    output_col = MODEL_OUTPUTS[name][0]
    assert collect_sorted_rows(after.drop_columns(output_col)) != collect_sorted_rows(
        before.drop_columns(output_col)
    )
    assert_same_table(
        after.select([key_col, output_col]), before.select([key_col, output_col])
    )
