"""Logistic regression and evaluation metrics for the binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.functions.amounts import count_or_zero, safe_divide
from rentmart.operators.frames import create_literal_df
from rentmart.runtime.scratch import materialize

FEATURE_DECIMALS = 2
# Rounds away floating-point noise that depends on the order in which partitions are summed.
PROBABILITY_DECIMALS = 8
ROC_DECIMALS = 4


def smoothed_rate(successes_col: str, trials_col: str) -> Column:
    """Return the Laplace-smoothed success rate, which is close to 0.5 with few or no trials."""
    return (F.zeroifnull(successes_col) + 1) / (F.zeroifnull(trials_col) + 2)


def fit_logistic(
    training_df: DataFrame, features: Sequence[str]
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression to rows of ``cases`` trials with ``events`` positive outcomes.

    Rows are pre-aggregated by their rounded features, so the data is scanned once and the solver
    iterates over a summary. One pseudo-observation with label 0.5 keeps the fit defined when the
    input is empty or contains only one class.
    """
    columns = [*features, "cases", "events"]
    pseudo_observation = create_literal_df(
        training_df.sparkSession,
        [(*[0.0] * len(features), 1.0, 0.5)],
        ", ".join(f"{name} double" for name in columns),
    )
    summary = (
        training_df.select(*(F.col(name).cast("double") for name in columns))
        .union(pseudo_observation)
        .groupBy(*(F.round(name, FEATURE_DECIMALS).alias(name) for name in features))
        .agg(
            F.sum("cases").alias("weight"),
            (F.sum("events") / F.sum("cases")).alias("label"),
        )
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return estimator.fit(_assemble_features(materialize(summary, "cases"), features))


def with_probability(
    model: GeneralizedLinearRegressionModel,
    df: DataFrame,
    features: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the model's predicted probability as ``output_col``."""
    scored_df = model.transform(_assemble_features(df, features))
    return scored_df.select(
        *df.columns, F.round("prediction", PROBABILITY_DECIMALS).alias(output_col)
    )


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics: ``cases``, ``event_rate``, ROC ``auc`` and ``brier`` score.

    The ROC curve is computed from counts binned by rounded probability, with at most 10,001 bins.
    """
    bins = predictions.groupBy(
        F.round(probability_col, ROC_DECIMALS).alias("step")
    ).agg(
        F.count_if(label_col).alias("events"),
        F.count_if(~F.col(label_col)).alias("others"),
        F.sum(F.pow(F.col(probability_col) - F.col(label_col).cast("int"), 2)).alias(
            "squared_error"
        ),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    positives = F.sum("events")
    negatives = F.sum("others")
    return bins.withColumn("ranked_right", F.col("events") * negatives_below).agg(
        count_or_zero(positives + negatives).alias("cases"),
        safe_divide(positives, positives + negatives).alias("event_rate"),
        safe_divide(F.sum("ranked_right"), positives.cast("double") * negatives).alias(
            "auc"
        ),
        safe_divide(F.sum("squared_error"), positives + negatives).alias("brier"),
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
