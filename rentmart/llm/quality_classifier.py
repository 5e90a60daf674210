"""Score document quality with an additive model trained on labelled documents.

The score depends only on the document's full text. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.additive_model import AdditiveModel, fit_additive_model
from rentmart.llm.batches import make_arrow_udf, build_list_array
from rentmart.llm.documents import select_id_and_text, text_or_empty
from rentmart.llm.text_features import FEATURES, build_feature_matrix

TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> AdditiveModel:
    """Fit ``labels.quality`` (0 or 1, keyed by ``doc_id``) on at most ``training_rows`` documents.

    Documents are sampled by a hash of the id, so the sample is independent of input partitioning.
    Features are collected to the driver, but text is not. Null labels and ids are ignored, and
    conflicting labels for an id resolve to the minimum. With no labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return build_list_array(
            build_feature_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    docs = select_id_and_text(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )
    features_col = make_arrow_udf(docs.sparkSession, extract_features, "array<float>")(
        "text"
    )
    sample = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "quality",
            features_col.alias("features"),
        )
        .orderBy("draw")
        .limit(training_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["quality"].to_numpy().astype(float)
    )


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability that the text is high quality.

    Null, empty and blank texts are scored as an all-zero feature vector. Long texts are not
    truncated, and identical texts get identical scores. An existing ``score`` column is replaced
    and all other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, without adding columns."""
    return docs.filter(_build_score_column(docs, model) >= min_score)


def _build_score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(build_feature_matrix(texts)))

    return make_arrow_udf(docs.sparkSession, score_texts, "double")(text_or_empty())
