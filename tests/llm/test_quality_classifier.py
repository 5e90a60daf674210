"""Tests for the additive model and the quality classifier, including held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from rentmart.llm import quality_classifier
from rentmart.llm.additive_model import fit_additive_model
from rentmart.llm.quality_classifier import (
    filter_by_quality,
    train_quality_model,
    with_quality_score,
)
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support.comparison import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(seed: int) -> str:
    """Return prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = prose(seed, 30 + seed % 90)
    low_quality_texts = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "buy " * (9 + seed % 50),
    )
    return low_quality_texts[seed % 3] if seed % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [(n, make_text(n)) for n in range(300)] + [(None, "a"), (300, None)]
    )
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (None, 1),
        (300, None),
        (999, 1),
        (0, 1),
    ]
    return train_quality_model(docs, create_literal_df(spark, labels, LABEL_SCHEMA))


def test_learning_xor_requires_pairwise_interactions():
    matrix = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((matrix[:, 1] > 0) != (matrix[:, 3] > 0)).astype(float)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(matrix[:4000], labels[:4000], pairs=pairs)
        assert [term.features for term in model.terms[4:]] == [(1, 3)] * pairs
        return np.mean((model.probabilities(matrix[4000:]) > 0.5) == labels[4000:])

    assert compute_accuracy(pairs=0) < 0.6 < 0.95 < compute_accuracy(pairs=1)


def test_model_learns_nonlinear_shape_function():
    rng = np.random.default_rng(1)
    matrix = rng.uniform(-3, 3, size=(20_000, 2))
    true_probs = 1 / (1 + np.exp(-2 * np.sin(2 * matrix[:, 0])))
    model = fit_additive_model(
        matrix, (rng.random(len(matrix)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(matrix) - true_probs).mean() < 0.04


def test_filter_keeps_only_high_quality_unseen_documents(spark, model):
    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(1000, 1100)])
    filtered = filter_by_quality(docs.withColumnRenamed("words", "score"), model)
    assert collect_sorted_rows(filtered, "doc_id", "score") == [
        (n, "own") for n in range(1000, 1100, 2)
    ]


def test_scores_all_edge_case_documents(spark, model):
    scores = collect_sorted_rows(
        with_quality_score(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1
    assert with_quality_score(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, score):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, create_literal_df(spark, labels, LABEL_SCHEMA))
    assert (
        collect_sorted_rows(with_quality_score(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda matrix, labels: matrix
    )
    rows = [(n, make_text(n)) for n in range(60)]
    labels = create_literal_df(spark, [(n, 1) for n in range(600)], LABEL_SCHEMA)
    sample, repartitioned_sample = (
        train_quality_model(make_documents_df(spark, rows, n), labels, 20)
        for n in (1, 5)
    )
    assert len(sample) == 20
    assert (sample == repartitioned_sample).all()
