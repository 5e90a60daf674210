"""Tests that saving and loading a model preserves its predictions, using synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentmart.llm import model_files
from rentmart.llm.additive_model import AdditiveModel, fit_additive_model
from rentmart.llm.html_blocks import VECTOR_SIZE
from rentmart.llm.lstm import SequenceLabeller
from rentmart.llm.text_features import FEATURES
from rentmart.llm.url_filter import learn_templates, with_url_verdicts
from rentmart.runtime.scratch import scratch_scope
from tests.llm.test_url_filter import SHALLOW_TREE_SETTINGS, make_crawl_df
from tests.support.comparison import collect_sorted_rows


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    matrix = np.random.default_rng(1).random((400, len(FEATURES)), np.float32).round(1)
    matrix[:, -1] = 0
    model = fit_additive_model(
        matrix, (matrix[:, 0] * matrix[:, 1] > 0.2).astype(float), cycles=20
    )
    model_files.save_quality_model(spark, model, str(tmp_path / "new"))
    loaded = model_files.load_quality_model(spark, str(tmp_path / "new"))
    assert model.terms
    assert np.array_equal(loaded.probabilities(matrix), model.probabilities(matrix))


def test_labeller_round_trip_preserves_log_odds(spark, tmp_path):
    rng = np.random.default_rng(1)
    labeller = SequenceLabeller.untrained(VECTOR_SIZE, 8, rng)
    model_files.save_block_labeller(spark, labeller, str(tmp_path))
    loaded = model_files.load_block_labeller(spark, str(tmp_path))
    vectors = rng.random((9, VECTOR_SIZE), np.float32)
    assert np.array_equal(
        loaded.log_odds(vectors, [4, 5]), labeller.log_odds(vectors, [4, 5])
    )


def test_saved_template_tree_loads_after_scratch_cleanup(spark, tmp_path):
    pages = make_crawl_df(
        spark, [(f"http://a.test/tag/{name}/x", True) for name in "ghijkl"]
    )
    with scratch_scope(spark):
        tree = learn_templates(pages, F.col("label"), SHALLOW_TREE_SETTINGS)
        model_files.save_template_tree(spark, tree, str(tmp_path))
    new_pages = make_crawl_df(
        spark, [("http://a.test/tag/new/y/z", None), ("http://a.test/news", None)]
    )
    verdicts = with_url_verdicts(
        new_pages, model_files.load_template_tree(spark, str(tmp_path))
    )
    assert collect_sorted_rows(verdicts, "template", "verdict") == [
        (None, "allow"),
        ("/tag/*/**", "block"),
    ]


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model_dir = str(tmp_path)
    model_files.save_quality_model(spark, AdditiveModel(1.5, []), model_dir)
    with pytest.raises(FileExistsError):
        model_files.save_quality_model(spark, AdditiveModel(0.0, []), model_dir)
    with pytest.raises(ValueError, match="another kind"):
        model_files.load_block_labeller(spark, model_dir)
    assert model_files.load_quality_model(spark, model_dir) == AdditiveModel(1.5, [])
