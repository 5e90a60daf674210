"""Save and load trained models so that all batches of a crawl are scored consistently.

Models are stored as JSON and Parquet on any file system Spark supports, so loading one executes no
code. The JSON is written last and atomically, so a partially saved model cannot be loaded.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from rentmart.llm.additive_model import AdditiveModel, Term
from rentmart.llm.html_blocks import PATH_BITS, VECTOR_SIZE
from rentmart.llm.lstm import SequenceLabeller
from rentmart.llm.text_features import FEATURES
from rentmart.llm.url_filter import ALIKE, DEEPER, RARE, TemplateTree, TreeSettings
from rentmart.runtime.files import HadoopFileSystem

_METADATA_FILE = "model.json"
# Input signature of each model type. A model saved with other inputs would give wrong predictions.
_QUALITY_INPUTS = {"features": list(FEATURES)}
_BLOCK_INPUTS = {"path_bits": list(PATH_BITS), "vector_size": VECTOR_SIZE}
_URL_INPUTS = {"wildcards": [RARE, ALIKE, DEEPER]}


def save_quality_model(
    spark: SparkSession, model: AdditiveModel, model_dir: str
) -> None:
    """Write the bin edges and lookup tables to a new directory."""
    _write_metadata(spark, model_dir, _QUALITY_INPUTS, asdict(model))


def load_quality_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    """Load a saved quality model, which reproduces the original scores exactly."""
    metadata = _read_metadata(spark, model_dir, _QUALITY_INPUTS)
    terms = [
        Term(
            tuple(term["features"]),
            tuple(map(np.array, term["edges"])),
            np.array(term["table"]),
        )
        for term in metadata["terms"]
    ]
    return AdditiveModel(metadata["intercept"], terms)


def save_block_labeller(
    spark: SparkSession, labeller: SequenceLabeller, model_dir: str
) -> None:
    """Write the weights to a new directory."""
    _write_metadata(spark, model_dir, _BLOCK_INPUTS, labeller.weights)


def load_block_labeller(spark: SparkSession, model_dir: str) -> SequenceLabeller:
    """Load a saved block labeller, which reproduces the original predictions exactly."""
    weights = _read_metadata(spark, model_dir, _BLOCK_INPUTS)
    return SequenceLabeller(
        {name: np.array(values, np.float32) for name, values in weights.items()}
    )


def save_template_tree(spark: SparkSession, tree: TemplateTree, model_dir: str) -> None:
    """Save the tree to a new directory. It grows with the host count, so executors write it."""
    tree.leaves.write.parquet(f"{model_dir}/leaves")
    for level, branches in enumerate(tree.branches):
        branches.write.parquet(f"{model_dir}/branches/{level}")
    metadata = {"settings": asdict(tree.settings), "depth": len(tree.branches)}
    _write_metadata(spark, model_dir, _URL_INPUTS, metadata)


def load_template_tree(spark: SparkSession, model_dir: str) -> TemplateTree:
    """Load a saved template tree with the settings it was trained with."""
    metadata = _read_metadata(spark, model_dir, _URL_INPUTS)
    branches = [
        spark.read.parquet(f"{model_dir}/branches/{level}")
        for level in range(metadata["depth"])
    ]
    leaves = spark.read.parquet(f"{model_dir}/leaves")
    return TemplateTree(TreeSettings(**metadata["settings"]), branches, leaves)


def _write_metadata(
    spark: SparkSession, model_dir: str, input_signature: dict, model_data: dict
) -> None:
    fs = HadoopFileSystem(spark)
    path = f"{model_dir}/{_METADATA_FILE}"
    if fs.exists(path):
        raise FileExistsError(f"{model_dir} already holds a model")
    content = {"inputs": input_signature, "model": model_data}
    fs.create_text(path, json.dumps(content, default=np.ndarray.tolist))


def _read_metadata(spark: SparkSession, model_dir: str, input_signature: dict) -> dict:
    content = json.loads(
        HadoopFileSystem(spark).read_text(f"{model_dir}/{_METADATA_FILE}")
    )
    if content["inputs"] != input_signature:
        raise ValueError(
            f"the model in {model_dir} is of another kind or reads other inputs"
        )
    return content["model"]
