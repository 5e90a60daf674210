"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory that
contains the labels and benchmark. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rentmart.llm.decontamination import drop_contaminated, find_overlaps
from rentmart.llm.jobs import (
    train_corpus_quality_model,
    read_documents,
    read_table,
    build_training_sequences,
)
from rentmart.llm.quality_classifier import filter_by_quality
from rentmart.llm.quality_rules import filter_by_rules
from rentmart.llm.simhash import drop_near_duplicates
from rentmart.runtime.scratch import scratch_path, scratch_scope, stored_at
from rentmart.runtime.session import get_or_create_session


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents."""
    return filter_by_quality(docs, train_corpus_quality_model(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a length, symbol, stop word or repetition threshold."""
    return filter_by_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into training sequences, each with the ids of its source documents."""
    return build_training_sequences(docs).selectExpr(
        "*", "boundaries.doc_id AS doc_ids"
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build training sequences from ``documents`` and write them to a new ``output_dir``.

    Each stage is checkpointed as Parquet in shared scratch storage, so losing an executor never
    recomputes an earlier stage. A stage's other scratch files are deleted when it finishes.
    Without ``output_dir``, the sequences remain in scratch storage until the application ends.
    """
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = output_dir if output_dir and stage is pack else scratch_path(spark, name)
        with scratch_scope(spark):
            df = stored_at(stage(spark, df, sf_dir), path)
    return df


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), options.corpus, options.output)
