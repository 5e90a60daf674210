"""Extract main text from web pages by labelling each page's blocks with a bidirectional LSTM."""

from __future__ import annotations

from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.llm.batches import (
    Batches,
    make_arrow_udf,
    build_list_array,
    map_batches,
    compute_slices,
    sizes_to_offsets,
)
from rentmart.llm.html_blocks import VECTOR_SIZE, vectorize_blocks, extract_leaf_blocks
from rentmart.llm.lstm import SequenceLabeller, train_labeller
from rentmart.llm.page_layouts import label_from_markup, generate_synthetic_page

TRAINING_PAGES = 200
TRAINING_LAYOUTS = 3000
TRAINING_UPDATES = 600
# Sampled pages with more blocks supply words for synthetic layouts but are not used as examples.
MAX_EXAMPLE_LENGTH = 100

_EXAMPLE_SCHEMA = "seed long, number long, vectors array<float>, labels array<boolean>"


def train_block_labeller(
    pages_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    layouts: int = TRAINING_LAYOUTS,
    updates: int = TRAINING_UPDATES,
) -> SequenceLabeller:
    """Train an article block labeller on a hash-based sample of at most ``max_pages`` pages.

    Executors label the sampled pages from their markup and reuse their words in about ``layouts``
    synthetic layouts. Only the vectorized examples are collected to the driver. If there are no
    pages, training uses only synthetic layouts.
    """
    spark = pages_df.sparkSession
    blank_page_df = spark.range(1).select(F.lit("").alias("html"))
    candidates_df = (
        pages_df.select(F.col("html").cast("string"))
        .filter(F.col("html") != "")
        .union(blank_page_df)
        .select(F.xxhash64("html").alias("seed"), "html")
    )
    seeds = (
        candidates_df.select("seed")
        .distinct()
        .orderBy("seed")
        .limit(max_pages)
        .toArrow()
    )
    layouts_per_page = -(-layouts // len(seeds))

    def make_examples(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                _generate_examples(**page, layouts=layouts_per_page)
                for page in batch.to_pylist()
            )

    sampled_df = candidates_df.join(
        F.broadcast(spark.createDataFrame(seeds)), "seed"
    ).dropDuplicates(["seed"])
    repartitioned_df = sampled_df.repartition(
        min(len(seeds), spark.sparkContext.defaultParallelism)
    )
    table = map_batches(repartitioned_df, make_examples, _EXAMPLE_SCHEMA).toArrow()
    table = table.sort_by([("seed", "ascending"), ("number", "ascending")])
    examples = [
        (
            vectors.values.to_numpy().reshape(-1, VECTOR_SIZE),
            np.array(labels.as_py(), np.float32),
        )
        for vectors, labels in zip(table["vectors"], table["labels"])
    ]
    return train_labeller(examples, updates)


def with_main_text(pages_df: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, one per line in document order.

    Character references are decoded and whitespace within each block is collapsed. Null or empty
    HTML and pages with no article content produce an empty string. Malformed HTML is parsed on a
    best-effort basis, and there is no page size limit. Identical pages produce identical text.
    An existing ``text`` column is replaced and all others pass through. No shuffle is required,
    and empty input produces empty output.
    """

    def extract(html_pages: pa.Array) -> pa.Array:
        chunks = (
            extract_main_texts(html_pages[rows].to_pylist(), labeller)
            for rows in compute_slices(html_pages)
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    extract_udf = make_arrow_udf(pages_df.sparkSession, extract, "string")
    return pages_df.withColumn("text", extract_udf(F.col("html").cast("string")))


def extract_main_texts(
    html_pages: list[str | None], labeller: SequenceLabeller
) -> list[str]:
    """Extract the main text of each page, scoring all pages in a single batch."""
    pages = [extract_leaf_blocks(page or "") for page in html_pages]
    lengths = list(map(len, pages))
    is_article = labeller.log_odds(vectorize_blocks(pages), lengths) > 0
    return [
        "\n".join(block.text for block in compress(blocks, is_article[start:]))
        for blocks, start in zip(pages, sizes_to_offsets(lengths))
    ]


def _generate_examples(seed: int, html: str, layouts: int) -> pa.RecordBatch:
    blocks = extract_leaf_blocks(html)
    rng = Random(seed)
    words = [word for block in blocks for word in block.text.split()]
    examples = [generate_synthetic_page(words, rng) for _ in range(layouts)]
    if len(blocks) <= MAX_EXAMPLE_LENGTH and (
        real_example := label_from_markup(blocks)
    ):
        examples.append(real_example)
    offsets = sizes_to_offsets([len(page) for page, _ in examples])
    vectors = vectorize_blocks([page for page, _ in examples])
    return pa.record_batch(
        {
            "seed": np.full(len(examples), seed),
            "number": np.arange(len(examples)),
            "vectors": build_list_array(vectors.ravel(), offsets * VECTOR_SIZE),
            "labels": pa.array(
                [labels for _, labels in examples], pa.list_(pa.bool_())
            ),
        }
    )
