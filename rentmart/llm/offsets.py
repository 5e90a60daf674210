"""Compute each document's global token offset with a two-pass prefix sum.

In the first pass, each task tokenizes its partition and assigns local offsets from 0. Once that is
materialized, a prefix sum over the partition totals gives each partition's start offset, which the
second pass adds to the local offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.batches import SLICE_BYTES, Batches, slice_batches, sizes_to_offsets
from rentmart.llm.tokenization import Tokenizer


class Block(NamedTuple):
    """Consecutive tokenized documents at offset ``tokens_before`` in partition ``part``."""

    part: int
    tokens_before: int
    doc_ids: pa.Array
    ids: np.ndarray
    starts: np.ndarray


def iter_encoded_blocks(
    batches: Batches, tokenizer: Tokenizer, eos_id: int, block_bytes: int = SLICE_BYTES
) -> Iterator[Block]:
    """Tokenize the current task's partition in blocks of about ``block_bytes`` of text."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slice_batches(batches, "text", block_bytes):
        token_ids, doc_starts = tokenizer.encode(batch["text"], eos_id)
        yield Block(partition_id, token_offset, batch["doc_id"], token_ids, doc_starts)
        token_offset += len(token_ids)


def compute_partition_offsets(
    materialized_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the ``part_tokens`` total, ``extra_aggs`` and ``part_start`` offset per ``part``.

    The result has one row per first-pass task, so it is safe to collect and broadcast.
    """
    totals = materialized_df.groupBy("part").agg(
        F.sum("n_tokens").alias("part_tokens"), *extra_aggs
    )
    table = totals.toArrow().sort_by("part")
    offsets = pa.array(sizes_to_offsets(table["part_tokens"].to_numpy())[:-1])
    return materialized_df.sparkSession.createDataFrame(
        table.append_column("part_start", offsets)
    )
