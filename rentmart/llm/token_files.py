"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

The output directory contains ``shards``, one sorted file per document id range, and a ``manifest``
that is written last and records each shard's offset in the global token stream.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.llm.batches import Batches, build_list_array, map_batches
from rentmart.llm.documents import select_id_and_text
from rentmart.llm.offsets import iter_encoded_blocks, compute_partition_offsets
from rentmart.llm.tokenization import Tokenizer
from rentmart.runtime.session import get_shuffle_partitions

STRIPE_BYTES = 16 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1000

_SHARD_SCHEMA = (
    "doc_id long, part int, tokens_before long, n_tokens long, ids array<int>"
)
_ORC_OPTIONS = {
    # This format version stores integers with RLE v2: run-length, delta and bit-packed encodings.
    "orc.write.format": "0.12",
    "orc.create.index": True,
    "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
    "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    eos_id: int,
    *,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    The texts are shuffled once, into ``shards`` range partitions (by default the session's shuffle
    partition count). A null or empty text encodes to just ``eos_id``, and no text is truncated.
    Null ids sort first; rows with a duplicate id are all written, ordered by text. Other columns
    are ignored. Empty input reads back as an empty DataFrame. Existing shards are never
    overwritten.
    """

    def encode_batches(batches: Batches) -> Batches:
        for block in iter_encoded_blocks(batches, tokenizer, eos_id):
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "part": np.full(len(block.doc_ids), block.part, np.int32),
                    "tokens_before": block.tokens_before + block.starts[:-1],
                    "n_tokens": np.diff(block.starts),
                    "ids": build_list_array(block.ids.astype(np.int32), block.starts),
                }
            )

    spark = docs.sparkSession
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(shards or get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = map_batches(sorted_df, encode_batches, _SHARD_SCHEMA).write.options(
        **_ORC_OPTIONS
    )
    writer.option("orc.stripe.size", stripe_bytes).orc(f"{path}/shards")
    manifest_df = compute_partition_offsets(
        _read_shards(spark, path),
        F.count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    manifest_df.coalesce(1).write.orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Tasks read stripes independently. Filters on ``doc_id`` are pushed down to ORC, where stripe
    statistics, row indexes and Bloom filters skip non-matching data. An incomplete write has no
    manifest and cannot be read.
    """
    offsets_df = spark.read.orc(f"{path}/manifest").select("part", "part_start")
    return (
        _read_shards(spark, path)
        .join(F.broadcast(offsets_df), "part")
        .selectExpr("doc_id", "part_start + tokens_before AS start", "n_tokens", "ids")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
