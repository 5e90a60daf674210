"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass materializes blocks of tokenized documents, and prefix sums give each block its
global token offset. The second pass splits the blocks within their partitions. Only sequences that
cross a block boundary need a shuffle to be merged, which affects less than 1% of the tokens.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.llm.batches import (
    SLICE_BYTES,
    Batches,
    build_list_array,
    map_batches,
    sizes_to_offsets,
)
from rentmart.llm.documents import select_id_and_text
from rentmart.llm.offsets import iter_encoded_blocks, compute_partition_offsets
from rentmart.llm.tokenization import Tokenizer
from rentmart.runtime.scratch import scratch_path

# Token ids are stored as raw bytes of this dtype, so a trainer can map them without conversion.
ID_TYPE = np.dtype("<u4")

_BLOCK_SCHEMA = (
    "part int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " ids binary"
)
_WINDOW_SCHEMA = (
    "sequence_id long, offset long, ids binary, n_tokens long, boundaries"
    " array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Each block is one large row, so Parquet must start its size checks at the first row.
_BLOCK_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 * 1024 * 1024,
}


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    length: int = 4096,
    *,
    pad_id: int = 0,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    Returns ``sequence_id`` (zero-based), ``ids`` (bytes), ``n_tokens`` (excluding padding) and
    ``boundaries``. Each boundary record describes a span of ``length`` tokens at ``offset`` in the
    sequence, taken from position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens
    in total. Only the last sequence can be short. It is padded with ``pad_id`` unless its token
    count is a power of two.

    Documents keep the input's partition and row order, and each ends with ``eos_id``. Null or empty
    text produces only that token, and long documents span as many sequences as needed. Every row
    is packed, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces no sequences.
    """
    blocks = _materialize_blocks(
        select_id_and_text(docs), tokenizer, eos_id, block_bytes
    )
    offset_blocks = blocks.join(
        F.broadcast(compute_partition_offsets(blocks)), "part"
    ).selectExpr("part_start + tokens_before AS first", "doc_ids", "doc_tokens", "ids")
    split = partial(_split_blocks, length=length, id_type=tokenizer.id_type)
    full_df = map_batches(
        offset_blocks, partial(split, ends=False), _WINDOW_SCHEMA
    ).drop("offset")
    partial_df = map_batches(offset_blocks, partial(split, ends=True), _WINDOW_SCHEMA)
    return full_df.unionByName(_merge_partial_sequences(partial_df, length, pad_id))


def explode_document_spans(sequences: DataFrame) -> DataFrame:
    """Return one row per boundary record, with its ``sequence_id`` and its slice of ``ids``."""
    offset, length = (
        F.col(f"piece.{name}") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    ids = F.substring("ids", offset + 1, length)
    spans = sequences.select(
        "sequence_id", "ids", F.explode("boundaries").alias("piece")
    )
    return spans.select("sequence_id", "piece.*", ids.alias("ids"))


def _materialize_blocks(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, block_bytes: int
) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for block in iter_encoded_blocks(batches, tokenizer, eos_id, block_bytes):
            list_offsets = np.array([0, len(block.doc_ids)])
            yield pa.record_batch(
                {
                    "part": pa.array([block.part], pa.int32()),
                    "tokens_before": [block.tokens_before],
                    "n_tokens": [len(block.ids)],
                    "doc_ids": build_list_array(block.doc_ids, list_offsets),
                    "doc_tokens": build_list_array(np.diff(block.starts), list_offsets),
                    "ids": [block.ids.tobytes()],
                }
            )

    path = scratch_path(docs.sparkSession, "token-blocks")
    map_batches(docs, encode_batches, _BLOCK_SCHEMA).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)


def _split_blocks(
    batches: Batches, length: int, id_type: np.dtype, ends: bool
) -> Batches:
    """Yield each block's full windows, or its leading and trailing partial windows if ``ends``."""
    for batch in batches:
        for block_offset, doc_ids, doc_tokens, id_bytes in zip(*batch.columns):
            ids = np.frombuffer(id_bytes.as_buffer(), id_type)
            doc_starts = block_offset.as_py() + sizes_to_offsets(
                doc_tokens.values.to_numpy()
            )
            start, end = doc_starts[0], doc_starts[-1]
            aligned_start = min(start + -start % length, end)
            aligned_end = max(end - end % length, aligned_start)
            spans = (
                [(start, aligned_start), (aligned_end, end)]
                if ends
                else [(aligned_start, aligned_end)]
            )
            for span_start, span_end in spans:
                if span_start < span_end:
                    offsets = np.append(
                        np.arange(span_start, span_end, length), span_end
                    )
                    span_ids = ids[span_start - start : span_end - start]
                    yield _build_windows(
                        offsets, span_ids, doc_ids.values, doc_starts, length
                    )


def _build_windows(
    offsets: np.ndarray,
    ids: np.ndarray,
    doc_ids: pa.Array,
    doc_starts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Build one row per pair of consecutive ``offsets``. All input token offsets are global."""
    edges = np.union1d(offsets, doc_starts.clip(offsets[0], offsets[-1]))
    doc_indices = np.searchsorted(doc_starts, edges[:-1], "right") - 1
    boundaries = {
        "doc_id": doc_ids.take(doc_indices),
        "start": edges[:-1] - doc_starts[doc_indices],
        "length": np.diff(edges),
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "offset": edges[:-1] % length,
    }
    records = pa.record_batch(boundaries).to_struct_array()
    return pa.record_batch(
        {
            "sequence_id": offsets[:-1] // length,
            "offset": offsets[:-1] % length,
            "ids": [
                chunk.tobytes()
                for chunk in np.split(ids.astype(ID_TYPE), offsets[1:-1] - offsets[0])
            ],
            "n_tokens": np.diff(offsets),
            "boundaries": build_list_array(records, np.searchsorted(edges, offsets)),
        }
    )


def _merge_partial_sequences(ends: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Merge the partial windows in ``ends`` into sequences, at most ``length`` per sequence."""
    sorted_windows = F.sort_array(F.collect_list(F.struct("offset", "boundaries")))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        ends.groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            F.sum("n_tokens").alias("n_tokens"),
            F.flatten(sorted_windows["boundaries"]).alias("boundaries"),
        )
        .withColumn("ids", F.rpad("ids", padded_length * ID_TYPE.itemsize, padding))
    )
