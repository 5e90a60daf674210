"""Exact token counting that skips BPE merges for words known to encode as a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.llm.batches import make_arrow_udf, compute_slices, sizes_to_offsets
from rentmart.llm.documents import text_or_empty
from rentmart.llm.tokenization import Tokenizer

# Each multi-token word is encoded once per slice, so larger slices mean less repeated work.
_SLICE_BYTES = 8 * 1024 * 1024


def find_single_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not enough: BPE merges may never produce a token from its own text.
    """
    vocab = sorted(set(tokenizer.vocabulary()))
    return [
        string for string, ids in zip(vocab, tokenizer.merge(vocab)) if len(ids) == 1
    ]


def with_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, without a shuffle.

    Counts match the tokenizer library, excluding BOS and EOS tokens. Null and empty texts count as
    0, texts are never truncated, and duplicate rows are counted independently. Existing columns
    with these two names are replaced and all others pass through. Empty input returns an empty
    DataFrame.
    """
    single_tokens = pa.array(find_single_token_strings(tokenizer), pa.large_string())

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in compute_slices(texts, _SLICE_BYTES):
            counts[row_slice] = count_tokens(texts[row_slice], tokenizer, single_tokens)
        return pa.array(counts)

    n_tokens = make_arrow_udf(docs.sparkSession, count_batch_tokens, "long")(
        text_or_empty()
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def count_tokens(
    texts: pa.Array, tokenizer: Tokenizer, single_tokens: pa.Array
) -> np.ndarray:
    """Count tokens per text. Pre-tokens in ``single_tokens`` count as 1; the rest are encoded."""
    pre_tokens, text_offsets = tokenizer.pre_tokens(texts)
    distinct = pre_tokens.dictionary
    miss_indices = np.flatnonzero(
        ~pc.is_in(distinct, single_tokens).to_numpy(zero_copy_only=False)
    )
    encoded = tokenizer.merge(
        distinct.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
    )
    counts = np.ones(len(distinct), np.int64)
    counts[miss_indices] = list(map(len, encoded))
    return np.diff(
        sizes_to_offsets(counts[pre_tokens.indices.to_numpy()])[text_offsets]
    )
