"""Near-duplicate detection with SimHash: cluster fingerprints within a small Hamming distance.

Texts are lowercased (ASCII only) and split on ASCII whitespace. Every word shingle, including
repeats, is hashed with XXH64, and a fingerprint bit is set if it is set in over half of the hashes.
A text shorter than the shingle size is a single shingle. Null and empty texts have fingerprint 0
and are matched like any other text.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentmart.llm.batches import make_arrow_udf, iter_utf8
from rentmart.llm.covering import MAX_BUCKET_SIZE, find_spanning_edges
from rentmart.llm.documents import document_key, get_unused_column_name, text_or_empty
from rentmart.operators.components import connected_components
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_HASH_BATCH_SIZE = np.iinfo(np.uint16).max


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id``, ``key`` and ``is_first``.

    Every pair of fingerprints within Hamming distance ``max_distance`` is guaranteed to be
    connected. ``component_id`` is the smallest id in the connected component, and ``is_first``
    flags the document with that id. Fingerprints are deduplicated first, so exact duplicates add
    no clustering cost.

    Every input row is returned, including duplicates. A null id is chosen only if its component
    has no non-null id. Texts are not truncated, other columns are ignored, and empty input returns
    an empty DataFrame.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_simhash(text, shingle_size) for text in iter_utf8(texts)),
            pa.int64(),
        )

    fingerprint_col = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")(
        text_or_empty()
    )
    hashed_df = docs.select(
        document_key().alias("key"), fingerprint_col.alias("fingerprint")
    )
    hashed_df = materialize(hashed_df, "fingerprints")
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_df = hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "label")
    components_df = materialize(
        components_df.join(distinct_df, "fingerprint"), "components"
    )
    canonical_df = components_df.groupBy("label").agg(
        F.min("first").alias("group_first")
    )
    linked_df = lookup_join(
        components_df.drop("first"), canonical_df, "label", spread_by="fingerprint"
    )
    groups_df = distinct_df.join(linked_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(group_first, first).key AS first"
    )
    return lookup_join(hashed_df, groups_df, "fingerprint", spread_by="key").selectExpr(
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id from each group of near duplicates, unchanged.

    If several rows share both that id and its text, an arbitrary one is kept.
    """
    key_col = get_unused_column_name(docs, "key")
    row_num_col = get_unused_column_name(docs, "copy")
    groups_df = group_near_duplicates(docs, shingle_size, max_distance)
    canonical_df = (
        groups_df.filter("is_first").select(F.col("key").alias(key_col)).distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(canonical_df, key_col)
        .drop(key_col, row_num_col)
    )


def compute_simhash(utf8: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = utf8.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
