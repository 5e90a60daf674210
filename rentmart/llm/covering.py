"""Connect 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing.

For radius r, each bit position is assigned a non-zero vector of r + 1 bits. Each non-zero vector v
defines a hash table whose mask selects the positions whose vector has an odd dot product with v.
For any r vectors, some v has an even dot product with all of them, so two fingerprints that differ
in at most r positions collide under at least one mask (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016).

Buckets too large for one task are split recursively, using only the bits in which their members
can still differ. Each level roughly halves those bits and introduces no false negatives.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.llm.batches import Batches, map_batches, sizes_to_offsets
from rentmart.operators.frames import union_by_name
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize

MAX_BUCKET_SIZE = 2048

_BUCKET_KEY = ["mask", "masked"]


def build_covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks that extend ``parent_mask``.

    For any ``radius`` bits outside ``parent_mask``, at least one mask excludes them all.
    """
    # Put unit vectors first so every mask gains a bit while more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        1 << position for position in range(64) if not parent_mask >> position & 1
    ]
    masks = (
        sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    )
    return [parent_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``radius``. Each bucket emits
    fewer edges than it has members, and at most ``max_bucket_size`` members are collected for it.
    """
    if not 0 <= radius < max_bucket_size.bit_length():
        raise ValueError(
            "the radius must be from 0 to the binary logarithm of the largest bucket"
        )

    def find_edges(batches: Batches) -> Batches:
        return (_find_bucket_edges(batch["members"], radius) for batch in batches)

    bucket_dfs = []
    members_df, parent_masks = fingerprints_df.withColumn(
        "agreed", F.lit(0).cast("long")
    ), [0]
    while parent_masks:
        # The mask count depends only on the radius and depth: 15, then 225 at radius 3.
        child_masks = {
            parent: ", ".join(
                f"{child}L" for child in build_covering_masks(radius, parent)
            )
            for parent in parent_masks
        }
        map_entries = ", ".join(
            f"{parent}L, array({children})" for parent, children in child_masks.items()
        )
        hashed_df = members_df.selectExpr(
            "fingerprint", f"explode(map({map_entries})[agreed]) AS mask"
        )
        hashed_df = hashed_df.withColumn("masked", F.expr("fingerprint & mask"))
        bucket_sizes_df = hashed_df.groupBy(*_BUCKET_KEY).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(F.col("count") > max_bucket_size).drop("count"),
            "crowded",
        )
        bucket_dfs.append(
            lookup_join(
                hashed_df,
                oversized_df,
                _BUCKET_KEY,
                spread_by="fingerprint",
                how="left_anti",
            )
            .groupBy(*_BUCKET_KEY)
            .agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
            .select("members")
        )
        parent_masks = [
            row.mask for row in oversized_df.select("mask").distinct().collect()
        ]
        if parent_masks:
            members_df = lookup_join(
                hashed_df,
                oversized_df,
                _BUCKET_KEY,
                spread_by="fingerprint",
                how="left_semi",
            )
            members_df = members_df.selectExpr(
                "mask AS agreed", "fingerprint"
            ).distinct()
            members_df = materialize(members_df, "crowded-members")
    return map_batches(union_by_name(bucket_dfs), find_edges, "a long, b long")


def _find_bucket_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link each member to its union-find root."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_end[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (``a``, ``b``) pair in place, pointing all members at the smallest."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
