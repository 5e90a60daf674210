"""Connected components of rows linked directly or transitively by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize


def group_by_shared_keys(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``id``, ``group_id`` and ``group_size`` for every id that shares a key with another.

    ``memberships`` has one row per ``id`` and key. ``group_id`` is the group's minimum id. Ids that
    share a key are linked to their minimum rather than pairwise, so even a hot key produces only
    one edge per row.
    """
    shared_keys = (
        memberships.groupBy(*keys)
        .agg(F.min("id").alias("a"), F.max("id").alias("last"))
        .filter("a < last")
        .drop("last")
    )
    edges = lookup_join(memberships, shared_keys, keys, spread_by="id", how="inner")
    labels = materialize(
        connected_components(edges.selectExpr("a", "id AS b")), "components"
    )
    groups = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, "label", spread_by="id", how="inner").drop(
        "label"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``id`` in the undirected graph of edges ``a``-``b``.

    Each iteration contracts every node into the minimum-rank node among itself and its neighbours,
    then drops self-loops. Ranks are hashes that change with each iteration, which shrinks any graph
    by a constant fraction on average: a path of n edges takes about log n iterations. Every
    iteration is materialized, so losing an executor recomputes at most part of one iteration.
    """
    label_stack = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        labels = materialize(
            _select_min_rank_neighbours(edges, len(label_stack)), "labels"
        )
        label_stack.append(labels)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                labels.toDF(endpoint, "label"),
                endpoint,
                spread_by=["a", "b"],
                how="inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = materialize(_normalize_edges(edges), "edges")

    if not label_stack:
        return edges.toDF("id", "label")
    # Resolve in reverse to join the small later mappings first and the large initial one only once.
    final_labels = label_stack.pop()
    while label_stack:
        joined_df = lookup_join(
            label_stack.pop(),
            final_labels.toDF("label", "final"),
            "label",
            spread_by="id",
        )
        final_labels = joined_df.selectExpr("id", "coalesce(final, label) AS label")
        final_labels = (
            materialize(final_labels, "labels") if label_stack else final_labels
        )
    return final_labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_min_rank_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    # The first iteration ranks by id, which collapses any star centred on its minimum id at once.
    rank = F.xxhash64(F.lit(iteration), "near") if iteration else F.col("near")
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, near)")
        .groupBy("id")
        .agg(F.min_by("near", rank).alias("label"))
    )
