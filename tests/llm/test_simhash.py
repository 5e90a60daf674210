"""Tests for SimHash fingerprints and near-duplicate groups, checked against all-pairs search."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from rentmart.llm.covering import build_covering_masks, find_spanning_edges
from rentmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sort_rows, prose
from tests.support.comparison import (
    get_final_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(nodes, radius: int = 3) -> dict[int, frozenset]:
    return reference_components(
        nodes,
        (pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= radius),
    )


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups({fp for _, fp in doc_fingerprints})

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    for fixed_bits in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_bits)
        assert len(masks) == 2 ** (radius + 1) - 1
        free_bits = [1 << b for b in range(64) if not fixed_bits >> b & 1]
        for flipped_bits in map(sum, combinations(free_bits, radius)):
            assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("largest_bucket", [8, 2048])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, as_on_a_cluster, largest_bucket
):
    rng = Random(3)
    fingerprints = {to_signed_int64(prefix << 57) for prefix in range(128)}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << b for b in rng.sample(range(64), rng.choice((1, 3, 3, 4)))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 3, largest_bucket)
    assert reference_components(
        fingerprints, collect_sorted_rows(edges)
    ) == brute_force_groups(fingerprints)
    assert "NestedLoop" not in get_final_plan(edges)


def make_near_duplicates() -> list[tuple]:
    words = prose(5, 900).split()
    return [
        (100 + n, " ".join([*words[: n * 20], "edit", *words[n * 20 + 1 :]]))
        for n in range(40)
    ]


def test_groups_match_brute_force(spark, as_on_a_cluster):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicates(),
        *((n, "The same AGAIN") for n in range(200, 260)),
    ]
    groups = group_near_duplicates(make_documents_df(spark, rows))
    expected = reference_groups(rows)
    assert (
        collect_sorted_rows(groups, "doc_id", "fingerprint", "component_id") == expected
    )
    assert len({fp for _, fp, component_id in expected if component_id == 100}) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*EDGE_CASE_DOCUMENTS[:-1], (20, prose(8, 40).replace(" ", "\n"))]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_deduplication_shuffles_text_only_once(spark, as_on_a_cluster):
    docs = spark.range(50).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 1000) AS text"
    )
    assert 1 < measure_shuffle_bytes(drop_near_duplicates(docs)) / (50 * 32_000) < 1.2
