"""Tests for tenant entity resolution. All names and contact details are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from rentmart.identity.linkage import (
    FIELDS,
    count_pairs_by_pattern,
    encode_shared_values,
    tenant_record_linkage,
)
from rentmart.operators.components import connected_components
from rentmart.operators.frames import create_literal_df
from rentmart.operators.spelling import find_fuzzy_matches
from rentmart.sources.store import ExtractStore
from tests.support.comparison import collect_sorted_rows
from tests.support.stores import write_store


def groups_from_labels(assignments: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for char_a in a:
        row = [prev_row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(200), 200)
    star = [(1_000, leaf) for leaf in range(500, 600)]
    bigint_bounds = (-(2**63), 2**63 - 1)
    edges = [*pairwise(chain), *star, *star, bigint_bounds, (7, 7)]
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    expected = (chain, [1_000, *range(500, 600)], bigint_bounds)
    assert groups_from_labels(collect_sorted_rows(labels_df, "id", "label")) == set(
        map(frozenset, expected)
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(4)
    alphabet = "abé \U0001f3e0"
    texts = set()
    for length in [*range(1, 16)] * 2:
        chars = rng.choices(alphabet, k=length)
        for _ in range(8):
            texts.add("".join(chars))
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
    pairs = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    matches_df = find_fuzzy_matches(
        create_literal_df(spark, [(text,) for text in texts], "text string")
    )
    assert sorted(
        (*sorted(pair), distance) for *pair, distance in collect_sorted_rows(matches_df)
    ) == [pair for pair in pairs if pair[2] <= 2]


def test_agreement_patterns_are_counted_over_all_pairs(spark, awkward_store):
    tenants_df = ExtractStore(spark, awkward_store).current("tenants")
    records = collect_sorted_rows(
        tenants_df.select(
            *(normalise(name).alias(name) for name, normalise in FIELDS.items())
        )
    )
    expected = Counter(
        sum(
            1 << bit for bit, (x, y) in enumerate(zip(a, b)) if x is not None and x == y
        )
        for a, b in combinations(records, 2)
    )
    pair_counts = count_pairs_by_pattern(
        encode_shared_values(tenants_df).withColumn("weight", F.lit(1.0)), len(records)
    )
    assert {
        pattern: count for pattern, count in enumerate(pair_counts) if count
    } == expected


def make_returning_tenants() -> tuple[list[dict], dict[int, int]]:
    """Build tenancy rows and a ground-truth mapping from tenancy ID to person ID.

    Every third person has a second tenancy with one identifying field changed.
    """
    rng = random.Random(9)
    tenancies = []
    ground_truth = {}
    for person_id in range(300):
        details = {
            "firstname": f"First{rng.randrange(25)}",
            "othernames": f"Other{rng.randrange(60)}",
            "identificationnumber": f"ID{person_id}",
            "phonenumber": f"0700000{person_id:03}" if person_id % 7 else "0",
            "emailaddress": f"p{person_id}@example.com" if person_id % 5 else None,
            "nextofkinname": f"Kin{rng.randrange(200)}",
            "nextofkinphone": f"0711000{person_id:03}",
        }
        versions = [{**details, "tenancyfrom": "2020-01-01"}]
        if person_id % 3 == 0:
            changes = {rng.choice(sorted(details)): f"new@0722000{person_id:03}"}
            versions.append({**details, **changes, "tenancyfrom": "2024-01-01"})
        for version in versions:
            ground_truth[len(tenancies)] = person_id
            tenancies.append({"id": len(tenancies), **version})
    ground_truth[-1] = -1
    return [*tenancies, {"id": -1}, *tenancies[:5]], ground_truth


def test_linkage_matches_returning_tenants(spark, tmp_path, warehouse):
    tenancies, ground_truth = make_returning_tenants()
    persons_df = tenant_record_linkage(
        spark, write_store(tmp_path, tenants=tenancies), warehouse
    )

    assert groups_from_labels(
        collect_sorted_rows(warehouse.read("person_tenancies"))
    ) == groups_from_labels(list(ground_truth.items()))
    latest_kin_names = {
        ground_truth[row["id"]]: row.get("nextofkinname") for row in tenancies[:-5]
    }
    merged_rows = collect_sorted_rows(persons_df, "person_id", "next_of_kin_name")
    assert {
        ground_truth[person_id]: name for person_id, name in merged_rows
    } == latest_kin_names
    weights = dict(
        collect_sorted_rows(
            warehouse.read("linkage_weights"), "field", "agreement_bits"
        )
    )
    assert (
        weights["identification_number"]
        > weights["other_name"]
        > weights["first_name"]
        > 0
    )


@pytest.mark.parametrize("number", ["C1", None])
@pytest.mark.parametrize("size", [50, 100, 101, 5_000])
def test_company_with_many_tenancies_does_not_bias_linkage(
    spark, tmp_path, warehouse, size, number
):
    tenancies, ground_truth = make_returning_tenants()
    company = {"firstname": "Bulk", "othernames": "Ltd", "phonenumber": "0733000000"}
    company_rows = [
        {"id": 1_000 + i, "identificationnumber": number, **company}
        for i in range(size)
    ]
    tenant_record_linkage(
        spark, write_store(tmp_path, tenants=tenancies + company_rows), warehouse
    )

    expected = groups_from_labels(
        [*ground_truth.items(), *((row["id"], "company") for row in company_rows)]
    )
    assert (
        groups_from_labels(collect_sorted_rows(warehouse.read("person_tenancies")))
        == expected
    )
