"""Fellegi-Sunter probabilistic record linkage over all pairs, without materializing them.

The *agreement pattern* of two tenancies is the set of fields on which they are equal. The model
treats all pairs as a mixture of matches (same person) and non-matches, and estimates how often
each field agrees in each class. It needs only the pair count per pattern, which is derived from
group sizes: n records that are equal on a set of fields form n(n-1)/2 such pairs.

A company with many tenancies produces more pairs than all individuals combined and would dominate
the estimates for matches. Each record is therefore smoothly down-weighted by the size of the
largest group that shares one of its identifiers. A pair's weight is the product of its two weights.

The minimal sets of fields whose agreement reaches the match threshold become match keys, and
tenancies that share a key resolve to one person. No blocking rule is needed, so no matches are
lost to blocking, and a frequent value costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.identifiers import hash_row, email_key, phone_key
from rentmart.functions.text import folded, folded_code
from rentmart.operators.components import group_by_shared_keys
from rentmart.operators.frames import create_literal_df
from rentmart.operators.joins import lookup_join
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store

# Comparison columns and their normalization functions. Bit i of a pattern is field i.
FIELDS = {
    "first_name": folded,
    "other_name": folded,
    "identification_number": folded_code,
    "phone_number": phone_key,
    "email_address": email_key,
    "next_of_kin_name": folded,
    "next_of_kin_phone": phone_key,
}
MATCH_THRESHOLD = 0.9
# Upper bound on the total weight of records that share an identifier, regardless of group size.
GROUP_WEIGHT = 4

_FIELD_BITS = {name: 1 << index for index, name in enumerate(FIELDS)}
_AGREEMENT_PATTERNS = range(1 << len(FIELDS))
_AGREEMENT_MATRIX = np.array(
    [
        [bool(pattern & bit) for bit in _FIELD_BITS.values()]
        for pattern in _AGREEMENT_PATTERNS
    ]
)
# Siblings share their next of kin, so these fields support a match but are never sufficient alone.
_NEXT_OF_KIN_MASK = _FIELD_BITS["next_of_kin_name"] | _FIELD_BITS["next_of_kin_phone"]
_IDENTIFIERS = (
    "identification_number",
    "phone_number",
    "email_address",
    "whole_record",
)
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    agree_if_same: np.ndarray
    agree_by_chance: np.ndarray

    @classmethod
    def fit(cls, pair_counts: np.ndarray) -> LinkageModel:
        """Fit the model by expectation-maximization from the pair count per agreement pattern."""
        match_probs = (_AGREEMENT_MATRIX.sum(axis=1) >= 3).astype(float)
        for _ in range(_EM_ITERATIONS):
            matches = pair_counts * match_probs
            non_matches = pair_counts * (1 - match_probs)
            u_probs = (non_matches @ _AGREEMENT_MATRIX + 0.5) / (non_matches.sum() + 1)
            m_probs = np.maximum(
                (matches @ _AGREEMENT_MATRIX + 0.5) / (matches.sum() + 1), u_probs
            )
            model = cls(
                (matches.sum() + 0.5) / (pair_counts.sum() + 1), m_probs, u_probs
            )
            match_probs = model.match_probabilities()
        return model

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each field's agreement and disagreement weights as log2 likelihood ratios."""
        m_probs = self.agree_if_same
        u_probs = self.agree_by_chance
        return np.log2(m_probs / u_probs), np.log2((1 - m_probs) / (1 - u_probs))

    def match_probabilities(self) -> np.ndarray:
        """Return the posterior match probability for each agreement pattern."""
        prior_log_odds = np.log2(self.match_share / (1 - self.match_share))
        return 1 / (
            1
            + np.exp2(
                -prior_log_odds
                - np.where(_AGREEMENT_MATRIX, *self.weights()).sum(axis=1)
            )
        )

    def sufficient_patterns(self, probability: float) -> list[int]:
        """Return the minimal patterns whose match probability is at least ``probability``."""
        meets_threshold = self.match_probabilities() >= probability
        candidates = {
            pattern
            for pattern in _AGREEMENT_PATTERNS
            if meets_threshold[pattern] and pattern & ~_NEXT_OF_KIN_MASK
        }
        return sorted(
            pattern
            for pattern in candidates
            if not any(
                pattern & bit and pattern ^ bit in candidates
                for bit in _FIELD_BITS.values()
            )
        )


def encode_shared_values(tenants_df: DataFrame) -> DataFrame:
    """Encode each field as the smallest tenancy id with the same value, or null if it is unique.

    ``weight`` is 1 when at most two records share an identifier or all field values, and decreases
    for larger groups. Tenancies with no shared values are dropped.
    """
    field_values_df = (
        tenants_df.select(
            "id", *(normalize(name).alias(name) for name, normalize in FIELDS.items())
        )
        .withColumn(
            "whole_record",
            F.when(F.coalesce(*FIELDS).isNotNull(), F.hex(hash_row(FIELDS))),
        )
        .unpivot("id", None, "field", "value")
        .filter("value IS NOT NULL")
    )
    codes_df = (
        field_values_df.groupBy("field", "value")
        .agg(F.min("id").alias("code"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    max_group_size = F.max(
        F.when(F.col("field").isin(*_IDENTIFIERS), F.col("holders")).otherwise(2)
    )
    return (
        lookup_join(
            field_values_df, codes_df, ["field", "value"], spread_by="id", how="inner"
        )
        .groupBy("id")
        .agg(
            *(
                F.expr(f"max(IF(field = '{name}', code, NULL)) AS {name}")
                for name in FIELDS
            ),
            (GROUP_WEIGHT / (GROUP_WEIGHT + max_group_size - 2)).alias("weight"),
        )
    )


def count_pairs_by_pattern(encoded_df: DataFrame, record_count: int) -> np.ndarray:
    """Return the weighted pair count per agreement pattern among ``record_count`` records."""
    weight = F.col("weight")
    weight_sums = (F.sum("weight").alias("weight"), F.sum("squares").alias("squares"))
    grouped_df = (
        encoded_df.withColumn("squares", weight * weight)
        .groupBy(*FIELDS)
        .agg(*weight_sums)
    )
    pattern_counts_df = (
        _keys(grouped_df, _AGREEMENT_PATTERNS[1:])
        .groupBy("pattern", *FIELDS)
        .agg(*weight_sums)
        .groupBy("pattern")
        .agg(F.sum(weight * weight - F.col("squares")) / 2)
    )
    weight_reductions = encoded_df.agg(
        F.sum(1 - weight), F.sum(1 - weight * weight)
    ).first()
    total_weight, sum_of_squares = (
        record_count - (reduction or 0) for reduction in weight_reductions
    )
    pair_counts = np.zeros(len(_AGREEMENT_PATTERNS))
    pair_counts[0] = (total_weight * total_weight - sum_of_squares) / 2
    for pattern, pair_count in pattern_counts_df.collect():
        pair_counts[pattern] = pair_count
    # The counts include pairs that also agree on other fields; inclusion-exclusion removes those.
    for bit in _FIELD_BITS.values():
        for pattern in _AGREEMENT_PATTERNS:
            if not pattern & bit:
                pair_counts[pattern] -= pair_counts[pattern | bit]
    return pair_counts.clip(min=0)


def tenant_record_linkage(
    spark: SparkSession,
    store: StoreOrPath,
    warehouse: WarehouseLocation = None,
    probability: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Build one record per person from the latest valid value of each field in their tenancies.

    Writes the records to ``persons``, the tenancy-to-person mapping to ``person_tenancies``, and
    the fitted field weights to ``linkage_weights``.
    """
    warehouse = open_warehouse(spark, warehouse)
    tenants_df = open_store(spark, store).current("tenants")
    tenants_df = materialize(
        tenants_df.select("id", "tenancy_from", *FIELDS), "tenants"
    )
    encoded_df = materialize(encode_shared_values(tenants_df), "shared-values")
    model = LinkageModel.fit(count_pairs_by_pattern(encoded_df, tenants_df.count()))

    match_keys_df = _keys(encoded_df, model.sufficient_patterns(probability))
    members_df = tenants_df.join(
        group_by_shared_keys(match_keys_df, ["pattern", *FIELDS]), "id", "left"
    )
    members_df = materialize(
        members_df.withColumn("person_id", F.coalesce("group_id", "id")), "members"
    )
    warehouse.replace_all(
        {
            "persons": _merge_person_records(members_df),
            "person_tenancies": members_df.selectExpr("id AS tenant_id", "person_id"),
            "linkage_weights": _build_weights_table(spark, model),
        }
    )
    return warehouse.read("persons")


def _merge_person_records(members_df: DataFrame) -> DataFrame:
    def get_latest_valid_value(name: str) -> Column:
        is_valid = FIELDS[name](name).isNotNull()
        return F.max_by(name, F.when(is_valid, F.struct("tenancy_from", "id"))).alias(
            name
        )

    return members_df.groupBy("person_id").agg(
        F.count("*").alias("tenancy_count"),
        F.min("tenancy_from").alias("tenant_since"),
        *map(get_latest_valid_value, FIELDS),
    )


def _build_weights_table(spark: SparkSession, model: LinkageModel) -> DataFrame:
    field_params = np.column_stack(
        [model.agree_if_same, model.agree_by_chance, *model.weights()]
    )
    return create_literal_df(
        spark,
        [(name, *values) for name, values in zip(FIELDS, field_params.tolist())],
        "field string, agree_if_same double, agree_by_chance double,"
        " agreement_bits double, disagreement_bits double",
    )


def _keys(encoded_df: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Emit each row once per pattern whose fields are all non-null, setting other fields to 0."""
    # Small enough to broadcast: there are at most 3^7 (mask, submask) combinations.
    mask_pairs = [
        (mask, submask)
        for mask in _AGREEMENT_PATTERNS
        for submask in patterns
        if mask & submask == submask
    ]
    mask_pairs_df = create_literal_df(
        encoded_df.sparkSession, mask_pairs, "shared int, pattern int"
    )
    shared_mask_sql = " + ".join(
        f"IF({name} IS NULL, 0, {bit})" for name, bit in _FIELD_BITS.items()
    )
    masked_columns = {
        name: F.expr(f"IF(pattern & {bit} = 0, 0, {name})")
        for name, bit in _FIELD_BITS.items()
    }
    with_mask_df = encoded_df.withColumn("shared", F.expr(shared_mask_sql))
    return with_mask_df.join(F.broadcast(mask_pairs_df), "shared").withColumns(
        masked_columns
    )
