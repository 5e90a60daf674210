"""Match tenancies by shared identifiers or by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.identifiers import email_key, phone_key
from rentmart.functions.text import folded, folded_code
from rentmart.operators.components import group_by_shared_keys
from rentmart.operators.joins import lookup_join, many_to_many_join
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.operators.spelling import find_fuzzy_matches
from rentmart.runtime.scratch import materialize
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store


def tenant_identity_clusters(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Cluster tenancies into persons by shared ID numbers, phone numbers and email addresses."""
    tenants_df = open_store(spark, store).typed_newest("tenants")
    normalized_df = tenants_df.select(
        "id",
        folded_code("identification_number").alias("identity"),
        phone_key("phone_number").alias("phone"),
        email_key("email_address").alias("email"),
    )
    normalized_df = materialize(
        deduplicate_by_key(normalized_df, ["id"]), "identifiers"
    )
    identifiers_df = normalized_df.unpivot("id", None, "kind", "value").filter(
        "value IS NOT NULL"
    )
    return (
        normalized_df.select("id")
        .join(group_by_shared_keys(identifiers_df, ["kind", "value"]), "id", "left")
        .selectExpr(
            "id AS tenant_id",
            "coalesce(group_id, id) AS person_id",
            "coalesce(group_size, 1) AS tenancy_count",
        )
    )


def similar_tenant_names(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Return every pair of tenancies whose full names are within an edit distance of two.

    Fuzzy matching runs on distinct names. Ids are joined back only at the end, where the join
    produces the output pairs.
    """
    tenants_df = _get_full_names(open_store(spark, store))
    name_counts_df = tenants_df.groupBy("text").count()
    exact_matches_df = name_counts_df.filter("count > 1").selectExpr(
        "text AS text_a", "text AS text_b", "0"
    )
    name_pairs_df = materialize(
        find_fuzzy_matches(name_counts_df).union(exact_matches_df), "spellings"
    )

    tenant_matches_df = lookup_join(
        tenants_df.toDF("a", "text_a"),
        name_pairs_df,
        "text_a",
        spread_by="a",
        how="inner",
    )
    return (
        many_to_many_join(
            tenant_matches_df, tenants_df.toDF("b", "text_b"), "text_b", spread_by="a"
        )
        .filter("distance > 0 OR a < b")
        .selectExpr(
            "least(a, b) AS tenant_id_a", "greatest(a, b) AS tenant_id_b", "distance"
        )
    )


def name_spelling_suggestions(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Suggest the most frequent spelling within an edit distance of two for each full name.

    A suggestion must be more frequent than the name itself. Ties are broken by edit distance, then
    alphabetically. There is at most one row per distinct name, so skew (such as a placeholder name
    on a third of all tenancies) adds no cost.
    """
    name_counts_df = _get_full_names(open_store(spark, store)).groupBy("text").count()
    fuzzy_matches_df = materialize(
        find_fuzzy_matches(name_counts_df), "spellings"
    ).selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (name, suggestion)", "distance"
    )
    candidates_df = lookup_join(
        fuzzy_matches_df,
        name_counts_df.toDF("suggestion", "suggestion_count"),
        "suggestion",
        spread_by="name",
    )
    best_candidate = F.expr(
        "min(struct(-suggestion_count, distance, suggestion, suggestion_count)) AS best"
    )
    return (
        candidates_df.groupBy("name")
        .agg(best_candidate)
        .join(name_counts_df.toDF("name", "name_count"), "name")
        .select(
            "name",
            "name_count",
            "best.suggestion",
            "best.suggestion_count",
            "best.distance",
        )
        .filter("suggestion_count > name_count")
    )


def _get_full_names(store: ExtractStore) -> DataFrame:
    """Return ``id`` and the normalized full name (``text``) for tenancies with both name parts."""
    full_name = F.concat(folded("first_name"), F.lit(" "), folded("other_name"))
    tenants_df = store.typed_newest("tenants").select("id", full_name.alias("text"))
    return materialize(tenants_df.distinct().filter("text IS NOT NULL"), "names")
