"""Detect receipts that are anomalous for their tenancy, clerk or invoice.

Each feature assigns a receipt to a bucket, such as the magnitude of its amount, and counts how
often that bucket occurs within a context, such as the tenancy. The feature's score (``surprise``)
is the log2 ratio of the most common bucket's frequency to that of the receipt's bucket. Counts are
leave-one-out and smoothed towards the global distribution, which dominates in sparse contexts.
The anomaly score is the sum over all features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.finance.books import get_billed_invoices
from rentmart.functions.text import folded
from rentmart.models.records import ModelArtifacts
from rentmart.operators.joins import lookup_join
from rentmart.operators.ordered import running_count, with_running_aggregates
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import ExtractStore, StoreOrPath, open_store

# Weight of the global prior, as a pseudo-count of receipts added to each context.
PRIOR_RECEIPTS = 10

# Keep bucket cardinality bounded: bin amounts by powers of three and payment modes by a short hash.
_AMOUNT_BUCKET_SQL = "sign(amount) * floor(log(3, 1 + abs(amount)))"
_BILLED_RATIO_BUCKET_SQL = (
    "CASE WHEN amount < 0 THEN -1 WHEN amount > billed AND billed > 0"
)
_BILLED_RATIO_BUCKET_SQL += " THEN ceil(log2(amount / billed)) ELSE 0 END"

# Maps each feature name to its (context, bucket) SQL expressions.
FEATURES = {
    "amount_for_tenancy": ("tenancy_id", _AMOUNT_BUCKET_SQL),
    "amount_for_clerk": ("clerk", _AMOUNT_BUCKET_SQL),
    "amount_for_invoice": ("0", _BILLED_RATIO_BUCKET_SQL),
    "mode_for_tenancy": ("tenancy_id", "pmod(xxhash64(mode), 1024)"),
    "hour_for_clerk": ("clerk", "hour(transaction_date) DIV 4"),
    "invoice_of_other_tenancy": ("0", "(invoiced_tenancy_id != tenancy_id) IS TRUE"),
}
_FREQUENCY_KEY = ["trait", "context", "band"]
_INVALID_BUCKET = -999


def receipt_anomaly_scores(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Return each live receipt with its score, rank (most anomalous first) and main reason."""
    receipts_df = materialize(_enrich_receipts(open_store(spark, store)), "receipts")
    stack_args = ", ".join(
        f"{index}, xxhash64({context}), coalesce(CAST({bucket} AS int), {_INVALID_BUCKET})"
        for index, (context, bucket) in enumerate(FEATURES.values())
    )
    features_df = receipts_df.selectExpr(
        "receipt_id", f"stack({len(FEATURES)}, {stack_args}) AS (trait, context, band)"
    )
    artifacts = ModelArtifacts(spark, warehouse, "receipt_anomalies")
    frequencies_df = artifacts.keep_parameters(_compute_bucket_frequencies(features_df))

    top_feature = F.max_by("trait", F.col("surprise") - F.col("trait") * 1e-9)
    scores_df = (
        lookup_join(
            features_df,
            frequencies_df.filter("surprise > 0"),
            _FREQUENCY_KEY,
            spread_by="receipt_id",
            how="inner",
        )
        .groupBy("receipt_id")
        .agg(
            F.sum("surprise").alias("score"),
            F.lit(list(FEATURES))[top_feature].alias("main_reason"),
        )
    )
    scored_df = receipts_df.join(scores_df, "receipt_id", "left").selectExpr(
        "receipt_id",
        "tenancy_id",
        "clerk",
        "amount",
        "CAST(coalesce(score, 0) AS double) AS score",
        "main_reason",
        "-coalesce(score, 0) AS descending",
    )
    ranked_df = with_running_aggregates(
        scored_df, [], ["descending", "receipt_id"], anomaly_rank=running_count()
    )
    return artifacts.keep_results(ranked_df.drop("descending"))


def _enrich_receipts(store: ExtractStore) -> DataFrame:
    invoices_df = get_billed_invoices(store).selectExpr(
        "invoice_id", "tenancy_id AS invoiced_tenancy_id", "billed"
    )
    receipts_df = store.live("receipts").select(
        F.col("id").alias("receipt_id"),
        "invoice_id",
        "tenancy_id",
        "transaction_date",
        F.col("receipt_amount").alias("amount"),
        folded("captured_by").alias("clerk"),
        folded("payment_mode").alias("mode"),
    )
    extract_df = store.typed_newest("receipts")
    return lookup_join(
        receipts_df,
        invoices_df,
        "invoice_id",
        spread_by="receipt_id",
        keys_like=extract_df,
    )


def _compute_bucket_frequencies(features_df: DataFrame) -> DataFrame:
    """Compute the count and ``surprise`` score of each observed bucket in each context."""
    counts_df = features_df.groupBy(*_FREQUENCY_KEY).count()
    # One row per feature and bucket (a few thousand at most), so it is safe to broadcast.
    prior_df = counts_df.groupBy("trait", "band").agg(F.sum("count").alias("count"))
    prior_df = prior_df.select(
        "trait",
        "band",
        (F.col("count") / F.sum("count").over(Window.partitionBy("trait"))).alias(
            "share"
        ),
    )
    smoothed_count = F.col("count") - 1 + PRIOR_RECEIPTS * F.col("share")
    max_count = F.max(smoothed_count).over(Window.partitionBy("trait", "context"))
    score = F.log2(max_count / smoothed_count).cast("decimal(8,4)").alias("surprise")
    return counts_df.join(F.broadcast(prior_df), ["trait", "band"]).select(
        *_FREQUENCY_KEY, "count", score
    )
