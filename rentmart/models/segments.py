"""Cluster tenancies into four segments by payment behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.finance.books import get_due_invoices
from rentmart.models.records import ModelArtifacts
from rentmart.operators.frames import create_literal_df
from rentmart.runtime.scratch import materialize
from rentmart.sinks.warehouse import WarehouseLocation
from rentmart.sources.store import StoreOrPath, open_store

NUM_SEGMENTS = 4
MIN_INVOICES = 3
# Each feature is the share of a tenancy's due invoices for which the condition holds.
PAYMENT_FEATURES = {
    "late_share": "is_late",
    "unpaid_share": "billed > paid",
    "split_share": "receipt_count >= 2",
}
_SEED = 7


def tenant_payment_segments(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Return each tenancy's payment features and segment, from 0 (most punctual) to 3 (least)."""
    features_df = (
        get_due_invoices(open_store(spark, store))
        .filter("tenancy_id IS NOT NULL")
        .groupBy("tenancy_id")
        .agg(
            F.count("*").alias("invoices"),
            *(
                F.expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in PAYMENT_FEATURES.items()
            ),
        )
        .filter(F.col("invoices") >= MIN_INVOICES)
        .drop("invoices")
    )
    features_df = materialize(features_df, "habits")
    centres = _fit_centroids(features_df)
    artifacts = ModelArtifacts(spark, warehouse, "payment_segments")
    artifacts.keep_parameters(
        create_literal_df(
            spark,
            [(segment, *centre) for segment, centre in enumerate(centres)],
            ", ".join(
                ["segment int", *(f"{name} double" for name in PAYMENT_FEATURES)]
            ),
        )
    )
    distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    nearest_segment = F.array_position(distances, F.array_min(distances)) - 1
    return artifacts.keep_results(
        features_df.withColumn("segment", nearest_segment.cast("int"))
    )


def _fit_centroids(features_df: DataFrame) -> list[list[float]]:
    """Return cluster centres by ascending late share: four, or fewer with fewer distinct points."""
    if features_df.isEmpty():
        return []
    # Ratios over a few dozen invoices often repeat, so fit on distinct points weighted by count.
    points = VectorAssembler(
        inputCols=list(PAYMENT_FEATURES), outputCol="features"
    ).transform(features_df.groupBy(*PAYMENT_FEATURES).count())
    model = KMeans(k=NUM_SEGMENTS, weightCol="count", seed=_SEED, tol=1e-3).fit(points)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        F.pow(F.col(name) - value, 2) for name, value in zip(PAYMENT_FEATURES, centre)
    )
