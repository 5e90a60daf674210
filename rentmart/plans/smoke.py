"""Smoke test that runs a simple distributed map to verify that the cluster can execute tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.sources.store import StoreOrPath, open_store


def squares(df: DataFrame) -> DataFrame:
    """Return each ``id`` with its square, which is exact for any 64-bit integer."""
    decimal_id = F.col("id").cast("decimal(19,0)")
    return df.select(
        "id", (decimal_id * decimal_id).cast("decimal(38,0)").alias("squared")
    )


def first_five_squares(spark: SparkSession) -> list[int]:
    """Square 1 to 5 on the executors. Needs no input data, so it can run before any other job."""
    return [int(row.squared) for row in squares(spark.range(1, 6)).collect()]


def smoke_map_square(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Square the id of every stored receipt row, which also verifies that the store is readable."""
    return squares(open_store(spark, store).raw("receipts"))
