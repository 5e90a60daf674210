"""Row-level reconciliation of the published star schema against the extracts.

Control totals can match even when rows differ, and they do not identify the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.identifiers import hash_row
from rentmart.operators.frames import union_by_name
from rentmart.plans.star import SNAPSHOT_TARGETS, build_targets
from rentmart.sinks.releases import PublishedTables
from rentmart.sources.store import StoreOrPath, open_store

_FINDING_SQL = """CASE
    WHEN stored = 0 THEN 'missing'
    WHEN expected = 0 THEN 'extra'
    WHEN stored > 1 THEN 'repeated'
    WHEN is_altered THEN 'altered'
END"""


def find_star_discrepancies(
    spark: SparkSession, store: StoreOrPath, root: str
) -> DataFrame:
    """Return ids whose published rows differ from the latest extracts, each with its ``finding``.

    Rows are reduced to SHA-256 digests, so all ten tables are compared in one compact shuffle.
    """
    store, published = open_store(spark, store), PublishedTables(spark, root)
    digest_dfs = (
        df.select(
            F.lit(name).alias("table_name"),
            "id",
            F.lit(is_stored).alias("is_stored"),
            hash_row(expected_df.columns).alias("digest"),
        )
        for name, expected_df in build_targets(SNAPSHOT_TARGETS, store.current).items()
        for is_stored, df in ((False, expected_df), (True, published.read(name)))
    )
    return (
        union_by_name(digest_dfs)
        .groupBy("table_name", "id")
        .agg(
            F.expr("count_if(is_stored) AS stored"),
            F.expr("count_if(NOT is_stored) AS expected"),
            F.expr("min(digest) != max(digest) AS is_altered"),
        )
        .selectExpr("table_name", "id", f"{_FINDING_SQL} AS finding")
        .filter("finding IS NOT NULL")
    )
