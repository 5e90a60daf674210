"""Process tenancy document payloads, which the source system exports as lists of byte values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions.payloads import decode_payload, chunk_text
from rentmart.operators.frames import union_by_name
from rentmart.operators.repeats import deduplicate_by_key
from rentmart.runtime.scratch import materialize, scratch_scope
from rentmart.sinks.warehouse import WarehouseLocation, open_warehouse
from rentmart.sources.store import StoreOrPath, open_store

# Even at four bytes per character, a chunk fits in a 65,535-byte text column.
CHUNK_WIDTH = 16_000


def document_decode(
    spark: SparkSession, store: StoreOrPath, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Decode payloads into ``document_contents`` and return the outcome for each document.

    The outcome is ``text`` (valid UTF-8), ``binary``, ``missing`` or ``malformed``. Malformed
    payloads are written unchanged to ``document_quarantine``. Decoding runs before deduplication
    to reduce shuffle size, as the bytes are a quarter of the size of the encoded list.
    """
    warehouse = open_warehouse(spark, warehouse)
    documents_df = (
        open_store(spark, store)
        .typed_newest("tenancy_documents")
        .withColumnRenamed("id", "document_id")
        .withColumn("content", decode_payload("document_data"))
        .withColumn("document_data", F.expr("IF(content IS NULL, document_data, NULL)"))
    )
    is_malformed = F.col("document_data").isNotNull()
    with scratch_scope(spark):
        documents_df = materialize(
            deduplicate_by_key(documents_df, ["document_id"]), "documents"
        )
        warehouse.replace_all(
            {
                "document_contents": documents_df.filter(~is_malformed).drop(
                    "document_data"
                ),
                "document_quarantine": documents_df.filter(is_malformed).drop(
                    "content"
                ),
            }
        )
    decoded_df = (
        warehouse.read("document_contents")
        .withColumn(
            "content_text", F.try_validate_utf8(F.col("content").cast("string"))
        )
        .selectExpr(
            "document_id",
            """CASE
                WHEN content IS NULL THEN 'missing'
                WHEN content_text IS NULL THEN 'binary'
                ELSE 'text'
            END AS outcome""",
            "CAST(length(content) AS bigint) AS byte_count",
            "sha2(content, 256) AS content_sha256",
            "content_text",
        )
    )
    malformed_df = warehouse.read("document_quarantine")
    return union_by_name(
        [decoded_df, malformed_df.selectExpr("document_id", "'malformed' AS outcome")]
    )


def document_duplicates(spark: SparkSession, store: StoreOrPath) -> DataFrame:
    """Find duplicate document contents and the bytes that deduplication would save.

    Each payload is decoded once, map-side. Only its digest and size are shuffled.
    """
    digests_df = (
        open_store(spark, store)
        .typed_newest("tenancy_documents")
        .withColumn("content", decode_payload("document_data"))
        .selectExpr(
            "id",
            "tenant_id",
            "sha2(content, 256) AS content_sha256",
            "CAST(length(content) AS bigint) AS byte_count",
        )
    )
    return (
        deduplicate_by_key(digests_df, ["id"])
        .filter("byte_count > 0")
        .groupBy("content_sha256", "byte_count")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            F.min("id").alias("keep_id"),
        )
        .filter("copies > 1")
        .withColumn("spare_bytes", F.expr("byte_count * (copies - 1)"))
    )


def document_payload_chunks(
    spark: SparkSession,
    store: StoreOrPath,
    warehouse: WarehouseLocation = None,
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Split each payload losslessly into numbered chunks and write them to ``document_chunks``."""
    chunks_df = (
        open_store(spark, store)
        .current("tenancy_documents")
        .select("id", chunk_text("document_data", width).alias("pieces"))
        .withColumn("chunk_count", F.size("pieces"))
        .select(
            "id", "chunk_count", F.posexplode_outer("pieces").alias("place", "chunk")
        )
        .selectExpr(
            "id AS document_id", "place + 1 AS chunk_no", "chunk_count", "chunk"
        )
    )
    return open_warehouse(spark, warehouse).publish("document_chunks", chunks_df)
