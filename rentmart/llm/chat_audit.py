"""Audit formatted conversations by parsing them to verify their content and loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentmart.llm.batches import Batches, map_batches, slice_batches
from rentmart.llm.chat_format import BRACKET_TEMPLATE, ChatTemplate, parse_turns

_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, fault string"
)
_ROWS_PER_BATCH = 4096


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Compute sizes, SHA-256 digests and the first violation for each formatted conversation.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped segments included in the loss. Hashing is sequential, so
    the parts of a long conversation are streamed in order through one task without accumulating.
    Single-part conversations are hashed with built-in functions and never reach a Python worker.
    """
    turns = parse_turns(F.col("text"), template)
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parts_df = formatted_df.withColumn("turns", turns).select(
        F.col("conv_id").cast("long"),
        "part",
        "n_parts",
        "fault",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("formatted_chars"),
        F.concat_ws("", lines).alias("lines"),
        F.concat_ws(
            "", F.transform(loss_texts, lambda text: template.unescape(text))
        ).alias("learnt"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def digest_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches, "lines")
            for row in batch.to_pylist()
        )
        digests = (
            _digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    multi_part_df = (
        parts_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_df = parts_df.where("n_parts = 1").select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
        "fault",
    )
    return single_part_df.unionByName(
        map_batches(multi_part_df, digest_batches, _SCHEMA)
    )


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "fault": None,
    }
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["learnt"].encode())
        row["n_turns"] += part["n_turns"]
        row["loss_chars"] += len(part["learnt"])
        row["formatted_chars"] += part["formatted_chars"]
        row["fault"] = row["fault"] or part["fault"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
