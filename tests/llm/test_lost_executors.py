"""Tests that results stay correct after task retries or partial loss of shuffle output."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark import TaskContext

from rentmart.llm.chat_format import format_conversations
from rentmart.llm.packing import pack_sequences
from rentmart.llm.simhash import drop_near_duplicates
from rentmart.llm.token_files import read_token_files, write_token_files
from rentmart.llm.tokenization import open_tokenizer
from tests.support.comparison import collect_sorted_rows
from tests.support.sessions import settings
from tests.test_lost_executors import assert_recovers_from_shuffle_loss

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def docs(spark):
    """Return 120 documents, a third of which share the same text."""
    text_expr = "repeat(concat('word', IF(id % 3 = 0, 0, id), ' '), 9) AS text"
    return spark.range(120, numPartitions=3).selectExpr("id AS doc_id", text_expr)


def test_offsets_are_unchanged_after_task_retries(spark, docs, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    tokenizer = open_tokenizer("word_bpe_49k.json")

    def compute_outputs(df, output_dir: str) -> tuple[pa.Table, list]:
        write_token_files(df, output_dir, tokenizer, 2)
        packed = pack_sequences(df, tokenizer, 2, 64).toArrow().sort_by("sequence_id")
        return packed, collect_sorted_rows(read_token_files(spark, output_dir))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
        assert compute_outputs(flaky_docs, f"{tmp_path}/retried") == compute_outputs(
            docs, f"{tmp_path}/plain"
        )


def test_drop_near_duplicates_recovers_from_shuffle_loss(docs):
    assert_recovers_from_shuffle_loss(drop_near_duplicates(docs))


def test_format_conversations_recovers_from_shuffle_loss(docs):
    turns = docs.selectExpr(
        "least(doc_id DIV 2, 40) AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    assert_recovers_from_shuffle_loss(format_conversations(turns, turns_per_part=8))
