"""Tests for token encoding, counting, storage and packing against reference tokenizers."""

from __future__ import annotations

import json
import os
import struct
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from rentmart.llm import tokenization
from rentmart.llm.packing import explode_document_spans, pack_sequences
from rentmart.llm.token_counts import (
    count_tokens,
    find_single_token_strings,
    with_token_counts,
)
from rentmart.llm.token_files import read_token_files, write_token_files
from rentmart.llm.tokenization import TOKENIZER_DIR_ENV_VAR, open_tokenizer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    prose,
)
from tests.support import sessions
from tests.support.comparison import get_final_plan, collect_sorted_rows

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t\r.,'▁\u00a0\u0301\u3000\x1caZéßİΣ1😀",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return [token for (token,) in struct.iter_unpack("<I", ids)]


@pytest.fixture(scope="module")
def words():
    return open_tokenizer("word_bpe_49k.json")


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def any_tokenizer(request):
    tokenizer = open_tokenizer(request.param)
    return tokenizer, pa.array(find_single_token_strings(tokenizer), pa.large_string())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_library(any_tokenizer, texts):
    tokenizer, single_tokens = any_tokenizer
    expected = [tokenizer.library_ids(text) for text in texts]
    column = pa.array(["before the slice", *texts])[1:]
    ids, offsets = tokenizer.encode(column, EOS_TOKEN_ID)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        [*e, EOS_TOKEN_ID] for e in expected
    ]
    assert count_tokens(column, tokenizer, single_tokens).tolist() == list(
        map(len, expected)
    )


def test_full_word_cache_does_not_affect_encoding(words, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 0)
    text = prose(77, 300)
    assert words.encode(pa.array([text]), EOS_TOKEN_ID)[0].tolist() == [
        *words.library_ids(text),
        EOS_TOKEN_ID,
    ]


def test_rejects_tokenizer_with_cross_word_normalizer(tmp_path):
    model = json.loads(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json").read_text()
    )
    model["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(model))
    with pytest.raises(ValueError, match="more than one word"):
        open_tokenizer("stripping.json", str(tmp_path))


def test_single_token_words_skip_bpe_merge(any_tokenizer, monkeypatch):
    tokenizer, single_tokens = any_tokenizer
    merged, merge = [], tokenizer.merge
    monkeypatch.setattr(
        tokenizer, "merge", lambda batch: merged.extend(batch) or merge(batch)
    )
    count_tokens(
        pa.array(["the house of kalomine and the kalomine"]), tokenizer, single_tokens
    )
    assert merged == [" kalomine"]


def test_single_token_strings_exclude_vocab_entries_that_do_not_round_trip():
    single_tokens = set(
        find_single_token_strings(open_tokenizer("piece_bpe_32k.model"))
    )
    assert " the" in single_tokens
    assert not single_tokens & {"<s>", "<0x0A>"}


def test_token_counts_for_edge_case_documents(spark):
    tokenizer = open_tokenizer("piece_bpe_32k.model")
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumnRenamed(
        "words", "n_tokens"
    )
    counts_df = with_token_counts(docs_df, tokenizer)
    assert set(counts_df.columns) == {*docs_df.columns, "n_bytes"}
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        [
            (n, len((t or "").encode()), len(tokenizer.library_ids(t or "")))
            for n, t in EDGE_CASE_DOCUMENTS
        ]
    )
    assert with_token_counts(make_documents_df(spark, []), tokenizer).isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_token_files_round_trip_in_doc_id_order(spark, words, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), words, EOS_TOKEN_ID, shards=4
    )
    encoded = [
        (n, [*words.library_ids(text or ""), EOS_TOKEN_ID])
        for n, text in sort_rows(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    stored_df = read_token_files(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids") == [
        (start, n, len(ids), ids) for start, (n, ids) in zip(offsets, encoded)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, rows), str(tmp_path), words, EOS_TOKEN_ID
        )


def test_orc_stripes_are_read_in_parallel_and_pruned_by_metadata(
    spark, words, tmp_path
):
    docs_df = spark.range(0, 24_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(
        docs_df, str(tmp_path), words, EOS_TOKEN_ID, shards=1, stripe_bytes=64 * 1024
    )
    (shard,) = tmp_path.glob("shards/*.orc")
    assert orc.ORCFile(shard).nstripes > 2
    assert orc.ORCFile(shard).file_version == "0.12"

    def get_scanned_row_count(doc_id: int) -> int:
        filtered_df = read_token_files(spark, str(tmp_path)).filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.enabled": "false",
    }
    with sessions.settings(spark, small_splits_conf):
        partition_ids_df = read_token_files(spark, str(tmp_path)).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 2
        assert 0 < get_scanned_row_count(12_000) <= 1000
        # This odd ID is absent but within the min/max range, so only the Bloom filter can prune it.
        assert get_scanned_row_count(12_001) == 0


@pytest.mark.parametrize(("length", "block_bytes"), [(7, 1), (100, 300), (4096, 2**21)])
def test_every_token_is_packed_exactly_once(spark, words, length, block_bytes):
    rows = [*EDGE_CASE_DOCUMENTS[:-1], (99, prose(12, 6_000))]
    sequences_df = pack_sequences(
        make_documents_df(spark, rows),
        words,
        EOS_TOKEN_ID,
        length,
        block_bytes=block_bytes,
    )
    packed = sorted(
        sequences_df.toArrow().to_pylist(), key=lambda row: row["sequence_id"]
    )
    assert [row["sequence_id"] for row in packed] == list(range(len(packed)))
    assert {
        (len(unpack_token_ids(row["ids"])), row["n_tokens"]) for row in packed[:-1]
    } == {(length, length)}

    rebuilt = []
    for row in packed:
        offset = 0
        for span in row["boundaries"]:
            if span["start"] == 0:
                rebuilt.append((span["doc_id"], span["doc_tokens"], []))
            assert (span["offset"], span["start"]) == (offset, len(rebuilt[-1][2]))
            offset += span["length"]
            rebuilt[-1][2].extend(unpack_token_ids(row["ids"])[span["offset"] : offset])
        assert offset == row["n_tokens"]
    encoded = [(n, [*words.library_ids(text or ""), EOS_TOKEN_ID]) for n, text in rows]
    assert sort_rows(rebuilt) == sort_rows([(n, len(ids), ids) for n, ids in encoded])


@pytest.mark.parametrize(("tokens", "last_size"), [(16 + 3, 16), (16 + 4, 4), (32, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, words, tokens, last_size
):
    docs_df = make_documents_df(spark, [(n, "") for n in range(tokens)])
    _, last_ids = collect_sorted_rows(
        pack_sequences(docs_df, words, EOS_TOKEN_ID, 16, pad_id=9), "sequence_id", "ids"
    )[-1]
    assert (
        unpack_token_ids(last_ids)
        == ([EOS_TOKEN_ID] * (tokens - 16) + [9] * 16)[:last_size]
    )


def test_document_spans_include_token_ids(spark, words):
    rows = [(n, prose(n, 30)) for n in range(5)]
    spans_df = explode_document_spans(
        pack_sequences(make_documents_df(spark, rows), words, EOS_TOKEN_ID, 32)
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_rows(spans_df, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += unpack_token_ids(ids)
    assert ids_by_doc == {
        n: [*words.library_ids(text), EOS_TOKEN_ID] for n, text in rows
    }
    assert not set(spans_df.columns) & set(CONFLICTING_COLUMNS) - {"ids"}


def test_packing_uses_single_hash_shuffle(spark, words):
    assert pack_sequences(make_documents_df(spark, []), words, EOS_TOKEN_ID).isEmpty()
    plan = get_final_plan(
        pack_sequences(
            make_documents_df(spark, [(1, prose(1, 99))]), words, EOS_TOKEN_ID, 8
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
