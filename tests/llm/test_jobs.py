"""End-to-end tests of each job on the full sample corpus, checked against Python references."""

from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from rentmart.llm import jobs
from rentmart.llm.__main__ import main
from rentmart.llm.tokenization import open_tokenizer
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_quality_rules import BASE_COUNTS, reference_base_counts
from tests.llm.test_simhash import reference_groups
from tests.support.comparison import get_final_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def table(sample_store):
    return lambda name, *columns: collect_sorted_rows(
        pq.read_table(f"{sample_store}/{name}.parquet"), *columns
    )


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def token_ids(docs):
    tokenizer = open_tokenizer(jobs.TRAINING_TOKENIZER)
    return {doc_id: [*tokenizer.library_ids(text), 2] for doc_id, text in docs}


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_only_single_file_corpus_is_repartitioned(spark, sample_store, docs, tmp_path):
    repartitioned = jobs.read_documents(spark, sample_store)
    assert collect_sorted_rows(repartitioned, "doc_id", "text") == docs
    num_partitions = repartitioned.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism

    repartitioned.write.parquet(str(tmp_path / "documents.parquet"))
    assert "Exchange" not in get_final_plan(jobs.read_documents(spark, str(tmp_path)))


def test_quality_scores_are_accurate_on_held_out_documents(
    spark, sample_store, table, docs
):
    scored = collect_sorted_rows(jobs.quality_scores(spark, sample_store))
    assert [row[:2] for row in scored] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id, _ in docs
    ]
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)
    labels = dict(table("labels", "doc_id", "quality"))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.93


def test_contamination(spark, sample_store, table, docs):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_contamination(
            docs, table("benchmark")
        )
    ]
    assert (
        collect_sorted_rows(jobs.benchmark_contamination(spark, sample_store))
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)


def test_main_texts_match_article_elements(spark, sample_store, table):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*?)(</article>|$)", page)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in table("pages")
    ]
    assert collect_sorted_rows(jobs.page_main_texts(spark, sample_store)) == expected


def test_rule_verdicts(spark, sample_store, docs):
    verdicts = jobs.quality_rule_verdicts(spark, sample_store).toArrow()
    counts = [(doc_id, *reference_base_counts(text)) for doc_id, text in docs]
    assert collect_sorted_rows(verdicts, "doc_id", *BASE_COUNTS, "base_failed") == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    ]
    assert set(collect_sorted_rows(verdicts, "base_failed", "kept")) == {
        (0, 0),
        (0, 1),
        (1, 0),
    }


def test_simhash_groups(spark, sample_store, docs):
    expected = [
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in reference_groups(docs)
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, sample_store)) == expected


def test_token_file_contents(spark, sample_store, token_ids):
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(ids))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert (
        collect_sorted_rows(jobs.token_file_contents(spark, sample_store)) == expected
    )


def test_token_counts(spark, sample_store, docs):
    encode = open_tokenizer(jobs.COUNTING_TOKENIZER).library_ids
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in docs]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert (
        collect_sorted_rows(jobs.document_token_counts(spark, sample_store)) == expected
    )


def test_url_verdicts_block_spam_hosts_and_allow_others(spark, large_sample_store):
    host_verdicts = collect_sorted_rows(
        jobs.url_verdicts(spark, large_sample_store).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    for is_spam, min_block_rate, max_block_rate in ((True, 0.8, 1), (False, 0, 0.01)):
        verdicts = [
            v
            for host, v in host_verdicts
            if any(w in host for w in jobs.UNWANTED_WORDS) == is_spam
        ]
        assert (
            min_block_rate <= verdicts.count("block") / len(verdicts) <= max_block_rate
        )


def test_packed_pieces(spark, sample_store, token_ids):
    pieces = collect_sorted_rows(jobs.packed_pieces(spark, sample_store))
    global_offset = 0
    doc_offsets = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *position in sorted(
        pieces, key=lambda p: p[5:]
    ):
        ids = token_ids[doc_id]
        assert (start, doc_tokens, *position) == (
            doc_offsets[doc_id],
            len(ids),
            *divmod(global_offset, 4096),
        )
        assert checksum == crc32(ids[start : start + length])
        assert 0 < length <= 4096 - position[1]
        global_offset, doc_offsets[doc_id] = global_offset + length, start + length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_cli_writes_job_output(spark, sample_store, table, tmp_path):
    main(["formatted_conversations", sample_store, str(tmp_path / "chats")], spark)
    output_rows = collect_sorted_rows(pq.read_table(tmp_path / "chats"), "conv_id")
    assert output_rows == sorted(set(table("conversations", "conv_id")))
