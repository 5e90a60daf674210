"""Jobs that run each operator with its production settings on the tables in a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. Every job reads its input tables in full and returns results for every row.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.llm.additive_model import AdditiveModel
from rentmart.llm.batches import make_arrow_udf, sizes_to_offsets
from rentmart.llm.chat_format import format_conversations
from rentmart.llm.decontamination import find_overlaps, with_contamination
from rentmart.llm.html_extraction import train_block_labeller, with_main_text
from rentmart.llm.packing import explode_document_spans, pack_sequences
from rentmart.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    with_quality_score,
)
from rentmart.llm.quality_rules import BASE_RULES, with_rule_verdicts
from rentmart.llm.simhash import group_near_duplicates
from rentmart.llm.token_counts import with_token_counts
from rentmart.llm.token_files import read_token_files, write_token_files
from rentmart.llm.tokenization import open_tokenizer
from rentmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    learn_templates,
    with_url_verdicts,
)
from rentmart.operators.frames import estimate_size_bytes
from rentmart.runtime.scratch import scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
HOLDOUT_MODULUS = 5
# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# URL keywords that label a page as unwanted.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return repartition_if_small(read_table(spark, corpus, "documents"), "doc_id")


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small single-file input, which would otherwise be processed by one task."""
    if estimate_size_bytes(df) > ROW_GROUP_BYTES or len(df.inputFiles()) > 1:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_key
    )


def train_corpus_quality_model(spark: SparkSession, corpus: str) -> AdditiveModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    labels = read_table(spark, corpus, "labels").filter(~_is_held_out())
    return train_quality_model(read_documents(spark, corpus), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, corpus)
    return with_quality_score(docs, train_corpus_quality_model(spark, corpus)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs = read_documents(spark, corpus)
    overlaps = find_overlaps(docs, read_table(spark, corpus, "benchmark"))
    return with_contamination(docs, overlaps).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, corpus, "pages")
    return with_main_text(
        repartition_if_small(pages, "page_id"), train_block_labeller(pages)
    ).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the rules it violates."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return with_rule_verdicts(read_documents(spark, corpus)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = group_near_duplicates(read_documents(spark, corpus))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, corpus: str) -> DataFrame:
    """Write token files and read back each document's start offset, token count and checksum."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_documents(spark, corpus)
    write_token_files(
        docs, output_dir, open_tokenizer(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32(spark)
    )


def document_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_documents(spark, corpus)
    return with_token_counts(docs, open_tokenizer(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Pages are unlabelled, so the tree is trained on weak labels: a page is unwanted if its URL
    contains one of the ``UNWANTED_WORDS`` or its HTML has more than one symbol run per 200 bytes.
    """
    pages = read_table(spark, corpus, "pages")
    has_unwanted_word = F.col("url").rlike(
        f"(?i)(?<![a-z])({'|'.join(UNWANTED_WORDS)})(?![a-z])"
    )
    is_noisy = (
        F.regexp_count("html", F.lit("[!#$%*]{2,}")) > F.octet_length("html") / 200
    )
    tree = learn_templates(pages, has_unwanted_word | is_noisy)
    return with_url_verdicts(pages, tree, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of ``CONTEXT_TOKENS`` tokens."""
    return pack_sequences(
        docs, open_tokenizer(TRAINING_TOKENIZER), EOS_TOKEN_ID, CONTEXT_TOKENS
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack all documents and return each document span with its position in its sequence."""
    spans = explode_document_spans(
        build_training_sequences(read_documents(spark, corpus))
    )
    crc32 = F.crc32("ids").alias("ids_crc32")
    return spans.select(
        "doc_id", "start", "length", crc32, "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(spark: SparkSession, corpus: str) -> DataFrame:
    """Format each conversation as marked segments with loss flags and its first ordering error."""
    return format_conversations(read_table(spark, corpus, "conversations"))


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_main_texts,
        quality_scores,
        quality_rule_verdicts,
        simhash_groups,
        benchmark_contamination,
        document_token_counts,
        token_file_contents,
        packed_pieces,
        formatted_conversations,
    )
}


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def _ids_crc32(spark: SparkSession) -> Column:
    """Compute the CRC-32 of ``ids`` encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return make_arrow_udf(spark, compute_checksums, "long")("ids").alias("ids_crc32")
