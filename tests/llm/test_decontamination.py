"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from rentmart.llm.decontamination import (
    _SPLIT_BYTES,
    BROADCAST_THRESHOLD_BYTES,
    NGRAM_SIZE,
    _find_candidates,
    _build_benchmark_ngrams,
    drop_contaminated,
    find_overlaps,
    remove_spans,
    with_contamination,
)
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sort_rows, prose
from tests.support.comparison import get_final_plan, collect_sorted_rows


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                0 < 20 * len(hit_positions) >= len(words),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 4_000], ids=["one scan", "shares"]
)
def test_overlaps_match_brute_force_search(spark, as_on_a_cluster, broadcast_bytes):
    rng = Random(2)

    def make_random_text(length: int) -> str:
        return "".join(
            rng.choice("aAbÉé7") + rng.choice(" _-,\n") for _ in range(length)
        )

    items = [
        (n, make_random_text(length))
        for n, length in enumerate((3, 5, 12, 13, 14, 30), 8)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (None, prose(11, 25)),
        (4, prose(8, 40)),
        items[0],
    ]
    rows = [
        (
            n,
            make_random_text(9)
            + rng.choice(items[:6])[1][n % 3 * 2 :]
            + make_random_text(n),
        )
        for n in range(10, 90)
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs = make_documents_df(spark, rows)
    overlaps = find_overlaps(
        docs, make_benchmark_df(spark, items), broadcast_bytes=broadcast_bytes
    )
    result = with_contamination(docs, overlaps)
    added_columns = ("n_words", "n_hit", "item_ids", "contaminated")
    assert result.columns == [*docs.columns, *added_columns]
    assert collect_sorted_rows(
        result, "doc_id", *added_columns
    ) == reference_contamination(rows, items)


def test_single_word_item_does_not_add_candidates_for_other_items(spark):
    ngrams = _build_benchmark_ngrams(
        make_benchmark_df(spark, [(1, "the rest of this item"), (2, "leak")]),
        NGRAM_SIZE,
    )
    docs = make_documents_df(spark, [(1, "the end " * 500 + "the rest of this leak")])
    assert set(
        collect_sorted_rows(_find_candidates(docs, ngrams, 1), "first", "length")
    ) == {(1001, 5), (1005, 1)}


def test_tokenization_uses_split_for_short_texts_and_regex_for_long_texts(spark):
    ngrams = _build_benchmark_ngrams(
        make_benchmark_df(spark, [(1, prose(1, 20))]), NGRAM_SIZE
    )
    plan = get_final_plan(
        _find_candidates(make_documents_df(spark, [(1, prose(1, 20))]), ngrams, 4)
    )
    assert (
        plan.count("split(translate")
        == plan.count("THEN array_remove(split(translate")
        > 0
    )
    assert plan.count("regexp") == plan.count("ELSE regexp_extract_all(translate") > 0


def test_only_non_alphanumeric_ascii_delimits_words(spark):
    characters = [*map(chr, range(0x180)), *"\u2003\u2028\u212a\ufffd日😀"]
    rows = [(n, f"{c}Red{c}{c}green{c}") for n, c in enumerate(characters)]
    rows += [(n, c) for n, c in enumerate(characters)]
    items = [(1, "red green"), (2, "k"), (3, "i"), (4, "é")]
    docs = make_documents_df(spark, rows)
    result = with_contamination(
        docs, find_overlaps(docs, make_benchmark_df(spark, items))
    )
    added_columns = ("n_words", "n_hit", "item_ids", "contaminated")
    assert collect_sorted_rows(
        result, "doc_id", *added_columns
    ) == reference_contamination(rows, items)


def test_delimiter_length_does_not_affect_tokenization(spark):
    sizes = (1, _SPLIT_BYTES - 9, _SPLIT_BYTES - 8, 2_000_000)
    docs = make_documents_df(
        spark, [(size, "Red" + "-" * size + "green!") for size in sizes]
    )
    result = with_contamination(
        docs, find_overlaps(docs, make_benchmark_df(spark, [(1, "red green")]))
    )
    assert collect_sorted_rows(result, "n_words", "n_hit") == [(2, 2)] * len(sizes)


def test_word_counts_match_reference_across_text_lengths(spark):
    paddings = ("", " ", "?! ")
    rows = [
        (n, padding + ", ".join(["wörd"] * n) + padding)
        for n in range(200)
        for padding in paddings
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs = make_documents_df(spark, rows)
    result = with_contamination(docs, find_overlaps(docs, make_benchmark_df(spark, [])))
    expected = [(doc_id, len(tokenize_words(text))) for doc_id, text in rows]
    assert collect_sorted_rows(result, "doc_id", "n_words") == sort_rows(expected)


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # Synthetic text containing invalid UTF-8 bytes.
    text = F.lit(b"Red\xff green \xc3 end").cast("string")
    docs = make_documents_df(spark, [(1, None)]).withColumn("text", text)
    overlaps = find_overlaps(docs, make_benchmark_df(spark, [(1, "red\ufffd green")]))
    assert collect_sorted_rows(
        with_contamination(docs, overlaps), "n_words", "n_hit"
    ) == [(4, 2)]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "Leak " + "x " * 19),
        (2, "Leak " + "x " * 20),
        (None, "LEAK!"),
        (3, None),
    ]
    docs = make_documents_df(spark, rows)
    clean_docs = drop_contaminated(
        docs, find_overlaps(docs, make_benchmark_df(spark, [(1, "leak")]))
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [rows[1], rows[3]]


def test_remove_spans_preserves_surrounding_text(spark):
    cases = {
        "¿Qué? Red, GREEN!\nStay; red green": "¿Qué? Stay; ",
        "  red green blue red green. End.": "  End.",
        "Red green": "",
        "Red or green": "Red or green",
        None: None,
    }
    docs = make_documents_df(spark, list(enumerate(cases)))
    clean_docs = remove_spans(
        docs,
        find_overlaps(docs, make_benchmark_df(spark, [(1, "red green"), (2, "blue")])),
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_fully_contaminated_long_document_yields_single_span(spark):
    docs = make_documents_df(spark, [(1, "echo " * 300_000)])
    overlaps = find_overlaps(docs, make_benchmark_df(spark, [(1, "echo " * 13)]))
    assert collect_sorted_rows(overlaps, "n_hit", "spans") == [
        (300_000, [{"first": 1, "last": 300_000}])
    ]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    docs = make_documents_df(spark, rows)
    result = with_contamination(
        docs, find_overlaps(docs, make_benchmark_df(spark, items))
    )
    assert collect_sorted_rows(result, "n_hit", "contaminated") == [(0, False)] * len(
        rows
    )
