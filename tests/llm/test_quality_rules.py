"""Tests for the quality rules, checked against reference counts computed in Python."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from rentmart.llm.quality_rules import Rule, filter_by_rules, with_rule_verdicts
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sort_rows, prose
from tests.support.comparison import get_final_plan, collect_sorted_rows

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "b ",
        "B ",
        "#\n",
        "\n",
        " \n",
        "\r\n",
        "😀|\t",
        "c\x0b",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for n in range(100, 400)
    ]
    rows += EDGE_CASE_DOCUMENTS
    result = with_rule_verdicts(make_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", *BASE_COUNTS) == sort_rows(
        [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_only_violating_documents(spark):
    words = [f"word{n}" for n in range(48)] + ["the", "of"]
    phrase = "one two three four five"
    cases = {
        prose(1, 200): [],
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["too_short"],
        " ".join([phrase, *words[10:], phrase]): [],
        " ".join([phrase, *words[11:], phrase]): ["repeated_phrases"],
        " ".join(word * 3 for word in words[:20]): ["word_length"],
        " ".join(f"{word}$$$" for word in words[:20]): ["symbols"],
        " ".join(f"word{n}" for n in range(50)): ["stop_words"],
        "\n".join([" ".join(words), *["Home"] * 4]): ["repeated_lines"],
        "\n".join(f"- {word} {word}s" for word in words[:9]): ["bullet_lines"],
        "\n".join(f"{word} and... " for word in words[:9]): ["ellipsis_lines"],
    }
    verdicts = with_rule_verdicts(make_documents_df(spark, list(enumerate(cases))))
    assert collect_sorted_rows(verdicts, "doc_id", "broken_rules", "kept") == [
        (n, violations, not violations) for n, violations in enumerate(cases.values())
    ]


def test_filtering_preserves_input_columns_and_values(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS[:-1]).withColumnRenamed(
        "words", "kept"
    )
    filtered = filter_by_rules(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "kept") == [
        (n, "own") for n in (None, 6, 8, 8, 9, 9)
    ]
    assert with_rule_verdicts(docs).filter("counts != 'own'").isEmpty()
    assert filter_by_rules(docs, rules=[]).count() == docs.count()
    assert with_rule_verdicts(make_documents_df(spark, [])).isEmpty()


def test_rule_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels", least=1)


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for result in (with_rule_verdicts(docs), filter_by_rules(docs)):
        plan = get_final_plan(result)
        assert not re.search("Exchange|Python|Arrow|Generate", plan)
        assert plan.count("array_remove(") == 1
