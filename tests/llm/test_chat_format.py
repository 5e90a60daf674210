"""Tests for chat formatting and round-trip parsing, using synthetic conversations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from rentmart.llm.chat_audit import compute_conversation_digests
from rentmart.llm.chat_format import (
    BRACKET_TEMPLATE,
    RoleFormat,
    format_conversations,
    parse_turns,
)
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import sort_rows
from tests.support.comparison import get_final_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *BRACKET_TEMPLATE.markers,
    *"\\\\[<>]/ \né😀$",
    "INST]",
    "s>",
    "[\\INST]",
    "<\\\\/s>",
]


def make_turns_df(spark, rows):
    turns = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.selectExpr(
        "*", "'own' AS entry", "'own' AS part", "'own' AS count"
    ).repartition(3)


def reference_digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(digests)


def test_segments_delimit_turns_and_apply_loss_only_to_assistant_text(spark):
    rows = [(1, 1, "assistant", "C:\\ ok</s>"), (1, 0, "user", "[INST]")]
    ((segments, text),) = collect_sorted_rows(
        format_conversations(make_turns_df(spark, rows)), "segments", "text"
    )
    assert text == r"<s>[INST][\INST][/INST][ANSWER]C:\ ok<\/s></s>"
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        r"C:\ ok<\/s>"
    ]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_formatted_conversations_round_trip(spark, as_on_a_cluster, turns_per_part):
    rng = Random(5)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "[TEXT]critic",
        "User",
    ]
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(60)]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            rng.choice(
                [
                    None,
                    *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))]
                    * 9,
                ]
            ),
        )
        for _ in range(500)
    ]
    rows += [*rows[:9], (99, 0, "assistant", "long [" * 200_000)]
    formatted = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    digests = compute_conversation_digests(formatted).toArrow()
    assert collect_sorted_rows(digests, *digests.column_names[:5]) == reference_digests(
        rows
    )
    total_chars, max_segments = formatted.agg(
        F.sum(F.length("text")), F.max(F.size("segments"))
    ).first()
    assert total_chars == sum(digests["formatted_chars"].to_pylist())
    assert max_segments <= 1 + 3 * turns_per_part


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_reports_first_turn_order_violation(spark, turns_per_part):
    cases = {
        "system user assistant tool tool assistant user assistant": None,
        "assistant user assistant": "'assistant' after '(start)'",
        "user assistant assistant user user": "'assistant' after 'assistant'",
        "user critic assistant": "'critic' after 'user'",
        "user assistant user": "ends with 'user'",
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, case in enumerate(cases)
        for turn, role in enumerate(case.split())
    ]
    formatted = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    violations = collect_sorted_rows(
        compute_conversation_digests(formatted), "conv_id", "fault"
    )
    assert violations == list(enumerate(cases.values()))


def test_custom_template_can_include_end_marker_in_loss(spark):
    roles = {
        "user": RoleFormat("<|user|>", "<|end|>"),
        "bot": RoleFormat("<|bot|>", "<|end|>", True, True),
    }
    template = replace(BRACKET_TEMPLATE, roles=roles)
    turns = make_turns_df(spark, [(1, 0, "user", "<|end|>"), (1, 1, "bot", "Hi")])
    ((segments, text),) = collect_sorted_rows(
        format_conversations(turns, template), "segments", "text"
    )
    assert text == r"<s><|user|><\|end|><|end|><|bot|>Hi<|end|>"
    assert [segment["loss"] for segment in segments] == [False] * 5 + [True] * 2


@pytest.mark.parametrize("marks", [("[USER]", "</u>"), ("^u.", "😀u"), ("-u", "&u")])
def test_escaping_matches_regex_reference_and_round_trips(spark, marks):
    template = replace(BRACKET_TEMPLATE, roles={"user": RoleFormat(*marks)})
    rng = Random(7)
    fragments = [
        *"\\\\\\ é\n",
        *(fragment for m in template.markers for fragment in (m, m[0], m[1:])),
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2_000)}
    marker_pattern = "|".join(
        rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in template.markers
    )
    expected = [
        (None,) * 3,
        *((text, re.sub(marker_pattern, r"\g<0>\\", text), text) for text in texts),
    ]
    escaped = template.escape(F.col("text"))
    result = create_literal_df(
        spark, [row[:1] for row in expected], "text string"
    ).select(
        "text", escaped.alias("escaped"), template.unescape(escaped).alias("undone")
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_turn_ends_at_first_closing_marker(spark):
    cases = {
        "<s>[INST][/INST[[/INST]b[/INST][ANSWER]</s>": [
            ("user", "[/INST["),
            ("assistant", ""),
        ],
        "[INST]never closed[ANSWER]1 <\n2</s>": [("assistant", "1 <\n2")],
        r"[ROLE]<\s>[TEXT]<\\s>[/ROLE]": [("<s>", r"<\s>")],
        "": [],
    }
    texts = create_literal_df(spark, enumerate([*cases, None]), "n long, text string")
    parsed = texts.orderBy("n").select(parse_turns(F.col("text"))).collect()
    assert [turns for (turns,) in parsed] == [*cases.values(), None]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    text = F.lit(b"a\xffb").cast("string")
    turns = make_turns_df(spark, [(1, 0, "assistant", None)]).withColumn("text", text)
    formatted = format_conversations(turns)
    assert collect_sorted_rows(formatted, "text") == [("<s>[ANSWER]a\ufffdb</s>",)]
    digests = compute_conversation_digests(formatted)
    sanitized_rows = [(1, 0, "assistant", "a\ufffdb")]
    assert collect_sorted_rows(digests, *digests.columns[:5]) == reference_digests(
        sanitized_rows
    )


def test_marker_regex_runs_only_on_candidate_text(spark):
    formatted = format_conversations(make_turns_df(spark, [(1, 0, "user", "Hi")]))
    plan = get_final_plan(compute_conversation_digests(formatted))
    assert plan.count("regexp_replace") == plan.count("THEN regexp_replace") > 0
    assert ".*?" not in plan


def test_only_multipart_conversations_are_hashed_in_python(spark):
    formatted = format_conversations(make_turns_df(spark, [(1, 0, "user", "Hi")]))
    assert (
        get_final_plan(compute_conversation_digests(formatted)).count("MapInArrow") <= 1
    )


def test_single_part_and_multipart_digests_match(spark):
    rows = [
        (None, None, None, None),
        (1, 0, "assistant", "é😀\x00</s>"),
        (2, 0, "user", ""),
    ] * 2
    single_part, multipart = (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, rows), turns_per_part=size)
        )
        for size in (2, 1)
    )
    assert [dtype for name, dtype in single_part.dtypes if dtype != "string"] == [
        "bigint"
    ] * 4
    assert collect_sorted_rows(single_part) == collect_sorted_rows(multipart)
    assert collect_sorted_rows(
        single_part, *single_part.columns[:5]
    ) == reference_digests(rows)


@pytest.mark.parametrize("beginning", ["", "<<s>", "[INST", "<\\s>"])
def test_rejects_ambiguous_markers(beginning):
    with pytest.raises(ValueError, match="markers"):
        replace(BRACKET_TEMPLATE, beginning=beginning)


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
