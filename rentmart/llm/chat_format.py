"""Format conversations as training text with role markers, loss masks and turn order validation.

A template defines the markers for each role and the allowed role transitions. It compiles to
built-in column expressions, including the state machine that validates the turns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.operators.ordered import (
    WindowFrame,
    running_count,
    running_max,
    with_running_aggregates,
)
from rentmart.runtime.scratch import materialize

START_STATE = "(start)"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and the state machine that defines valid role sequences.

    ``transitions`` maps each role or ``START_STATE`` to the roles allowed next. For a role with
    no format, the role name and text are written between the three ``other_role`` markers.
    """

    beginning: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Collection[str]]
    final_roles: Collection[str]

    def __post_init__(self) -> None:
        leading_chars = {marker[:1] for marker in self.markers}
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("markers need two or more characters, and no backslash")
        if any(leading_chars & set(marker[1:]) for marker in self.markers):
            raise ValueError(
                "a character that begins markers must not occur inside them"
            )
        if any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError("markers must not begin with one another")

    @property
    def markers(self) -> list[str]:
        """All control strings, which must be escaped when they appear in message text."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.other_role, *role_markers})

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each marker, even if already escaped.

        Text without markers is unchanged, including any backslashes.
        """
        return self._replace_leads(text, "", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Apply the exact inverse of ``escape``."""
        return self._replace_leads(text, "\\", "$1")

    @property
    def _leads(self) -> list[str]:
        """The distinct leading characters of the markers."""
        return sorted({marker[0] for marker in self.markers})

    def _replace_leads(self, text: Column, suffix: str, replacement: str) -> Column:
        """Replace each marker's leading character and the ``suffix`` that follows it."""
        suffix_pattern = re.escape(suffix)
        replaced = F.regexp_replace(
            text, f"({self._marker_leads(suffix_pattern)}){suffix_pattern}", replacement
        )
        has_leading_char = reduce(
            or_, (text.contains(char + suffix) for char in self._leads)
        )
        # Skip decoding all other text unless it has invalid UTF-8, which decoding repairs.
        return F.when(has_leading_char | ~F.is_valid_utf8(text), replaced).otherwise(
            text
        )

    def _marker_leads(self, suffix_pattern: str) -> str:
        """Build a regex for a marker's leading character. Other characters fail after one check."""
        leading_chars = re.escape("".join(self._leads))
        tail_patterns = (
            rf"(?<={re.escape(m[0])}){suffix_pattern}\\*+{re.escape(m[1:])}"
            for m in self.markers
        )
        return f"[{leading_chars}](?={'|'.join(tail_patterns)})"


BRACKET_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_roles=("assistant",),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to each conversation and validate its turn order.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``part``, ``n_parts``, ``segments`` (text, loss), their concatenated ``text``, and ``fault``.

    Each conversation produces one row unless it exceeds ``turns_per_part`` turns. Longer ones are
    split across tasks into parts, numbered from 0, that concatenate to the full text. ``fault``
    is the first turn order violation in the part, or null. Invalid conversations are still
    formatted in full.

    A null text or role is treated as empty, and text is never truncated. Turns are sorted by
    ``turn`` (nulls last), then role and text; duplicates are kept. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    parts_df = (
        _assign_parts(turns_df.select("conv_id", entry.alias("entry")), turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("entries"),
            F.max("state").alias("state"),
        )
    )
    bos_segments = F.when(
        F.col("part") == 0, F.array(_make_segment(F.lit(template.beginning)))
    )
    turn_segments = F.flatten(
        F.transform("entries", lambda entry: _build_turn_segments(entry, template))
    )
    return parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        F.concat(F.coalesce(bos_segments, F.array()), turn_segments).alias("segments"),
        _find_first_violation(template).alias("fault"),
    ).withColumn("text", F.concat_ws("", "segments.text"))


def parse_turns(text: Column, template: ChatTemplate = BRACKET_TEMPLATE) -> Column:
    """Parse formatted text into an array of turns with ``role`` and unescaped ``text``."""
    role_marker, text_marker, end_marker = template.other_role

    def extract_between(raw_turn: Column, opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(raw_turn, closing, 1), opening, -1)

    def parse_turn(raw_turn: Column) -> Column:
        def make_turn(role: Column, opening: str, closing: str) -> Column:
            return F.struct(
                role.alias("role"),
                extract_between(raw_turn, opening, closing).alias("text"),
            )

        known_role_cases = (
            F.when(
                raw_turn.startswith(role.opening),
                make_turn(F.lit(name), role.opening, role.closing),
            )
            for name, role in template.roles.items()
        )
        other_role = template.unescape(
            extract_between(raw_turn, role_marker, text_marker)
        )
        return F.coalesce(
            *known_role_cases, make_turn(other_role, text_marker, end_marker)
        )

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            turn["role"].alias("role"), template.unescape(turn["text"]).alias("text")
        )

    delimiters = [(role.opening, role.closing) for role in template.roles.values()]
    turn_pattern = "|".join(
        _build_delimited_pattern(*pair)
        for pair in [*delimiters, (role_marker, end_marker)]
    )
    turns = F.transform(F.regexp_extract_all(text, F.lit(turn_pattern), 0), parse_turn)
    return F.transform(turns, unescape_turn)


def _build_delimited_pattern(opening: str, closing: str) -> str:
    """Build a regex that matches from ``opening`` through the next ``closing``.

    The closing marker is only checked where its leading character occurs.
    """
    head = re.escape(closing[0])
    tail = re.escape(closing[1:])
    return f"{re.escape(opening)}(?:[^{head}]+|{head}(?!{tail}))*+{head}{tail}"


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, ``n_parts`` and ``state`` (the previous role, set on a part's first turn)."""
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(
        turn_counts_df.filter(F.col("count") > turns_per_part), "long-conversations"
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_columns = {
        "part": F.lit(0),
        "n_parts": F.lit(1),
        "state": F.lit(None).cast("string"),
    }
    single_part_df = turns_df.join(
        long_ids_df, join_condition, "left_anti"
    ).withColumns(single_part_columns)
    numbered_df = with_running_aggregates(
        turns_df.join(long_ids_df, join_condition),
        ["conv_id"],
        ["entry"],
        before=running_count(WindowFrame.BEFORE),
        previous=running_max(F.col("entry").dropFields("text"), WindowFrame.BEFORE),
    )
    multi_part_df = numbered_df.selectExpr(
        "conv_id",
        "entry",
        f"before DIV {turns_per_part} AS part",
        f"(count - 1) DIV {turns_per_part} + 1 AS n_parts",
        f"if(before % {turns_per_part} = 0, previous.role, NULL) AS state",
    )
    return single_part_df.unionByName(multi_part_df)


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(entry: Column, template: ChatTemplate) -> Column:
    """Build the opening marker, escaped text and closing marker segments for one turn."""

    def wrap_with_markers(opening: Column, role: RoleFormat) -> Column:
        return F.array(
            _make_segment(opening),
            _make_segment(template.escape(entry["text"]), role.loss),
            _make_segment(F.lit(role.closing), role.loss_on_closing),
        )

    known_role_cases = (
        F.when(entry["role"] == name, wrap_with_markers(F.lit(role.opening), role))
        for name, role in template.roles.items()
    )
    role_marker, text_marker, end_marker = template.other_role
    opening = F.concat(
        F.lit(role_marker), template.escape(entry["role"]), F.lit(text_marker)
    )
    return F.coalesce(
        *known_role_cases,
        wrap_with_markers(opening, RoleFormat(role_marker, end_marker)),
    )


def _find_first_violation(template: ChatTemplate) -> Column:
    """Run the role state machine over a part's ``entries``; return the first violation or null."""

    def make_accumulator(state: Column, violation: Column) -> Column:
        return F.struct(state.alias("state"), violation.alias("fault"))

    def apply_transition(acc: Column, role: Column) -> Column:
        transition_checks = (
            F.when(acc["state"] == state, role.isin(*next_roles))
            for state, next_roles in template.transitions.items()
        )
        violation = F.format_string("'%s' after '%s'", role, acc["state"])
        is_allowed = F.coalesce(*transition_checks, F.lit(False))
        return make_accumulator(
            role, F.coalesce(acc["fault"], F.when(~is_allowed, violation))
        )

    def check_final_state(acc: Column) -> Column:
        is_last_part = F.col("part") == F.col("n_parts") - 1
        ends_early = is_last_part & ~acc["state"].isin(*template.final_roles)
        violation = F.format_string("ends with '%s'", acc["state"])
        return F.coalesce(acc["fault"], F.when(ends_early, violation))

    initial_acc = make_accumulator(
        F.coalesce("state", F.lit(START_STATE)), F.lit(None).cast("string")
    )
    return F.aggregate("entries.role", initial_acc, apply_transition, check_final_state)
