"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

All rules use built-in column expressions over the full text, so they need no shuffle and no
Python on the executors. A word is a run of characters other than ASCII whitespace, and a line is a
newline-delimited segment containing at least one word.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.documents import get_unused_column_name, text_or_empty
from rentmart.llm.stop_words import STOP_WORDS

REPEAT_NGRAM_SIZE = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``COUNT_COLUMNS``, or on it as a percentage of another.

    The rule is skipped when the denominator ``per`` is below ``least_base``, since a ratio over
    only a few words or lines is unreliable.
    """

    name: str
    count: str
    per: str | None = None
    least: int | None = None
    most: int | None = None
    least_base: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(f"rule {self.name} names no known count: {unknown.pop()}")

    def is_broken(self, counts: Column) -> Column:
        """Check for a violation using integer arithmetic, so a value exactly on a bound passes."""
        denominator = counts[self.per] if self.per else F.lit(1)
        value = counts[self.count] * (100 if self.per else 1)
        too_low = (
            F.lit(False) if self.least is None else value < denominator * self.least
        )
        too_high = (
            F.lit(False) if self.most is None else value > denominator * self.most
        )
        return (denominator >= self.least_base) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=200, most=1200),
    Rule("symbols", "n_symbols", per="n_words", most=25),
    Rule("stop_words", "n_stop_words", per="n_words", least=2, least_base=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=50, least_base=4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90, least_base=4),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30, least_base=4),
)


def with_rule_verdicts(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``broken_rules`` (rule names) and ``kept`` (no violations).

    All counts are 0 for null or empty text. Text is processed in O(n log n) time without
    truncation, and each row is evaluated independently, including duplicates. Existing columns with
    the added names are replaced and all others are preserved. Empty input produces empty output.
    """
    counts_col_name = get_unused_column_name(docs, "counts")
    violations = _find_violated_rules(F.col(counts_col_name), rules)
    new_columns = {name: F.col(counts_col_name)[name] for name in COUNT_COLUMNS}
    new_columns |= {"broken_rules": violations, "kept": F.size(violations) == 0}
    docs_with_counts = docs.withColumn(
        counts_col_name, compute_text_counts(text_or_empty(), stop_words)
    )
    return docs_with_counts.withColumns(new_columns).drop(counts_col_name)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``with_rule_verdicts`` marks as ``kept``, without adding columns."""
    counts_expr = compute_text_counts(text_or_empty(), stop_words)
    return docs.filter(
        _evaluate_once(
            counts_expr, lambda counts: F.size(_find_violated_rules(counts, rules)) == 0
        )
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for ``text``, which must not be null."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    without_symbols = F.regexp_replace(text, "[#*$%&|<>]+", "")

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(count_exprs[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words_expr = F.array_remove(F.split(text, r"\s"), "")
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        words_expr,
        lambda words: _evaluate_once(
            lines_expr, lambda lines: build_counts(words, lines)
        ),
    )


def _find_violated_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    names = F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
    return F.array_compact(names.cast("array<string>"))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    last_start = F.size(words) - REPEAT_NGRAM_SIZE
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    )
    return F.when(
        last_start >= 0,
        _evaluate_once(
            _evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row however often it is referenced.

    An intermediate column is not enough, because predicate pushdown inlines its expression.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]
