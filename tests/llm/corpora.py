"""Synthetic test documents, including the edge cases that the operators must handle."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.operators.frames import create_literal_df

Document = tuple[int | None, str | None]

SCHEMA = "doc_id long, text string"
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Key_",
    "words",
    "first",
    "counts",
    "copy",
    "overlap",
    "part",
    "ids",
    "a.b c",
)

_SYLLABLES = "ka lo mi ne su ta ri vo pe du zé ñu".split()
_STOP_WORDS = "the of and to in is that with".split()


def prose(seed: int, length: int) -> str:
    """Generate sentences of synthetic words mixed with stop words and occasional line breaks."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 3, 1), k=length)
    return (
        "".join(generate_word() + separator for separator in separators)
        .strip()
        .capitalize()
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "TWO words"),
    (
        6,
        "ÉCOLE İstanbul ΟΔΟΣ. ﬁn a\u00a0b c\u2028d e\u0301 \u0301x 日本語 😀 \x00 \uffff",
    ),
    (7, "  <|endoftext|> <s>it's</s> ▁marked▁ 12,5.\n\n\nA.B., 'S  "),
    (8, prose(8, 40)),
    (8, prose(8, 40)),
    (9, prose(9, 30)),
    (9, prose(10, 30)),
    (None, prose(11, 25)),
    (None, None),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, prose(12, 70_000)),
]


def make_documents_df(
    spark: SparkSession, rows: list[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of the documents with ``CONFLICTING_COLUMNS`` added."""
    extra_cols = (F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_literal_df(spark, rows, SCHEMA)
        .select("*", *extra_cols)
        .repartition(num_partitions)
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
