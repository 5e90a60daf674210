"""Tests for column expressions: parsing, text normalisation, match keys and payload decoding."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentmart.catalog import FieldType
from rentmart.functions.cells import parse_column
from rentmart.functions.identifiers import hash_row, email_key, phone_key, salted_hash
from rentmart.functions.payloads import decode_payload, chunk_text
from rentmart.functions.text import folded, folded_code
from rentmart.operators.frames import create_literal_df
from tests.support.comparison import collect_sorted_rows
from tests.support.sessions import settings

PARSEABLE_VALUES = {
    FieldType.MONEY: {
        "8000": Decimal("8000.00"),
        " 8000.5 ": Decimal("8000.50"),
        "-0.01": Decimal("-0.01"),
        "999999999999.99": Decimal("999999999999.99"),
    },
    FieldType.WHOLE: {"07": 7, " -3": -3, "999999999": 999_999_999},
    FieldType.DATE: {
        "2024-02-29": date(2024, 2, 29),
        " 1900-01-01 ": date(1900, 1, 1),
        "2099-12-31T23:59:59.999999": date(2099, 12, 31),
    },
    FieldType.TIME: {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-01-01T10:00:00.25": datetime(2024, 1, 1, 10, 0, 0, 250_000),
    },
}
INVALID_DATES = (
    "2023-02-29",
    "1899-12-31",
    "2100-01-01",
    "31/03/2024",
    "2024-3-1",
    "2024",
    "TBD",
)
INVALID_TIMESTAMPS = (
    "2024-01-01 24:00:00",
    "2024-01-01 10:00",
    "2024-01-01T10:00:00Z",
    "2024-01-01\n",
)
UNPARSEABLE_VALUES = {
    FieldType.MONEY: (
        "8,000.00",
        "800/=",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1.234",
        "1" * 13,
        "12\n",
        "١٢",
    ),
    FieldType.WHOLE: ("1.0", "G", "+2", "1" * 10, "\t3"),
    FieldType.DATE: INVALID_DATES + INVALID_TIMESTAMPS,
    FieldType.TIME: INVALID_DATES + INVALID_TIMESTAMPS,
}


def evaluate_expression(spark, expression, values) -> dict:
    df = create_literal_df(spark, [(value,) for value in values], "cell string")
    return dict(collect_sorted_rows(df.select("cell", expression.alias("value"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_parse_column_accepts_only_supported_formats(spark, kind, ansi):
    expected = {
        **PARSEABLE_VALUES[kind],
        **dict.fromkeys([*UNPARSEABLE_VALUES[kind], "", " ", None]),
    }
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, conf):
        assert (
            evaluate_expression(spark, parse_column("cell", kind), expected) == expected
        )


# The phone numbers and email addresses are synthetic.
@pytest.mark.parametrize(
    ("form", "expected"),
    [
        (folded, {" Zoë  B ": "zoë  b", "\tA": "\ta", "  ": None, None: None}),
        (folded_code, {" AB12 ": "ab12", "007": "007", "N/A": None}),
        (
            phone_key,
            {"0700 000-123": "700000123", "+254700000123": "700000123", "0": None},
        ),
        (email_key, {" A@Example.com": "a@example.com", "none": None}),
    ],
)
def test_normalises_text_for_matching(spark, form, expected):
    assert evaluate_expression(spark, form("cell"), expected) == expected


def test_salted_hash_uses_salt_and_normalised_value(spark):
    digest = hashlib.sha256("pepperzoë".encode()).hexdigest()
    expected = {" ZOË": digest, "zoë": digest, " ": None}
    assert (
        evaluate_expression(spark, salted_hash("cell", F.lit("pepper")), expected)
        == expected
    )


def test_hash_row_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
    ]
    hashes_df = create_literal_df(spark, rows, "a string, b string").select(
        hash_row(["a", "b"])
    )
    assert hashes_df.distinct().count() == len(rows)


def test_decode_payload_round_trips_signed_and_unsigned_bytes(spark):
    content = bytes(range(256)) * 400
    signed = [value - 256 if value > 127 else value for value in content]
    expected = {
        json.dumps(list(content)): content,
        json.dumps(signed): content,
        "[ ]": b"",
    }
    assert evaluate_expression(spark, decode_payload("cell"), expected) == expected


def test_decode_payload_returns_null_for_malformed_input(spark):
    invalid_bytes = (
        "[256]",
        "[-129]",
        f"[1, {2**32 + 1}]",
        "[1.0]",
        '["1"]',
        "[null]",
        "[[1]]",
        "1",
    )
    invalid_json = (
        "[1, 2",
        "[1,]",
        "[,]",
        "[01]",
        "[1 2]",
        "[1-2]",
        "[-]",
        "[--1]",
        "[1] x",
        "",
    )
    payloads = invalid_bytes + invalid_json
    assert evaluate_expression(
        spark, decode_payload("cell"), payloads
    ) == dict.fromkeys(payloads)


def test_chunk_text_measures_length_in_code_points(spark):
    expected = {
        "ab\ncd": ["ab", "\nc", "d"],
        "\U0001f3e0" * 4: ["\U0001f3e0" * 2] * 2,
        "": [""],
        None: [None],
    }
    assert evaluate_expression(spark, chunk_text("cell", 2), expected) == expected
