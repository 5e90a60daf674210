"""Generate a small extract store covering the edge cases the source system can produce.

All names, numbers and malformed strings are synthetic. Values are sampled from short lists so
that ties, equal amounts and boundary timestamps are common. Foreign keys are skewed: a third
of them reference the same parent row.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN, Field, FieldType, SourceTable
from tests.support.stores import write_store

# The second timestamp is in New York's DST gap; the third and fourth fall in the same minute.
EXTRACT_TIMESTAMPS = (
    datetime(2024, 11, 30, 23, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 31, 6, 10),
    datetime(2025, 5, 31, 6, 10, 7, 250_000),
    datetime(2025, 6, 15),
)
ID_COUNTS = {
    "apartment_types": 5,
    "identification_types": 5,
    "buildings": 7,
    "apartments": 30,
    "tenants": 60,
    "invoices": 250,
    "invoice_items": 450,
    "receipts": 600,
    "utility_bills": 300,
    "exits": 40,
    "tenancy_documents": 60,
}
LINE_COUNT = 500

TEXTS = (
    *(
        "",
        " ",
        "  padded  ",
        "007",
        "NULL",
        "null",
        "\\N",
        "#hash",
        "a,b",
        ",",
        "\ttab\t",
    ),
    *('"', '""', 'say "hi"', '"quoted"', '",\n"', "\\", 'a\\"b', "ends in \\", "it's"),
    *("two\nlines", "two\r\nlines", "lone\rreturn", "\n", "\n\n", "ends in\r", "\r\n"),
    *("Zoë Ñandú", "日本", "\U0001f3e0", "\ufeffmark", "\u00a0", "a\u2028b", "a\x00b"),
)
_MONEY = (
    "100",
    "100.00",
    " 100.0 ",
    "250.50",
    "1000",
    "0",
    "-100",
    "0.01",
    "9000",
    "600000",
)
_EDGE_CASE_CELLS = {
    FieldType.MONEY: (
        *(
            "999999999999.99",
            "-0",
            "000000000012",
            "1234567890123",
            "8,000.00",
            "800/=",
            "n/a",
        ),
        *("1e3", "+5", ".5", "5.", "1.234", "", " ", "12\n", "\t12", "١٢"),
    ),
    FieldType.WHOLE: (
        "-1",
        "007",
        "999999999",
        "1234567890",
        "1.0",
        "G",
        "",
        "+2",
        "3\n",
    ),
    FieldType.DATE: (
        *(
            "2099-12-31",
            "2024-02-29",
            " 2025-01-05 ",
            "2025-02-01T23:59:59.999999",
            "2019-01-01",
        ),
        *(
            "1899-12-31",
            "2100-01-01",
            "2025-02-29",
            "2024-13-01",
            "31/03/2024",
            "2024-3-1",
            "TBD",
        ),
        *(
            "2025",
            "2025-01-05 24:00:00",
            "2025-01-05 10:00",
            "2025-01-05T10:00:00Z",
            "",
            " ",
        ),
    ),
}
_EDGE_CASE_CELLS[FieldType.TIME] = (
    *_EDGE_CASE_CELLS[FieldType.DATE],
    "1900-01-01",
    "2025-03-09 02:30:00",
)

_NAMES = (
    "Ann",
    "ann ",
    "Anne",
    "Anna",
    "Ánna",
    "Jo",
    "Joe",
    "J",
    "\U0001f3e0",
    "O'Neil",
    " ",
)
_PLACEHOLDERS = ("0", "N/A", " ", "none")
_PAYLOADS = (
    *(
        "[104, 105]",
        "[104,105]",
        " [ 104 ,\n105 ] ",
        "[195, 169]",
        "[-61, -87]",
        "[0]",
        "[-0]",
    ),
    *(
        "[]",
        "[ ]",
        "[255, 254]",
        "[237, 160, 128]",
        "[192, 128]",
        "[239, 187, 191, 32]",
    ),
    *(
        "[300]",
        "[-129]",
        "[104, 10",
        "[1,]",
        "[01]",
        "[1.5]",
        '["1"]',
        "[null]",
        "[[1]]",
        "7",
        "",
    ),
    json.dumps([100 + i % 20 for i in range(6_400)]),
    "\U0001f3e0" * 16_001,
)
_WORDS = {
    "status": (
        "Posted",
        "Issued",
        "Active",
        "Billed",
        "Cancelled",
        " CANCELLED ",
        "cancel",
        "",
    ),
    "item": ("Rent", " rent ", "Service charge", "WATER", "Deposit", "Penalty", ""),
    "paymentmode": ("Mobile money", "MOBILE MONEY ", "mobile money", "Cash", " "),
    "transactiontype": ("Payment", " payment", "PAYMENT", "Reversal", "Fee", ""),
    "firstname": _NAMES,
    "othernames": _NAMES,
    "documentdata": _PAYLOADS,
}
_SHORT_CODES = ("07", "7", " 07", "b1", "B1 ", "0", "")
_MINUTES = (0, 0, 30, 31, 60, 24 * 60, 24 * 60 + 1, 48 * 60, 48 * 60 + 30)


def write_edge_case_store(
    folder: Path, seed: int = 1, stamps: tuple[datetime, ...] = EXTRACT_TIMESTAMPS
) -> str:
    """Write a store with one extract per timestamp. Rows are deterministic for a given seed."""
    rng = random.Random(seed)
    tables = {
        name: (
            _generate_extract_rows(rng, table, stamps)
            if table.is_extracted
            else _generate_feed_rows(rng, table)
        )
        for name, table in SOURCES.items()
    }
    for rows in tables.values():
        rows += [rows[-1]] * (len(rows) // 10) + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_store(folder, **tables)


def _generate_ids(table_name: str) -> list[int]:
    return [-(2**63), 2**63 - 1, *range(-1, ID_COUNTS[table_name] - 3)]


def _generate_extract_rows(
    rng: random.Random, table: SourceTable, stamps: tuple[datetime, ...]
) -> list[dict]:
    rows = []
    for row_id in _generate_ids(table.name):
        row = {
            column.raw_name: _random_cell(rng, column) for column in table.fields[1:]
        }
        for snapshot_ts in stamps:
            if rng.random() < 0.3:
                column = rng.choice(table.fields[1:])
                row[column.raw_name] = _random_cell(rng, column)
            if rng.random() < 0.85:
                rows.append({**row, "id": row_id, SNAPSHOT_TS_COLUMN: snapshot_ts})
    return rows


def _generate_feed_rows(rng: random.Random, table: SourceTable) -> list[dict]:
    codes = [f"TX{number}" for number in range(LINE_COUNT)] + [
        "tx1",
        " TX2 ",
        "",
        " ",
        "NODIGIT",
    ]
    return [
        {
            **{
                column.raw_name: _random_cell(rng, column)
                for column in table.fields[1:]
            },
            table.key.raw_name: code,
            table.stamp: _random_timestamp(rng) + timedelta(hours=rng.choice((0, 72))),
        }
        for code in codes
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    day_offset = rng.choice((0, 0, 0, rng.randrange(-400, 150)))
    return datetime(2025, 1, 30, 23, 30) + timedelta(
        days=day_offset, minutes=rng.choice(_MINUTES)
    )


def _random_cell(rng: random.Random, column: Field) -> int | str | None:
    if rng.random() < 0.08:
        return None
    if column.parent:
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([*_generate_ids(column.parent), 9_000, -9_000])
        )
    if column.is_parsed and rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_CELLS[column.kind])
    match column.kind:
        case FieldType.MONEY:
            return rng.choice(_MONEY)
        case FieldType.WHOLE:
            return str(rng.randrange(4))
        case FieldType.DATE:
            day_offset = 15 * rng.randrange(-40, 4) + rng.randrange(2)
            return str(EXTRACT_TIMESTAMPS[-1].date() + timedelta(day_offset))
        case FieldType.TIME:
            return _random_timestamp(rng).isoformat(rng.choice(" T")) + rng.choice(
                ("", "", "", ".000001")
            )
    return _text(rng, column.raw_name)


def _text(rng: random.Random, column_name: str) -> str:
    number = rng.randrange(150)
    if column_name in _WORDS:
        variants = _WORDS[column_name]
    elif column_name == "referenceno":
        variants = (f"TX{number}", f" tx{number}", "TX1", rng.choice(_PLACEHOLDERS))
    elif "phone" in column_name:
        variants = (
            f"0700000{number:03}",
            f"+254 700-000-{number:03}",
            rng.choice(_PLACEHOLDERS),
        )
    elif "email" in column_name:
        variants = (
            f"p{number}@example.com",
            f" P{number}@EXAMPLE.COM",
            rng.choice(_PLACEHOLDERS),
        )
    elif column_name in ("idnumber", "identificationnumber"):
        variants = (f"A{number}", f"a{number} ", rng.choice(_PLACEHOLDERS))
    elif column_name in ("receiptno", "invoiceno", "exitno", "tenancyno"):
        variants = (
            f"RC-{number:04}",
            f" rc-{number}",
            f"B-{number}",
            f"B-{'9' * 18}",
            "MANUAL",
        )
    elif column_name.endswith(("no", "number")):
        variants = _SHORT_CODES
    else:
        variants = TEXTS
    return rng.choice(variants)
