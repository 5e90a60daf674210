"""Tests for history, data quality and document jobs on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import date
from hashlib import sha256

import pytest

from rentmart.documents.contents import (
    document_decode,
    document_duplicates,
    document_payload_chunks,
)
from rentmart.history.changes import (
    invoice_snapshot_diff,
    tenant_field_changes,
    tenant_latest_version,
)
from rentmart.history.hindsight import closed_month_restatement, invoice_rent_as_of
from rentmart.history.inferred import inferred_tenant_members
from rentmart.quality.cells import null_profile
from rentmart.quality.keys import fk_orphans, key_duplicates
from tests.support.comparison import collect_sorted_rows
from tests.support.stores import APRIL, JUNE, MAY, write_store


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_store(tmp_path, **tables))
    )


def extract(snapshot_ts, columns: str, *rows: tuple) -> list[dict]:
    return [
        {"snapshot_ts": snapshot_ts, **dict(zip(columns.split(), row))} for row in rows
    ]


def make_document_rows(*payloads: str | None) -> list[dict]:
    """Build one document row per payload, with IDs starting at 1."""
    return extract(JUNE, "id documentdata", *enumerate(payloads, 1))


def test_latest_version_preserves_nulls_and_deleted_tenants(result):
    columns = "id firstname phonenumber"
    tenants = [
        *extract(APRIL, columns, (1, "A", "01"), (2, "B", "02")),
        *extract(MAY, columns, (2, "Bea", "02"), (2, "Bea", "02")),
        *extract(JUNE, columns, (1, "A", None)),
    ]
    assert result(tenant_latest_version, tenants=tenants) == [
        (1, "A", None, None, None, None, None, APRIL, JUNE, 2, True),
        (2, "Bea", None, "02", None, None, None, APRIL, MAY, 2, False),
    ]


def test_field_changes_are_detected_across_snapshot_gaps(result):
    columns = "id firstname apartmentid employer"
    tenants = [
        *extract(APRIL, columns, (1, "Ann", 7, None)),
        *extract(MAY, columns, (2, "Gone again", 7, None)),
        *extract(JUNE, columns, (1, "ann", None, None), (1, "ann", None, None)),
    ]
    assert result(tenant_field_changes, tenants=tenants) == [
        (1, JUNE, "apartmentid", "7", None),
        (1, JUNE, "firstname", "Ann", "ann"),
    ]


def test_snapshot_diff_compares_latest_two_extracts_as_raw_text(result):
    columns = "id status arrearamount"
    invoices = [
        *extract(APRIL, columns, (4, "Issued", "1"), (9, "Issued", "1")),
        *extract(
            MAY, columns, (1, None, None), (2, "Issued", "8000"), (3, "Issued", "1")
        ),
        *extract(
            JUNE,
            columns,
            (1, None, None),
            (2, "Issued ", "8000.00"),
            (4, "Issued", "1"),
        ),
    ]
    assert result(invoice_snapshot_diff, invoices=invoices) == [
        (1, "same", None),
        (2, "changed", "arrearamount,status"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_reinstated_receipt_restates_month_without_counting_as_late(result):
    columns = "id transactiondate receiptamount status"
    before = [(1, "2025-03-31 23:59:59", "100"), (2, "2025-03-01", "20", "Cancelled")]
    after = [(1, "2025-02-28", "100"), (2, "2025-03-01", "20"), (3, "2025-03-02", "3")]
    open_month_row = (4, "2025-04-01", "999")
    receipts = [
        *extract(APRIL, columns, *before),
        *extract(JUNE, columns, *after, *after, open_month_row),
    ]
    assert result(closed_month_restatement, receipts=receipts) == [
        (date(2025, 2, 1), 0, 100, 100, 0, 0),
        (date(2025, 3, 1), 100, 23, -77, 1, 3),
    ]


def test_rent_is_effective_from_snapshot_date_even_if_unparseable(result):
    days = [date(2025, 4, 29), date(2025, 4, 30), date(2025, 5, 31)]
    invoices = [(n, 7, str(day)) for n, day in enumerate(days, 1)]
    items = [(1, 2, " RENT", "600"), (2, 2, "Rent", "500"), (3, 2, "Water", "40")]
    tables = {
        "apartments": [
            *extract(APRIL, "id monthlyrent", (7, "1000")),
            *extract(MAY, "id monthlyrent", (7, "1,200")),
        ],
        "invoices": extract(JUNE, "id apartmentid invoicedate", *invoices),
        "invoice_items": extract(JUNE, "id invoiceid item amount", *items),
    }
    assert result(invoice_rent_as_of, **tables) == [
        (1, 7, days[0], None, None, 0, None),
        (2, 7, days[1], APRIL, 1000, 1100, 100),
        (3, 7, days[2], MAY, None, 0, None),
    ]


def test_inferred_member_uses_min_id_number_containing_a_digit(result):
    receipts = [(1, 5, "B2", "Cancelled"), (2, 5, "a"), (3, None, "A1")]
    tables = {
        "tenants": extract(JUNE, "id identificationnumber", (1, " X9")),
        "receipts": extract(JUNE, "id tenancyid idnumber status", *receipts, *receipts),
        "utility_bills": extract(JUNE, "id tenantid idnumber", (1, 5, " C1")),
        "exits": extract(JUNE, "id tenancyid", (1, 6)),
    }
    assert result(inferred_tenant_members, **tables) == [
        (1, False, " X9", 0),
        (5, True, "b2", 3),
        (6, True, None, 1),
    ]


def test_fk_orphans_flags_parents_seen_in_earlier_extracts(result):
    tables = {
        "tenants": [*extract(APRIL, "id", (1,), (2,)), *extract(JUNE, "id", (1,))],
        "exits": extract(
            JUNE, "id tenancyid", (1, 1), (2, 2), (2, 2), (3, 2), (4, 3), (5, None)
        ),
    }
    assert result(fk_orphans, **tables) == [
        ("exits", "tenancyid", 2, 2, True),
        ("exits", "tenancyid", 3, 1, False),
    ]


def test_duplicate_apartment_numbers_are_detected_per_building(result):
    units = [(1, 7, "A1"), (1, 7, "A1"), (2, 7, " a1"), (3, 8, "A1")]
    units += [(4, None, "A1"), (5, None, "A1"), (6, 7, " "), (7, 7, "")]
    apartments = extract(JUNE, "id buildingid apartmentnumber", *units)
    assert result(key_duplicates, apartments=apartments) == [
        ("apartments", "apartmentnumber", "7/a1", 3, 2),
        ("apartments", "id", "1", 2, 1),
    ]


def test_null_profile_includes_duplicates_and_measures_length_in_code_points(result):
    rows = [(1, None), (2, ""), (3, "  "), (3, "  "), (4, "\t"), (5, "é😀é")]
    types = [
        *extract(MAY, "id description", (1, None)),
        *extract(JUNE, "id description", *rows),
    ]
    assert result(null_profile, apartment_types=types) == [
        ("apartment_types", MAY, "description", 1, 1, 0, 0, None),
        ("apartment_types", MAY, "id", 1, 0, 0, 1, None),
        ("apartment_types", JUNE, "description", 6, 1, 3, 4, 3),
        ("apartment_types", JUNE, "id", 6, 0, 0, 5, None),
    ]


def test_document_decode_handles_byte_range_boundaries(result):
    documents = make_document_rows(
        None, "[]", "[-61, 169,32]", "[-128,255]", "[256]", "[-129]", "[1.5]", "[1,"
    )
    assert result(document_decode, tenancy_documents=documents) == [
        (1, "missing", None, None, None),
        (2, "text", 0, sha256(b"").hexdigest(), ""),
        (3, "text", 3, sha256("é ".encode()).hexdigest(), "é "),
        (4, "binary", 2, sha256(b"\x80\xff").hexdigest(), None),
        *((n, "malformed", None, None, None) for n in range(5, 9)),
    ]


def test_document_duplicates_matches_signed_and_unsigned_bytes_and_skips_empty(result):
    documents = make_document_rows(
        "[]", "[]", "[-1, 7]", "[255,7]", "[ 255, 7 ]", "[7, 255]", "[300]", "[300]"
    )
    assert result(document_duplicates, tenancy_documents=documents) == [
        (sha256(b"\xff\x07").hexdigest(), 2, 3, 0, 3, 4)
    ]


def test_payload_of_exact_chunk_size_has_no_trailing_empty_chunk(result):
    full_chunk = "😀" * 16_000
    documents = make_document_rows(None, "", full_chunk, full_chunk + " ")
    assert result(document_payload_chunks, tenancy_documents=documents) == [
        (1, 1, 1, None),
        (2, 1, 1, ""),
        (3, 1, 1, full_chunk),
        (4, 1, 2, full_chunk),
        (4, 2, 2, " "),
    ]
