"""Tests for streaming tables. Each run uses a new instance that relies only on persisted state."""

from __future__ import annotations

import gzip
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rentmart.catalog import FEED_SOURCE, SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.operators.frames import create_literal_df
from rentmart.sinks.increments import BatchLog
from rentmart.sources.stamped import format_timestamped_name
from rentmart.streaming.extracts import ExtractHistory, LatestRows
from rentmart.streaming.inboxes import read_parquet_stream, stream_timestamped_csv_paths
from rentmart.streaming.matching import ReceiptedPayments
from rentmart.streaming.sessions import PaymentSessions
from rentmart.streaming.totals import BuildingCollections, DailyTotals, TenantTotals
from tests.support.comparison import collect_sorted_rows, measure_shuffle_bytes
from tests.support.stores import APRIL, JUNE, MAY, backdate, write_csv, write_rows

NOON = datetime(2025, 6, 10, 12)
APARTMENT_TYPES_SOURCE = SOURCES["apartment_types"]


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_transaction_line(
    mpesa_id: str, minutes: int, tenant: int | None = 1, **overrides
) -> dict:
    defaults = {
        "mpesaid": mpesa_id,
        "tenantid": tenant,
        "amount": "10",
        "transactiontype": "Payment",
    }
    return {
        **defaults,
        "transactiondate": str(minutes_after_noon(minutes)),
        "received_ts": minutes_after_noon(minutes),
        **overrides,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes source rows to input directories and streams them into a table.

    Each file is backdated 60 days further than the previous one.
    """
    file_counter = count()

    def write_and_process(table_factory, **rows_by_source):
        streams = []
        for name, rows in rows_by_source.items():
            file_index = next(file_counter)
            write_rows(tmp_path / name / f"{file_index}.parquet", SOURCES[name], rows)
            backdate(tmp_path / name / f"{file_index}.parquet", 60 * file_index)
            streams.append(
                read_parquet_stream(spark, str(tmp_path / name), SOURCES[name])
            )
        table = table_factory(spark, str(tmp_path / "table"))
        table.catch_up(*streams)
        return table

    return write_and_process


def test_daily_totals_deduplicate_and_quarantine_late_transactions(deliver):
    table_cls, three_days = DailyTotals, 72 * 60
    late_row = make_transaction_line(
        "D", 0, received_ts=minutes_after_noon(three_days + 1)
    )
    deliver(
        table_cls,
        mpesa_statements=[
            make_transaction_line("A", 0),
            make_transaction_line("B", 0, received_ts=minutes_after_noon(three_days)),
            late_row,
        ],
    )
    undated_row = make_transaction_line("E", 0, transactiondate="TBD")
    unknown_type_row = make_transaction_line("C", 5, transactiontype=" ", amount="n/a")
    table = deliver(
        table_cls,
        mpesa_statements=[
            make_transaction_line("A", 0),
            make_transaction_line("F", 9),
            unknown_type_row,
            late_row,
            undated_row,
        ],
    )
    assert collect_sorted_rows(table.read()) == [
        (NOON.date(), None, 1, 0),
        (NOON.date(), "payment", 3, 30),
    ]
    assert collect_sorted_rows(table.set_aside.read(), "mpesaid", "reason") == [
        ("D", "late"),
        ("E", "undated"),
    ]


def test_daily_totals_include_on_time_transactions_processed_out_of_order(deliver):
    days = [30, 40, 0]
    for day in days:
        table = deliver(
            DailyTotals,
            mpesa_statements=[make_transaction_line(f"A{day}", day * 24 * 60)],
        )
    expected = [(minutes_after_noon(day * 24 * 60).date(), 1) for day in sorted(days)]
    assert collect_sorted_rows(table.read(), "day", "line_count") == expected


def test_tenant_totals_include_late_transaction_without_replacing_latest(deliver):
    one_year = 365 * 24 * 60
    deliver(
        TenantTotals,
        mpesa_statements=[
            make_transaction_line("A", 0),
            make_transaction_line("B", 0, amount="-4"),
        ],
    )
    second_batch = [
        make_transaction_line("A", 0),
        make_transaction_line("C", -one_year),
        make_transaction_line("D", 1, tenant=None),
        make_transaction_line("E", 1, amount="n/a"),
    ]
    table = deliver(TenantTotals, mpesa_statements=second_batch)
    assert collect_sorted_rows(table.read()) == [
        (1, 3, 16, minutes_after_noon(-one_year), NOON, "B", -4)
    ]


def test_removes_duplicates_before_shuffle(spark, tmp_path, monkeypatch):
    def measure_and_append(log, batch_id, df, **options):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        original_append(log, batch_id, df, **options)

    shuffle_sizes = []
    original_append = BatchLog.append
    monkeypatch.setattr(BatchLog, "append", measure_and_append)
    write_rows(
        tmp_path / "inbox" / "lines.parquet",
        FEED_SOURCE,
        [make_transaction_line("A", 0)] * 25_000 + [make_transaction_line("B", 1)],
    )
    table = TenantTotals(spark, str(tmp_path / "table"))
    table.catch_up(read_parquet_stream(spark, str(tmp_path / "inbox"), FEED_SOURCE))
    assert 0 < sum(shuffle_sizes) < 2_000
    assert collect_sorted_rows(table.read(), "line_count") == [(2,)]


def test_late_transaction_merges_two_sessions(deliver):
    table = deliver(
        PaymentSessions,
        mpesa_statements=[
            make_transaction_line("A", 0),
            make_transaction_line("B", 60),
            make_transaction_line("C", 91),
        ],
    )
    assert table.read().count() == 3
    deliver(
        PaymentSessions,
        mpesa_statements=[
            make_transaction_line("D", 30),
            make_transaction_line("A", 0),
            make_transaction_line("E", 30, 2),
        ],
    )
    reversal = make_transaction_line("G", 75, transactiontype="Reversal")
    table = deliver(
        PaymentSessions, mpesa_statements=[make_transaction_line("F", -30), reversal]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, minutes_after_noon(-30), minutes_after_noon(60), 4, 40),
        (1, minutes_after_noon(91), minutes_after_noon(91), 1, 10),
        (2, minutes_after_noon(30), minutes_after_noon(30), 1, 10),
    ]


@pytest.mark.parametrize("stored_first", [False, True])
def test_retried_batch_is_counted_exactly_once(spark, deliver, stored_first):
    class FailingCollections(BuildingCollections):
        def store(self, df, batch_id):
            if stored_first:
                super().store(df, batch_id)
            else:
                df.count()
            raise ConnectionError

    buildings_df = create_literal_df(
        spark, [(1, 50)], "tenancy_id bigint, building_id bigint"
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            partial(FailingCollections, buildings=buildings_df),
            mpesa_statements=[make_transaction_line("A", 0)],
        )
    transactions = [
        make_transaction_line("A", 0),
        make_transaction_line("B", 6 * 24 * 60),
        make_transaction_line("C", 0, tenant=None),
    ]
    table = deliver(
        partial(BuildingCollections, buildings=buildings_df),
        mpesa_statements=transactions,
    )

    def make_window_row(
        building_id: int | None, start_day: int, line_count: int
    ) -> tuple:
        return (
            building_id,
            date(2025, 6, start_day),
            date(2025, 6, start_day + 6),
            line_count,
            10 * line_count,
        )

    assert collect_sorted_rows(table.read()) == [
        *(make_window_row(None, start_day, 1) for start_day in range(4, 11)),
        *(
            make_window_row(50, start_day, 2 if start_day == 10 else 1)
            for start_day in range(4, 17)
        ),
    ]


def test_payments_match_receipts_regardless_of_arrival_order(deliver):
    def make_receipt(
        receipt_id: int, reference_no: str, minutes: int, **overrides
    ) -> dict:
        return {
            "id": receipt_id,
            "referenceno": reference_no,
            "transactiondate": str(minutes_after_noon(minutes)),
            **overrides,
        }

    two_days = 48 * 60
    first_batch = [make_transaction_line("A1", 0), make_transaction_line("B2", 0)]
    table = deliver(
        ReceiptedPayments,
        mpesa_statements=first_batch,
        receipts=[make_receipt(1, "C3", 5)],
    )
    assert collect_sorted_rows(table.read(), "mpesa_id", "receipt_id") == [
        ("A1", None),
        ("B2", None),
    ]

    receipts = [
        make_receipt(1, "C3", 5),
        make_receipt(2, " a1", two_days),
        make_receipt(3, "A1", 0),
        make_receipt(4, "B2", two_days + 1),
        make_receipt(5, "B2", -1),
        make_receipt(6, "B2", 1, status="Cancelled"),
    ]
    table = deliver(
        ReceiptedPayments,
        mpesa_statements=[*first_batch, make_transaction_line("C3", 0)],
        receipts=receipts,
    )
    matches = collect_sorted_rows(table.read(), "mpesa_id", "receipt_id")
    assert matches == [("A1", 2), ("A1", 3), ("B2", None), ("C3", 1)]


def test_older_extract_does_not_overwrite_newer_rows(deliver):
    table_factory = partial(LatestRows, source=APARTMENT_TYPES_SOURCE)
    may_rows = [
        {"id": key, "description": "may", SNAPSHOT_TS_COLUMN: MAY} for key in (1, 2)
    ]
    april_rows = [
        {"id": key, "description": "april", SNAPSHOT_TS_COLUMN: APRIL}
        for key in (1, 2, 3)
    ]
    deliver(table_factory, apartment_types=may_rows)
    table = deliver(table_factory, apartment_types=[*april_rows, {"id": 1}, {"id": 1}])
    assert collect_sorted_rows(table.read()) == [
        (1, None, JUNE, False),
        (2, "may", MAY, True),
        (3, "april", APRIL, True),
    ]


def test_extract_history_deduplicates_rows_per_extract(spark, tmp_path):
    file_ages = count(step=60)

    def ingest_file(name: str, *ids: int) -> list[tuple]:
        path = write_csv(
            tmp_path / "inbox" / name,
            APARTMENT_TYPES_SOURCE,
            [{"id": key} for key in ids],
        )
        backdate(path, next(file_ages))
        history = ExtractHistory(spark, str(tmp_path / "table"), APARTMENT_TYPES_SOURCE)
        history.catch_up(
            stream_timestamped_csv_paths(
                spark, str(tmp_path / "inbox"), APARTMENT_TYPES_SOURCE
            )
        )
        return collect_sorted_rows(history.read(), SNAPSHOT_TS_COLUMN, "id")

    assert ingest_file(format_timestamped_name(JUNE, "ApartmentTypes"), 1, 1) == [
        (JUNE, 1)
    ]
    assert ingest_file(format_timestamped_name(JUNE, "IdentificationTypes"), 7) == [
        (JUNE, 1)
    ]
    assert ingest_file(format_timestamped_name(JUNE, "apartmenttypes"), 1, 2) == [
        (JUNE, 1),
        (JUNE, 2),
    ]
    assert ingest_file(format_timestamped_name(MAY, "ApartmentTypes"), 1) == [
        (MAY, 1),
        (JUNE, 1),
        (JUNE, 2),
    ]

    april_path = Path(
        tmp_path, "inbox", format_timestamped_name(APRIL, "ApartmentTypes")
    )
    april_path.with_suffix(".csv.gz").write_bytes(
        gzip.compress(b"Id,Description\n3,Studio\n")
    )
    assert ingest_file(format_timestamped_name(APRIL, "Exits"))[0] == (APRIL, 3)

    april_path.write_text("Id,Rent\n1,5\n")
    with pytest.raises(StreamingQueryException):
        ingest_file(format_timestamped_name(APRIL, "Buildings"))
