"""Tests that each model recovers a known signal from synthetic data that includes dirty rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

import pytest

from rentmart.models.anomalies import receipt_anomaly_scores
from rentmart.models.exit_risk import exit_risk_model
from rentmart.models.forecast import collections_forecast
from rentmart.models.late_payment import late_payment_model
from rentmart.models.rent_estimate import rent_estimate_model
from rentmart.models.segments import tenant_payment_segments
from tests.support.comparison import collect_sorted_rows
from tests.support.stores import write_store

MONTHS = [date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(30)]
# Payments each profile makes against an invoice of 100, as (days after invoice date, amount).
PAYER_PROFILES = {
    "punctual": [(1, "100")],
    "in_parts": [(1, "50"), (2, "50")],
    "late": [(20, "100")],
    "never": [],
}


def make_billing_tables(
    tenancies: dict[int, tuple[str, Iterable[date]]],
) -> dict[str, list[dict]]:
    """Build invoices, items and receipts from a mapping of tenancy ID to (payer profile, months)."""
    invoices = [
        {"id": -1, "duedate": "2025-06-01"},
        {"id": -2, "tenancyid": 0, "duedate": "TBD"},
    ]
    items = [{"id": -1, "amount": "n/a"}]
    receipts = [
        {"id": -1, "invoiceid": 99_999},
        {"id": -2, "tenancyid": 0, "receiptamount": "n/a"},
    ]
    for tenancy_id, (profile, months) in tenancies.items():
        for month in months:
            invoice_id = len(invoices)
            dates = {"invoicedate": str(month), "duedate": str(month + timedelta(4))}
            invoices.append({"id": invoice_id, "tenancyid": tenancy_id, **dates})
            items.append({"id": invoice_id, "invoiceid": invoice_id, "amount": "100"})
            for days, amount in PAYER_PROFILES[profile]:
                payment = {
                    "transactiondate": str(month + timedelta(days)),
                    "receiptamount": amount,
                }
                foreign_keys = {"tenancyid": tenancy_id, "invoiceid": invoice_id}
                receipts.append({"id": len(receipts), **foreign_keys, **payment})
    return {
        "invoices": invoices * 2,
        "invoice_items": items * 2,
        "receipts": receipts * 2,
    }


def test_late_payment_model_flags_repeat_late_payers(spark, tmp_path):
    tenancies = {i: ("late" if i % 3 else "punctual", MONTHS[-12:]) for i in range(30)}
    scored_df = late_payment_model(
        spark, write_store(tmp_path, **make_billing_tables(tenancies))
    )
    rows = collect_sorted_rows(scored_df, "is_late", "late_probability")
    assert len(rows) == 3 * 30 + 1
    assert all((probability > 0.5) == is_late for is_late, probability in rows)


def test_exit_risk_model_flags_non_paying_tenants(spark, tmp_path):
    tenancies = {}
    tenants = [{"id": -1, "tenancyfrom": "TBD"}]
    for tenancy_id in range(44):
        moves_out = tenancy_id % 2 == 1
        months = MONTHS[tenancy_id // 2 :][: 6 if moves_out else None]
        tenancies[tenancy_id] = ("never" if moves_out else "punctual", months)
        end_date = str(months[-1] + timedelta(20)) if moves_out else None
        tenants.append(
            {"id": tenancy_id, "tenancyfrom": str(months[0]), "tenancyto": end_date}
        )
    scored_df = exit_risk_model(
        spark,
        write_store(tmp_path, tenants=tenants * 2, **make_billing_tables(tenancies)),
    )
    rows = collect_sorted_rows(scored_df, "moved_out", "exit_probability")
    assert {moved_out for moved_out, _ in rows} == {True, False}
    assert all((probability > 0.5) == moved_out for moved_out, probability in rows)


def test_payment_segments_match_payer_profiles(spark, tmp_path):
    profiles = list(PAYER_PROFILES)
    tenancies = {i: (profiles[i % 4], MONTHS[-3 - i :]) for i in range(20)}
    tenancies[99] = ("late", MONTHS[-2:])
    segments_df = tenant_payment_segments(
        spark, write_store(tmp_path, **make_billing_tables(tenancies))
    )
    assert collect_sorted_rows(segments_df, "tenancy_id", "segment") == [
        (i, i % 4) for i in range(20)
    ]


def test_forecast_is_flat_for_constant_collections(spark, tmp_path):
    tenancies = {i: ("punctual", MONTHS) for i in range(4)}
    store = write_store(
        tmp_path,
        tenants=[{"id": i, "apartmentid": i} for i in tenancies],
        apartments=[
            {"id": i, "buildingid": building_id}
            for i, building_id in enumerate([7, 7, 8, None])
        ],
        **make_billing_tables(tenancies),
    )
    assert collect_sorted_rows(collections_forecast(spark, store)) == [
        (building_id, month, amount, pytest.approx(amount))
        for building_id, amount in ((7, 200), (8, 100))
        for month in MONTHS[-4:-1]
    ]


def test_rent_model_predicts_rent_from_building_type_and_floor(spark, tmp_path):
    def make_apartment(apartment_id: int) -> dict:
        building_id = apartment_id % 7
        type_id = apartment_id % 3
        floor = apartment_id % 4
        rent = 4_000 * (1 + building_id / 4) * (1 + type_id) * (1 + floor / 20)
        features = {
            "buildingid": building_id,
            "apartmenttypeid": type_id,
            "floorno": str(floor),
        }
        return {"id": apartment_id, "monthlyrent": f"{rent:.2f}", **features}

    unpriced_rows = [
        {"id": -1, "monthlyrent": "n/a"},
        {"id": -2, "buildingid": 99, "monthlyrent": "0"},
    ]
    store = write_store(
        tmp_path, apartments=[*map(make_apartment, range(420)), *unpriced_rows] * 2
    )
    rows = collect_sorted_rows(rent_estimate_model(spark, store))
    assert [apartment_id for apartment_id, *_ in rows] == [-2, -1, *range(0, 420, 5)]
    for _, rent, is_test, estimate in rows:
        assert (
            estimate == pytest.approx(float(rent), rel=0.01)
            if is_test
            else estimate > 4_000
        )


def test_injected_anomalies_rank_first(spark, tmp_path):
    defaults = {
        "capturedby": "clerk",
        "paymentmode": "Cash",
        "transactiondate": "2025-01-05 10:00:00",
    }
    receipts = [
        {"id": i, "tenancyid": i % 10, "receiptamount": "5000", **defaults}
        for i in range(300)
    ]
    receipts[17]["receiptamount"] = "50000"
    receipts[42]["transactiondate"] = "2025-01-05 02:00:00"
    receipts[99]["paymentmode"] = "Cheque"
    excluded_rows = [
        receipts[0],
        {"id": -1, "receiptamount": "9000000", "status": "Cancelled"},
    ]
    scored_df = receipt_anomaly_scores(
        spark, write_store(tmp_path, receipts=receipts + excluded_rows)
    )

    assert collect_sorted_rows(scored_df, "anomaly_rank") == [
        (rank,) for rank in range(1, 301)
    ]
    assert collect_sorted_rows(
        scored_df.filter("anomaly_rank <= 3"), "receipt_id", "main_reason"
    ) == [
        (17, "amount_for_clerk"),
        (42, "hour_for_clerk"),
        (99, "mode_for_tenancy"),
    ]
