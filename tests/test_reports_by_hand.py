"""Edge case tests for reports, using small synthetic inputs and hand-computed expected results.

The report date is 30 June 2025 throughout.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rentmart.jobs import REPORTS
from rentmart.plans.tables import dim_tenants_load
from rentmart.quality.cells import typed_rejects
from tests.support.comparison import collect_sorted_rows
from tests.support.stores import JUNE, write_store

TODAY = JUNE.date()
APRIL_1, MAY_1, JUNE_1 = (date(2025, month, 1) for month in (4, 5, 6))
BUILDING_7_TABLES = {
    "apartments": [{"id": 1, "buildingid": 7}],
    "tenants": [{"id": 1, "apartmentid": 1}],
}


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        REPORTS[name](spark, write_store(tmp_path, **tables))
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names, with sequential ids starting at 1."""
    return [
        {"id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(values, 1)
    ]


def make_invoice_tables(*values: tuple) -> dict[str, list[dict]]:
    """Build single-item invoices from (tenancy id, date, amount), due on their invoice date."""
    headers = rows(
        "tenancyid invoicedate duedate",
        *((tenancy_id, day, day) for tenancy_id, day, _ in values),
    )
    items = rows(
        "invoiceid amount", *((n, amount) for n, (*_, amount) in enumerate(values, 1))
    )
    return {"invoices": headers, "invoice_items": items}


def receipts(*values: tuple) -> dict[str, list[dict]]:
    return {
        "receipts": rows(
            "tenancyid transactiondate receiptamount invoiceid status", *values
        )
    }


def test_arrears_aging_bucket_boundaries(report):
    amounts_by_age = {
        0: "1",
        1: "2",
        30: "4",
        31: "8",
        60: "16",
        61: "32",
        90: "64",
        91: "128",
    }
    due_rows = [
        (1, str(TODAY - timedelta(age)), amount)
        for age, amount in amounts_by_age.items()
    ]
    invoices = make_invoice_tables(
        *due_rows, (None, "TBD", "5"), (1, "2025-01-01", "9")
    )
    assert report("arrears_aging", **invoices, **receipts((1, None, "500", 10))) == [
        (None, 1, 0, 0, 0, 0, 0, 5, 5),
        (1, 8, 1, 6, 24, 96, 128, 0, 255),
    ]


def test_interest_rounds_half_up_and_compounds(report):
    invoices = make_invoice_tables(
        (1, "2025-05-31", "1"), (2, "2025-05-01", "0.99"), (3, "2025-04-15", "1000")
    )
    assert report(
        "arrears_interest_accrual", **invoices, **receipts((4, "2025-05-01", "50"))
    ) == [
        (1, 2, 1, 0, Decimal("0.02"), Decimal("1.02")),
        (2, 2, Decimal("0.99"), 0, Decimal("0.01"), 1),
        (3, 3, 1000, 0, Decimal("30.23"), Decimal("1030.23")),
        (4, 2, 0, 50, 0, -50),
    ]


def test_invoice_balance_counts_null_amount_receipts_and_excludes_cancelled(report):
    payments = receipts(
        (9, "2025-06-02", "120", 1),
        (1, "TBD", "n/a", 1),
        (1, None, "7", 1, " CANCELLED"),
    )
    assert report(
        "invoice_balance",
        **make_invoice_tables((1, None, "100"), (1, None, "1,000")),
        **payments,
    ) == [
        (1, 1, 100, 120, -20, 2, datetime(2025, 6, 2), None),
        (2, 1, 0, 0, 0, 0, None, None),
    ]


def test_ledger_orders_invoices_before_same_day_receipts(report):
    payments = receipts(
        (1, "2025-05-01 00:00:01", "30"), (1, "2025-04-01", "5"), (1, "2025-04-01", "?")
    )
    invoices = make_invoice_tables((None, "2025-05-01", "1"), (1, "2025-05-01", "100"))
    assert report("tenant_ledger", **invoices, **payments) == [
        (1, 1, APRIL_1, "receipt", 2, -5, -5),
        (1, 2, MAY_1, "invoice", 2, 100, 95),
        (1, 3, MAY_1, "receipt", 1, -30, 65),
    ]


def test_exact_payment_is_allocated_to_one_invoice(report):
    invoices = make_invoice_tables((1, "2025-05-01", "50"), (1, "2025-04-01", "100"))
    payments = receipts(
        (1, "2025-01-01", "100", 1), (1, "2025-01-01", "70"), (1, "2024-01-01", "-9")
    )
    assert report("oldest_first_allocation", **invoices, **payments) == [
        (1, 2, 1, 100),
        (2, None, 1, 20),
        (2, 1, 1, 50),
    ]


def test_top_debtors_breaks_ties_by_id_and_computes_share_over_all_debtors(report):
    invoices = make_invoice_tables(
        *((n, None, "30" if n == 6 else "10") for n in range(1, 7))
    )
    tenants = rows("apartmentid", *[(1,)] * 6)
    assert report(
        "top_debtors_per_building",
        **invoices,
        **{**BUILDING_7_TABLES, "tenants": tenants},
    ) == [
        (7, 1, 6, 30, 0.375),
        *((7, n + 1, n, 10, 0.125) for n in range(1, 5)),
    ]


def test_payment_in_last_second_of_due_date_is_on_time(report):
    invoices = make_invoice_tables(
        *((1, f"2025-{month:02}-28", "10") for month in range(1, 5)),
        (1, str(TODAY), "1"),
    )
    payments = receipts(
        (1, "2025-03-28 23:59:59", "10", 3), (1, "2025-04-29 00:00:00", "10", 4)
    )
    assert report("late_payment_streaks", **invoices, **payments) == [(1, 4, 3, 2, 1)]


def test_billing_completeness_expects_invoice_for_one_occupied_day(report):
    invoices = make_invoice_tables(
        (1, "2025-03-01", "1"), (1, "2025-05-01", "1"), (1, "2025-05-31", "1")
    )
    tenants = rows("tenancyfrom tenancyto", ("2025-04-30", "2025-05-01"))
    assert report("billing_completeness", **invoices, tenants=tenants) == [
        (1, APRIL_1, 0, "missing"),
        (1, MAY_1, 2, "multiple"),
    ]


def test_collection_rate_is_null_when_nothing_is_billed(report):
    invoices = make_invoice_tables((1, "2025-04-30", "100"), (9, "2025-04-01", "8"))
    payments = receipts((1, "2025-04-30 23:00:00", "25"), (1, "2025-06-01", "80"))
    assert report(
        "building_monthly_collections", **invoices, **payments, **BUILDING_7_TABLES
    ) == [
        (None, APRIL_1, None, 8, 0, 0.0, 8),
        (7, APRIL_1, None, 100, 25, 0.25, 75),
        (7, JUNE_1, None, 0, 80, None, -5),
    ]


def test_billing_groups_unnamed_items_as_other_and_undated_as_null_month(report):
    headers = rows("invoicedate", ("2025-06-09",), ("31/06/2025",))
    items = rows(
        "invoiceid item amount",
        (1, " RENT", "9"),
        (1, None, "-2"),
        (2, "Water", "4"),
        (3, "Rent", "1"),
    )
    assert report("billing_by_item", invoices=headers, invoice_items=items) == [
        (None, 1, 0, 0, 4, 0, 0, 4),
        (JUNE_1, 1, 9, 0, 0, 0, -2, 7),
    ]


def test_rent_roll_distinguishes_null_building_from_grand_total(report):
    apartments = rows(
        "buildingid apartmenttypeid monthlyrent",
        (7, 1, "0"),
        (7, 1, "9"),
        (None, None, "n/a"),
    )
    assert report("rent_roll", apartments=apartments) == [
        ("building", None, None, 1, 0, 0, 0, None),
        ("building", 7, None, 2, 2, 9, 0, 4.5),
        ("total", None, None, 3, 2, 9, 0, 4.5),
        ("type", None, None, 1, 0, 0, 0, None),
        ("type", 7, 1, 2, 2, 9, 0, 4.5),
    ]


def test_occupancy_is_measured_at_month_end(report):
    tenants = rows(
        "apartmentid tenancyfrom tenancyto",
        (1, "2025-04-30", "2025-05-30"),
        *[(1, "2025-06-30")] * 2,
    )
    apartments = rows("buildingid monthlyrent", (7, "10"), (7, "1"))
    assert report("monthly_occupancy", tenants=tenants, apartments=apartments) == [
        (7, APRIL_1, 2, 1, 0.5, 1),
        (7, MAY_1, 2, 0, 0.0, 11),
        (7, JUNE_1, 2, 1, 0.5, 1),
    ]


def test_contiguous_tenancies_have_no_vacancy(report):
    periods = [
        ("01-01", "03-31"),
        ("02-01", "02-02"),
        ("04-01", "04-30"),
        ("05-02", "06-29"),
    ]
    tenants = rows(
        "apartmentid tenancyfrom tenancyto",
        *((1, f"2025-{start}", f"2025-{end}") for start, end in periods),
    )
    assert report("vacancy_spells", tenants=tenants, apartments=[{"id": 1}]) == [
        (1, MAY_1, MAY_1, 1, False),
        (1, TODAY, TODAY, 1, True),
    ]


def test_survival_treats_active_tenancies_as_censored(report):
    periods = [
        ("01-01", "01-01"),
        ("06-30", "07-01"),
        ("06-29", "06-30"),
        ("06-29", "12-31"),
    ]
    tenants = rows(
        "tenancyfrom tenancyto",
        *((f"2025-{start}", f"2025-{end}") for start, end in periods),
    )
    assert report("tenancy_survival", tenants=tenants) == [
        (None, 1, 4, 1, pytest.approx(0.75)),
        (None, 2, 2, 1, pytest.approx(0.375)),
    ]


def test_utility_cost_median_is_interpolated_for_even_count(report):
    bills = rows(
        "tenantid water garbage",
        (1, "0", "5"),
        (1, "1"),
        (1, "2"),
        (1, "12"),
        (9, "0", "?"),
    )
    assert report(
        "utility_cost_by_building", utility_bills=bills, **BUILDING_7_TABLES
    ) == [
        (None, "water", 1, 0, 0.0, None),
        (7, "garbage", 1, 5, 5.0, 0.25),
        (7, "water", 4, 15, 1.5, 0.75),
    ]


def test_daily_statement_totals_keep_null_groups(report):
    line = {
        "transactiondate": "2025-06-01 23:59:59",
        "transactiontype": "Fee",
        "amount": "-1",
    }
    lines = [{"mpesaid": "A", **line}] * 2 + [
        {"mpesaid": "B", **line, "amount": "?", "tenantid": 4}
    ]
    lines.append({"mpesaid": "C", "transactiontype": " "})
    assert report("statement_daily", mpesa_statements=lines) == [
        (None, None, 1, 0, 0),
        (JUNE_1, "fee", 2, -1, 1),
    ]


def test_reconciliation_uses_first_matching_outcome(report):
    lines = [
        {"mpesaid": f"A{n}", "transactiontype": "Payment", "amount": "5"}
        for n in range(1, 6)
    ]
    receipt_rows = [
        ("a2", "2"),
        ("A2", "3"),
        ("A3", "five"),
        ("A4", "5.01"),
        (" a5", "5.00"),
        ("A6", "5"),
        ("none", "5"),
    ]
    receipt_rows = rows(
        "referenceno receiptamount paymentmode",
        *((*row, "Mobile Money") for row in receipt_rows),
    )
    result = report(
        "statement_receipt_reconciliation",
        mpesa_statements=lines,
        receipts=receipt_rows,
    )
    outcomes = (
        "statement_only repeated unreadable amount_differs matched receipt_only".split()
    )
    assert [(row[0], row[-1]) for row in result] == [
        (f"a{n}", o) for n, o in enumerate(outcomes, 1)
    ]


def test_duplicate_receipts_do_not_treat_null_tenancy_ids_as_equal(report):
    receipt_rows = rows(
        "referenceno receiptamount", ("A1", "8000"), ("a1 ", "8000.00"), ("A1", "80")
    )
    assert report("double_captured_receipts", receipts=receipt_rows * 2) == [
        (2, 1, "a1", 8000, False)
    ]


def test_receipt_number_gaps_compares_numerically_and_includes_cancelled(report):
    receipt_rows = rows(
        "receiptno status",
        ("R-008",),
        ("r-9", "Cancelled"),
        (" R-12",),
        ("R-12",),
        ("R-10x",),
        ("S-1",),
    )
    assert report("receipt_number_gaps", receipts=receipt_rows) == [("R", 10, 11, 2)]


def test_credit_balance_does_not_increase_refund(report):
    exits = rows(
        "tenancyid depositpayable charges netrefundable",
        (1, "9", "2", "7.00"),
        (2, "9", "2", "9"),
        (None, "9"),
    )
    tables = {
        **make_invoice_tables((1, None, "10")),
        **receipts((2, None, "4"), (None, None, "1")),
    }
    assert report("exit_settlement_check", exits=exits, **tables) == [
        (1, 1, 7, 7, "ok", 10, -3),
        (2, 2, 9, 7, "mismatch", -4, 7),
        (3, None, None, None, "unknown", 0, None),
    ]


def test_leading_zeros_are_significant_in_meter_numbers(report):
    apartments = rows(
        "electricitymeterno watermeterno buildingid",
        ("m1", " ", 7),
        ("M1 ", " "),
        ("01", "m1"),
        ("1",),
    )
    assert report("shared_meters", apartments=apartments) == [
        ("electricity", "m1", 2, 1, [1, 2])
    ]


def test_tenancy_starting_on_previous_end_date_overlaps_by_one_day(report):
    periods = [
        ("2025-04-01", "2025-05-01"),
        ("2025-05-01", None),
        ("2025-06-01", "TBD"),
    ]
    tenants = rows(
        "apartmentid tenancyfrom tenancyto", *((9, *period) for period in periods)
    )
    assert report("tenancy_overlaps", tenants=tenants) == [
        (1, 2, 9, MAY_1, MAY_1, 1),
        (2, 3, 9, JUNE_1, None, None),
    ]


def test_invoice_copy_mismatches_flags_missing_leading_zero_and_ignores_case(report):
    invoices = rows(
        "apartmentid apartmentno", (1, "7a"), (1, " 07A"), (1, " "), (2, "x")
    )
    apartments = rows("apartmentnumber", ("07a",))
    result = report("invoice_copy_mismatches", invoices=invoices, apartments=apartments)
    assert result == [(1, "apartmentno", "7a", "07a")]


def test_account_summary_has_no_join_fan_out(report):
    tables = {
        **make_invoice_tables((1, None, "10"), (1, None, "20")),
        **receipts((1, "2025-05-01", "4"), (1, None, "?")),
        "utility_bills": rows("tenantid water garbage", (1, "1"), (1, "?", "2")),
        "tenancy_documents": rows("tenantid", (1,), (1,), (9,)),
    }
    assert report(
        "tenant_account_summary", tenants=[{"id": 1}, {"id": 2}], **tables
    ) == [
        (1, 2, 30, 2, 4, datetime(2025, 5, 1), 26, 3, None, 2),
        (2, 0, 0, 0, 0, None, 0, 0, None, 0),
    ]


def test_water_bill_at_exactly_three_times_baseline_is_not_an_outlier(report):
    bills = rows(
        "tenantid water", *((1, amount) for amount in ("10", "10", "99", "30", "61"))
    )
    assert report("water_bill_outliers", utility_bills=bills) == [
        (5, 1, 61, 20.0, 3.05)
    ]


def test_receipt_match_breaks_ties_by_earlier_statement_line(report):
    timestamps = {"A1": "2025-06-03", "B1": "2025-06-01", "C1": "2025-06-03 00:00:01"}
    defaults = {"tenantid": 1, "amount": "5", "transactiontype": "Payment"}
    lines = [
        {"mpesaid": code, "transactiondate": ts, **defaults}
        for code, ts in timestamps.items()
    ]
    columns = "tenancyid transactiondate receiptamount paymentmode"
    receipt_rows = rows(
        columns,
        *(
            (tenancy_id, "2025-06-02", "5.00", "Mobile money")
            for tenancy_id in (1, None)
        ),
    )
    assert report(
        "unreferenced_receipt_match", mpesa_statements=lines, receipts=receipt_rows
    ) == [
        (1, "B1", datetime(2025, 6, 1), 2),
        (2, None, None, 0),
    ]


def test_audit_sampling_point_on_boundary_selects_earlier_receipt(report):
    receipt_rows = rows(
        "receiptamount", ("250000",), ("0.01",), ("-5",), ("999999.99",)
    )
    sample = report("receipt_audit_sample", receipts=receipt_rows)
    assert sample == [(1, 250_000, 250_000, 1), (4, Decimal("999999.99"), 1_250_000, 2)]


def test_unparseable_tenancy_dates_become_null_and_are_recorded_as_rejects(
    spark, tmp_path, warehouse
):
    tenants = rows("tenancyfrom tenancyto", (" 2025-04-01T08:00:00", "2025-02-30")) * 2
    dim_tenants_df = dim_tenants_load(
        spark, write_store(tmp_path, tenants=tenants), warehouse
    )
    assert collect_sorted_rows(dim_tenants_df, "tenancy_from", "tenancy_to") == [
        (APRIL_1, None)
    ]
    rejects = collect_sorted_rows(warehouse.read("dim_tenants_rejects"))
    assert rejects == [("tenants", "1", "tenancyto", "date", "2025-02-30")]


def test_typed_tables_cast_valid_values_and_reject_invalid_ones(
    spark, tmp_path, warehouse
):
    apartments = rows(
        "floorno monthlyrent deposit", ("-1", " 8000.5", " "), ("1.0", "1.005", None)
    )
    rejects_df = typed_rejects(
        spark, write_store(tmp_path, apartments=apartments), warehouse
    )
    typed_rows = collect_sorted_rows(
        warehouse.read("typed_apartments"), "id", "floor", "monthly_rent", "deposit"
    )
    assert typed_rows == [(1, -1, Decimal("8000.50"), None), (2, None, None, None)]
    assert collect_sorted_rows(rejects_df, "row_key", "column_name", "raw_value") == [
        ("1", "deposit", " "),
        ("2", "floorno", "1.0"),
        ("2", "monthlyrent", "1.005"),
    ]


def test_collection_curve_caps_overpayments_and_is_null_for_incomplete_horizons(report):
    invoices = make_invoice_tables((1, "2025-04-01", "100"), (1, "2025-05-01", "100"))
    payments = receipts(
        (1, "2025-04-01 23:59:59", "25", 1),
        (1, "2025-05-01", "25", 1),
        (1, "2025-05-02", "80", 1),
    )
    assert report("collection_curves", **invoices, **payments) == [
        (APRIL_1, 1, 100, 0.25, 0.5, 1, 1),
        (MAY_1, 1, 100, 0, 0, 0, None),
    ]


def test_refund_is_overdue_after_thirty_days(report):
    exits = rows(
        "tenancyid effectivedate netrefundable datepaid",
        (1, "2025-05-31", "1"),
        (1, "2025-05-30", "2"),
        (1, "2025-07-01", "4"),
        (1, "2025-01-01", "8", "2025-01-02"),
        (1, "2025-01-01", "-16"),
        (None, "2025-06-30", "32"),
    )
    assert report("deposit_refunds_due", **BUILDING_7_TABLES, exits=exits) == [
        (None, 1, 32, 0, 0, 0),
        (7, 2, 3, 1, 2, 31),
    ]
