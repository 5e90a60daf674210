"""Tests for the CLI and multi-job runs."""

from __future__ import annotations

import hashlib

import pytest

from rentmart.catalog import FEED_SOURCE, SOURCES
from rentmart.cli import SALT_ENV_VAR, main
from rentmart.expected import build_expected_sql
from rentmart.jobs import (
    LOADS,
    MONTH_END_REPORTS,
    REPORTS,
    run_month_end_reports,
    run_jobs,
)
from rentmart.sources.stamped import format_timestamped_name
from rentmart.streaming.extracts import LatestRows
from rentmart.streaming.matching import ReceiptedPayments
from rentmart.streaming.totals import BuildingCollections, TenantTotals
from tests.support.comparison import (
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)
from tests.support.stores import (
    MAY,
    write_csv,
    write_csv_folder,
    write_rows,
    write_store,
)


@pytest.fixture
def rentmart(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_smoke_prints_squares(rentmart, capsys):
    assert rentmart("smoke") == 0
    assert capsys.readouterr().out == "[1, 4, 9, 16, 25]\n"


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == {*LOADS, *REPORTS}


def test_invalid_extracts_return_nonzero_exit_code(
    rentmart, tmp_path, warehouse, caplog
):
    write_csv_folder(tmp_path / "2025-06-02", without="exits")
    assert rentmart("refresh", tmp_path / "2025-06-02", warehouse.root) == 1
    assert rentmart("append", tmp_path, warehouse.root, "--date", "2025-06-02") == 1
    assert rentmart("backfill", tmp_path, warehouse.root) == 1
    assert caplog.text.count("no file exits.csv") == 3


def test_purge_defaults_to_dry_run(rentmart, tmp_path):
    expired_tenant = {
        "id": 1,
        "firstname": "A",
        "tenancyfrom": "2020-01-01",
        "tenancyto": "2021-01-01",
    }
    store = write_store(tmp_path, tenants=[expired_tenant])
    mtimes_before = get_file_mtimes(store)
    assert rentmart("purge", store) == 0
    assert get_file_mtimes(store) == mtimes_before


def test_pseudonymize_reads_salt_from_environment(
    rentmart, tmp_path, warehouse, monkeypatch
):
    store = write_store(tmp_path / "store", tenants=[{"id": 1, "phonenumber": "0"}])
    # Dummy salt for testing only.
    monkeypatch.setenv(SALT_ENV_VAR, "pepper")
    assert rentmart("pseudonymize", store, warehouse.root) == 0
    hashes = collect_sorted_rows(
        warehouse.read("dim_tenants_pseudonymized"), "phone_hash"
    )
    assert hashes == [(hashlib.sha256(b"pepper0").hexdigest(),)]


def test_feed_streams_stop_after_processing_available_data(spark, rentmart, tmp_path):
    input_dir = tmp_path / "inbox"
    receipts_dir = tmp_path / "receipts"
    totals_dir, matches_dir, weekly_dir = (
        str(tmp_path / name) for name in ("totals", "matches", "weeks")
    )
    date_field = {"transactiondate": "2025-06-01"}
    payment = {
        "mpesaid": "A1",
        "tenantid": 4,
        "amount": "10",
        "transactiontype": "Payment",
        **date_field,
    }
    write_rows(input_dir / "lines.parquet", FEED_SOURCE, [payment] * 2)
    write_rows(
        receipts_dir / "a.parquet",
        SOURCES["receipts"],
        [{"id": 9, "referenceno": "a1", **date_field}],
    )
    tenants = [{"id": 4, "apartmentid": 5}]
    apartments = [{"id": 5, "buildingid": 6}]
    store = write_store(tmp_path / "store", tenants=tenants, apartments=apartments)

    assert rentmart("watch-feed", input_dir, totals_dir, "--keep", "tenants") == 0
    assert rentmart("watch-receipts", input_dir, receipts_dir, matches_dir) == 0
    assert rentmart("watch-buildings", input_dir, store, weekly_dir) == 0
    assert collect_sorted_rows(
        TenantTotals(spark, totals_dir).read(), "tenant_id", "net_total"
    ) == [(4, 10)]
    assert collect_sorted_rows(
        ReceiptedPayments(spark, matches_dir).read(), "receipt_id"
    ) == [(9,)]
    collections_df = BuildingCollections(spark, weekly_dir, spark.range(0)).read()
    assert collect_sorted_rows(collections_df, "building_id", "total") == [(6, 10)] * 7


def test_extract_stream_stops_after_processing_available_data(
    spark, rentmart, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "latest")
    exits = SOURCES["exits"]
    write_csv(
        input_dir / format_timestamped_name(MAY, "Exits"),
        exits,
        [{"id": 1, "netrefundable": "5"}],
        "\r\n",
    )
    options = ("--table", "exits", "--keep", "latest")
    assert rentmart("watch-extracts", input_dir, output_dir, *options) == 0
    assert collect_sorted_rows(
        LatestRows(spark, output_dir, exits).read(), "id", "net_refundable"
    ) == [(1, 5)]


def test_reports_sharing_a_store_match_reference_sql(spark, awkward_store, warehouse):
    row_counts = dict(
        collect_sorted_rows(run_month_end_reports(spark, awkward_store, warehouse))
    )
    for name in MONTH_END_REPORTS:
        expected = run_sql(awkward_store, build_expected_sql(f"finance/{name}"))
        assert_same_table(warehouse.read(name).toArrow(), expected)
        assert row_counts[name] == expected.num_rows


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["rent_roll", "rent_role"], "no job rent_role"),
        (["fact_invoices_load", "fact_invoice_payments_load"], "the same table"),
    ],
)
def test_invalid_job_list_fails_before_any_job_runs(
    spark, sample_store, warehouse, names, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_jobs(spark, sample_store, warehouse, names)
    assert not get_file_mtimes(warehouse.root)
