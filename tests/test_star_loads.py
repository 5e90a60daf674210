"""Tests for the three star schema load modes: full refresh, snapshot append and resumable load."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from rentmart.catalog import SOURCES, SNAPSHOT_TS_COLUMN
from rentmart.cli import main
from rentmart.plans.dated import (
    append_all_snapshots,
    append_snapshot,
    compute_snapshot_totals,
)
from rentmart.plans.refresh import refresh_star
from rentmart.plans.resume import LoadStopped, load_star, get_release
from rentmart.plans.star import SNAPSHOT_TARGETS
from rentmart.plans.tables import fact_exits_load
from rentmart.plans.verification import find_star_discrepancies
from rentmart.runtime.scratch import SHARED_FOLDER_SETTING
from rentmart.sinks.releases import PublishedTables
from rentmart.sinks.warehouse import FolderWarehouse, TableLayoutError
from rentmart.sources.headers import ExtractError
from rentmart.sources.landing import ingest_folder
from rentmart.sources.store import ExtractStore
from tests.support.comparison import get_file_mtimes, collect_sorted_rows
from tests.support.sessions import settings
from tests.support.stores import JUNE, MAY, write_csv, write_csv_folder, write_store

# The tenant record is synthetic test data.
EXTRACTS = {
    "apartment_types": [{"id": 1, "description": "Studio"}] * 2,
    "buildings": [{"id": 1, "buildingnumber": "007"}],
    "apartments": [
        {"id": 1, "buildingid": 1, "apartmenttypeid": 1, "monthlyrent": "8000"},
        {"id": 2, "buildingid": 9, "apartmenttypeid": 9, "monthlyrent": "8,000"},
    ],
    "tenants": [
        {"id": 1, "firstname": "Ann", "tenancyfrom": "2025-01-01", "tenancyto": "TBD"}
    ],
    "invoices": [{"id": 1, "status": "Issued"}, {"id": 2, "status": "Cancelled"}],
    "invoice_items": [{"id": 1, "invoiceid": 1, "amount": "n/a"}] * 2,
    "receipts": [
        {"id": 1, "invoiceid": 1, "receiptamount": "10", "paymentmode": "Cash"},
        {"id": 2, "invoiceid": 1, "receiptamount": "10"},
        {"id": 2, "invoiceid": 1, "receiptamount": "10"},
        {"id": 3, "invoiceid": 9, "receiptamount": "5"},
    ],
    "tenancy_documents": [{"id": 1, "documentdata": "[104, 105]"}],
    "mpesa_statements": [{"mpesaid": "TX1", "amount": "-3"}] * 2,
}
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))


class RecordingWarehouse(FolderWarehouse):
    """Records the order in which table writes complete and can inject a partition write failure."""

    def __init__(self, spark, root: Path, failing: str | None = None) -> None:
        super().__init__(spark, str(root))
        self.written, self._failing = [], failing

    def replace(self, table, df):
        super().replace(table, df)
        self.written.append(table)

    def replace_slice(self, table, df, partition):
        if table == self._failing:
            raise ConnectionError(table)
        super().replace_slice(table, df, partition)
        self.written.append(table)


def test_refresh_overwrites_star_schema(spark, tmp_path):
    warehouse = RecordingWarehouse(spark, tmp_path / "warehouse")
    scratch_mtimes = get_file_mtimes(spark.conf.get(SHARED_FOLDER_SETTING))
    refresh_star(
        spark, write_csv_folder(tmp_path / "old", exits=[{"id": 7}]), warehouse
    )
    totals_df = refresh_star(
        spark, write_csv_folder(tmp_path / "new", **EXTRACTS), warehouse
    )

    assert collect_sorted_rows(totals_df) == [
        ("dim_apartments", 2, 2, 8000),
        ("dim_apartmenttypes", 1, 1, 0),
        ("dim_buildings", 1, 1, 0),
        ("dim_identificationtypes", 0, 0, 0),
        ("dim_mpesastatements", 1, 1, -3),
        ("dim_tenancydocuments", 1, 1, 0),
        ("dim_tenants", 1, 1, 0),
        ("fact_exits", 0, 0, 0),
        ("fact_invoices", 3, 2, 20),
        ("fact_receipts", 3, 3, 25),
        ("fact_utilitybills", 0, 0, 0),
    ]
    invoices = collect_sorted_rows(
        warehouse.read("fact_invoices"), "invoice_id", "Status", "PaidAmount"
    )
    assert invoices == [(1, "Issued", 10), (1, "Issued", 10), (2, "Cancelled", None)]
    apartments = collect_sorted_rows(
        warehouse.read("dim_apartments"), "building_id", "apartmenttype_id"
    )
    assert apartments == [(1, 1), (9, 9)]
    assert collect_sorted_rows(warehouse.read("rejects")) == [
        ("apartments", "2", "monthlyrent", "money", "8,000"),
        ("invoice_items", "1", "amount", "money", "n/a"),
        ("tenants", "1", "tenancyto", "date", "TBD"),
    ]
    assert all(table.startswith("fact_") for table in warehouse.written[-4:])
    assert get_file_mtimes(spark.conf.get(SHARED_FOLDER_SETTING)) == scratch_mtimes


def test_refresh_reports_all_missing_files_and_columns_before_writing(
    spark, tmp_path, warehouse
):
    folder = write_csv_folder(tmp_path / "extracts", without="exits")
    Path(folder, "Buildings.csv").write_text(
        "Id,BuildingName,BuildingNumber,PhysicalAddress\n"
    )
    with pytest.raises(
        ExtractError, match="no column PayBillNumber.*no file exits.csv"
    ):
        refresh_star(spark, folder, warehouse)
    assert not get_file_mtimes(warehouse.root)


def test_refresh_fails_on_malformed_record_before_writing(spark, tmp_path, warehouse):
    folder = write_csv_folder(tmp_path / "extracts")
    with Path(folder, "Receipts.csv").open("a") as receipts_file:
        receipts_file.write("1,RC-1,2025-01-0")
    with pytest.raises(
        ExtractError, match="receipts: a record is broken: too_few_cells"
    ):
        refresh_star(spark, folder, warehouse)
    assert not get_file_mtimes(warehouse.root)


def test_malformed_file_rejects_snapshot_even_if_excluded_from_load(
    spark, tmp_path, warehouse
):
    folder = write_csv_folder(tmp_path / str(MONDAY))
    with Path(folder, "Tenancydocuments.csv").open("a") as documents_file:
        documents_file.write('1,1,"[104, 10')
    rejection_reasons = append_all_snapshots(spark, str(tmp_path), warehouse)
    assert rejection_reasons[MONDAY].startswith(
        "tenancy_documents: a record is broken: too_few_cells"
    )
    assert not get_file_mtimes(warehouse.root)


@pytest.mark.parametrize(
    ("receipts", "complaint"),
    [
        (
            [{"id": 1, "narration": "not loaded"}, {"id": 1}],
            "different records have the key 1",
        ),
        (
            [{"receiptamount": "30"}, {"receiptamount": "40"}],
            "a record is broken: bad_id",
        ),
    ],
)
def test_rejects_conflicting_and_empty_ids(
    spark, tmp_path, warehouse, receipts, complaint
):
    folder = write_csv_folder(tmp_path / "extracts", receipts=receipts)
    with pytest.raises(ExtractError, match=f"receipts: {complaint}"):
        refresh_star(spark, folder, warehouse)
    write_csv(tmp_path / "alone" / "Receipts.csv", SOURCES["receipts"], receipts)
    with pytest.raises(ExtractError, match=f"receipts: {complaint}"):
        ingest_folder(spark, str(tmp_path / "alone"), JUNE, warehouse.root)
    assert not get_file_mtimes(warehouse.root)


@pytest.mark.parametrize("command", ["refresh", "backfill"])
def test_quarantine_accounts_for_every_record(spark, tmp_path, warehouse, command):
    valid_row = {"id": 1, "receiptamount": "10", "narration": 'two\r\nlines, 5" long'}
    conflicting_rows = [
        {"id": 2, "receiptamount": amount} for amount in ("20", "20", "twenty")
    ]
    receipts = [
        valid_row,
        {**valid_row, "id": "01"},
        *conflicting_rows,
        {"id": 3, "receiptamount": "n/a"},
    ]
    folder = write_csv_folder(
        tmp_path / str(MONDAY), receipts=[*receipts, {"id": 3, "invoiceid": "x"}]
    )
    with Path(folder, "Receipts.csv").open("a") as receipts_file:
        receipts_file.write("4,short\n" + "," * 13)

    source = folder if command == "refresh" else str(tmp_path)
    assert main([command, source, warehouse.root, "--quarantine"], spark) == 0
    counts_df = warehouse.read("record_counts").drop("snapshot_date")
    assert collect_sorted_rows(counts_df.filter("records > 0")) == [
        ("receipts", 9, 1, 1, 1, 3, 1, 2)
    ]
    assert [row[0] for row in collect_sorted_rows(warehouse.read("fact_receipts"))] == [
        1,
        3,
    ]
    assert collect_sorted_rows(warehouse.read("rejects"), "raw_value") == [("n/a",)]
    quarantine_df = warehouse.read("quarantine").filter(
        "endswith(source_file, '/Receipts.csv')"
    )
    assert [
        (reason, text.strip(","))
        for reason, text in collect_sorted_rows(quarantine_df, "reason", "record")
    ] == [
        ("bad_id", "3,,,,,,,,,,,,x"),
        *(("conflicting", f"2,,,,,,{amount}") for amount in ("20", "20", "twenty")),
        ("too_few_cells", "4,short"),
        ("too_many_cells", ""),
    ]


def test_publishes_corrected_extract_on_non_default_file_system(spark, tmp_path):
    write_csv_folder(tmp_path / "first", **EXTRACTS)
    write_csv(
        tmp_path / "corrected" / "Buildings.csv", SOURCES["buildings"], [{"id": 8}]
    )
    with settings(
        spark, {"fs.viewfs.mounttable.rentals.link./data": tmp_path.as_uri()}
    ):
        base_uri = "viewfs://rentals/data"
        for extract_dir, building_id in (("first", 1), ("corrected", 8)):
            ingest_folder(spark, f"{base_uri}/{extract_dir}", JUNE, f"{base_uri}/store")
            load_star(spark, f"{base_uri}/store", f"{base_uri}/star")
            published_df = PublishedTables(spark, f"{base_uri}/star").read(
                "dim_buildings"
            )
            assert collect_sorted_rows(published_df, "id") == [(building_id,)]


def test_snapshot_append_is_idempotent_and_rejects_incomplete_dates(
    spark, tmp_path, warehouse
):
    root = tmp_path / "extracts"
    write_csv_folder(root / str(MONDAY), **EXTRACTS)
    write_csv_folder(root / str(TUESDAY), without="tenancy_documents", **EXTRACTS)
    write_csv_folder(
        root / str(WEDNESDAY), without="mpesa_statements", exits=[{"id": 1}]
    )

    rejection_reasons = append_all_snapshots(spark, str(root), warehouse)
    assert [day for day, reason in rejection_reasons.items() if reason] == [TUESDAY]
    mtimes_before = get_file_mtimes(warehouse.root)
    assert append_snapshot(spark, str(root), MONDAY, warehouse.root) == []
    with pytest.raises(TableLayoutError, match="fact_exits holds dated history"):
        fact_exits_load(spark, write_store(tmp_path / "store"), warehouse.root)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    assert collect_sorted_rows(
        compute_snapshot_totals(FolderWarehouse(spark, warehouse.root))
    ) == [
        ("dim_apartments", MONDAY, 2, 8000),
        ("dim_apartmenttypes", MONDAY, 1, 0),
        ("dim_buildings", MONDAY, 1, 0),
        ("dim_tenants", MONDAY, 1, 0),
        ("fact_exits", WEDNESDAY, 1, 0),
        ("fact_invoiceitems", MONDAY, 1, 0),
        ("fact_invoices", MONDAY, 2, 0),
        ("fact_receipts", MONDAY, 3, 25),
    ]
    apartments = collect_sorted_rows(
        warehouse.read("dim_apartments"), "id", "building_id", "apartment_type_id"
    )
    assert apartments == [(1, 1, 1), (2, None, None)]
    assert warehouse.read("rejects").count() == 3
    assert not get_file_mtimes(warehouse.path("dim_tenancydocuments"))


def test_rerun_completes_partially_loaded_snapshot(spark, tmp_path):
    write_csv_folder(tmp_path / str(MONDAY), **EXTRACTS)
    failing_warehouse = RecordingWarehouse(
        spark, tmp_path / "warehouse", failing="fact_receipts"
    )
    with pytest.raises(ConnectionError):
        append_snapshot(
            spark, str(tmp_path), MONDAY, failing_warehouse, with_documents=True
        )

    warehouse = RecordingWarehouse(spark, tmp_path / "warehouse")
    append_snapshot(spark, str(tmp_path), MONDAY, warehouse, with_documents=True)
    expected_tables = [
        "rejects",
        "dim_tenancydocuments",
        *(target.name for target in SNAPSHOT_TARGETS),
    ]
    assert sorted(failing_warehouse.written + warehouse.written) == sorted(
        expected_tables
    )
    assert collect_sorted_rows(
        warehouse.read("dim_tenancydocuments"), "document_data"
    ) == [("[104, 105]",)]


def test_readers_see_previous_release_until_load_completes(spark, tmp_path):
    root = str(tmp_path / "star")
    load_star(
        spark,
        write_store(tmp_path / "may", buildings=[{"id": 5, SNAPSHOT_TS_COLUMN: MAY}]),
        root,
    )
    store = write_store(tmp_path / "june", **EXTRACTS)

    def stop_at_receipts(target):
        if target.name == "fact_receipts":
            raise LoadStopped

    with pytest.raises(LoadStopped):
        load_star(spark, store, root, stop_at_receipts, facts_at_once=1)
    assert collect_sorted_rows(
        PublishedTables(spark, root).read("dim_buildings"), "id"
    ) == [(5,)]
    dimension_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(root).items()
        if "dim_" in str(path)
    }

    attempts = load_star(spark, store, root)
    retried_tables = [table for table, attempt in attempts.items() if attempt == 2]
    assert retried_tables == ["fact_invoiceitems", "fact_receipts", "fact_utilitybills"]
    assert dimension_mtimes.items() <= get_file_mtimes(root).items()
    published = PublishedTables(spark, root)
    assert collect_sorted_rows(published.read("dim_buildings"), "id") == [(1,)]
    assert collect_sorted_rows(published.read("fact_receipts"), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_verification_reports_each_mismatched_row(spark, tmp_path):
    store = write_store(tmp_path / "loaded", **EXTRACTS)
    root = str(tmp_path / "star")
    assert main(["load", store, root], spark) == 0
    assert main(["verify", store, root], spark) == 0

    tables = get_release(ExtractStore(spark, store), root).tables
    tables.read("dim_buildings").write.mode("append").parquet(
        tables.content_path("dim_buildings")
    )
    first, second, *_ = EXTRACTS["receipts"]
    receipts = [
        {**first, "receiptamount": "10.00"},
        {**second, "receiptamount": "11"},
        {"id": 4},
    ]
    updated_store = write_store(
        tmp_path / "newer", **{**EXTRACTS, "receipts": receipts}
    )

    assert collect_sorted_rows(find_star_discrepancies(spark, updated_store, root)) == [
        ("dim_buildings", 1, "repeated"),
        ("fact_receipts", 2, "altered"),
        ("fact_receipts", 3, "extra"),
        ("fact_receipts", 4, "missing"),
    ]
    assert main(["verify", updated_store, root], spark) == 1
