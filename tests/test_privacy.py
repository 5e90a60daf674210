"""Tests for pseudonymization and PII erasure. The personal data and the salt are fictitious."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rentmart.catalog import SNAPSHOT_TS_COLUMN
from rentmart.privacy.pseudonyms import pseudonymize, tenant_pseudonymize
from rentmart.privacy.retention import ERASURE_RULES, purge_store
from rentmart.sources.store import ExtractStore
from tests.support.comparison import (
    get_file_mtimes,
    get_final_plan,
    collect_sorted_rows,
)
from tests.support.stores import JUNE, MAY, write_store

SALT = "made-up-salt"
# As of the report date (30 June 2025), tenancy 1 ended 366 days ago and tenancy 2 exactly 365.
TABLES = {
    "tenants": [
        {
            "id": 1,
            "firstname": "ERASE",
            "tenancyfrom": "2020-01-01",
            SNAPSHOT_TS_COLUMN: MAY,
        },
        {
            "id": 1,
            "phonenumber": "ERASE",
            "tenancyfrom": "2020-01-01",
            "tenancyto": "2024-06-29",
        },
        {
            "id": 2,
            "firstname": "Ann",
            "tenancyfrom": "2020-01-01",
            "tenancyto": "2024-06-30",
        },
    ],
    "receipts": [
        {"id": 1, "tenancyid": 1, "idnumber": "ERASE", "receiptamount": "10"},
        {"id": 1, "tenancyid": 1, "idnumber": "ERASE", "receiptamount": "10"},
        {"id": 2, "idnumber": "A2", "receiptamount": "20"},
    ],
    "tenancy_documents": [
        {"id": 1, "tenantid": 1, "documentdata": "ERASE", SNAPSHOT_TS_COLUMN: MAY},
        {"id": 1, "tenantid": 1, "documentdata": "ERASE"},
        {"id": 2, "tenantid": 2, "documentdata": "[]"},
    ],
}


def read_parquet_as_text(folder: str) -> str:
    """Return the rows of all Parquet files under ``folder``, including hidden ones, as a string."""
    files = (path for path in get_file_mtimes(folder) if path.suffix == ".parquet")
    return str([pq.ParquetFile(path).read().to_pylist() for path in files])


def test_purge_erases_expired_pii_and_preserves_amounts(spark, tmp_path):
    source = ExtractStore(spark, write_store(tmp_path / "source", **TABLES))
    store = ExtractStore(spark, str(tmp_path / "store"))
    for rule in ERASURE_RULES:
        store.put(rule.table, source.raw(rule.table))
    assert "ERASE" in read_parquet_as_text(store.folder)

    assert collect_sorted_rows(purge_store(spark, store.folder)) == [
        ("receipts", JUNE, 3, 2, 3, 1),
        ("tenancy_documents", MAY, 1, 1, 0, 0),
        ("tenancy_documents", JUNE, 2, 1, 1, 1),
        ("tenants", MAY, 1, 1, 1, 0),
        ("tenants", JUNE, 2, 1, 2, 0),
    ]
    assert "ERASE" not in read_parquet_as_text(store.folder)
    assert "Ann" in read_parquet_as_text(store.folder)
    assert collect_sorted_rows(store.raw("receipts"), "receiptamount") == [
        ("10",),
        ("10",),
        ("20",),
    ]

    mtimes_after_purge = get_file_mtimes(store.folder)
    purge_store(spark, store.folder)
    assert get_file_mtimes(store.folder) == mtimes_after_purge


def test_pseudonymization_does_not_leak_pii_or_salt(spark, tmp_path, warehouse):
    store = ExtractStore(spark, write_store(tmp_path / "store", **TABLES))
    pseudonymized_df = tenant_pseudonymize(spark, store, warehouse, SALT)
    assert pseudonymized_df.filter("phone_hash IS NOT NULL").count() == 1
    assert not any(
        text in read_parquet_as_text(warehouse.root)
        for text in ("ERASE", "erase", "Ann", SALT)
    )
    assert SALT not in get_final_plan(pseudonymize(store.current("tenants"), SALT))


def test_rejects_public_salt_for_persisted_table(spark, sample_store, warehouse):
    with pytest.raises(ValueError, match="secret salt"):
        tenant_pseudonymize(spark, sample_store, warehouse)
