"""Registry and parallel runner for the jobs that read from an extract store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentmart.documents import contents
from rentmart.finance import audit, balances, billing, ledger, provisions
from rentmart.history import changes, hindsight, inferred, upsert, validity
from rentmart.identity import linkage, persons
from rentmart.lettings import occupancy, rents, utilities
from rentmart.models import (
    anomalies,
    exit_risk,
    forecast,
    late_payment,
    rent_estimate,
    segments,
)
from rentmart.operators.frames import union_by_name
from rentmart.payments import estimates, reconciliation, statement
from rentmart.plans import calendar, slices, smoke, tables
from rentmart.quality import cells, fitness, keys, masters
from rentmart.runtime.parallel import parallel_map
from rentmart.runtime.scratch import scratch_scope
from rentmart.sinks.warehouse import WarehouseLocation, Warehouse, open_warehouse
from rentmart.sources.store import ExtractStore, SharedStore

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Jobs that take a session and a store and return a DataFrame without writing any tables.
REPORTS = _index_by_name(
    smoke.smoke_map_square,
    fitness.extract_fitness,
    cells.null_profile,
    keys.fk_orphans,
    keys.key_duplicates,
    masters.shared_meters,
    masters.shared_meter_units,
    masters.tenancy_overlaps,
    masters.double_let_spells,
    masters.invoice_copy_mismatches,
    changes.tenant_latest_version,
    changes.invoice_snapshot_diff,
    changes.tenant_field_changes,
    changes.extract_change_summary,
    hindsight.invoice_rent_as_of,
    hindsight.closed_month_restatement,
    balances.invoice_balance,
    balances.arrears_aging,
    balances.top_debtors_per_building,
    balances.exit_settlement_check,
    balances.tenant_account_summary,
    billing.building_monthly_collections,
    billing.billing_by_item,
    billing.billing_completeness,
    ledger.tenant_ledger,
    ledger.oldest_first_allocation,
    ledger.late_payment_streaks,
    ledger.arrears_interest_accrual,
    provisions.collection_curves,
    provisions.deposit_refunds_due,
    audit.double_captured_receipts,
    audit.receipt_number_gaps,
    audit.receipt_audit_sample,
    rents.rent_roll,
    occupancy.monthly_occupancy,
    occupancy.vacancy_spells,
    occupancy.tenancy_survival,
    utilities.utility_cost_by_building,
    utilities.water_bill_outliers,
    statement.statement_daily,
    reconciliation.statement_receipt_reconciliation,
    reconciliation.unreferenced_receipt_match,
    estimates.approx_receipt_quantiles,
    contents.document_duplicates,
    persons.tenant_identity_clusters,
    persons.similar_tenant_names,
    persons.name_spelling_suggestions,
)

# Jobs that also take a warehouse and write their own tables to it.
LOADS = _index_by_name(
    tables.dim_tenants_load,
    tables.dim_tenants_described,
    tables.dim_apartments_load,
    tables.dim_apartments_described,
    tables.dim_buildings_load,
    tables.dim_lookups_load,
    tables.dim_documents_load,
    calendar.dim_calendar_load,
    tables.fact_statements_load,
    tables.fact_invoice_payments_load,
    tables.fact_invoices_load,
    tables.fact_receipts_load,
    tables.fact_utility_bills_load,
    tables.fact_exits_load,
    tables.fact_invoice_items_load,
    slices.snapshot_partition_reload,
    cells.typed_rejects,
    upsert.receipts_upsert,
    validity.apartment_version_history,
    inferred.inferred_tenant_members,
    contents.document_decode,
    contents.document_payload_chunks,
    estimates.approx_distinct_payers,
    linkage.tenant_record_linkage,
    late_payment.late_payment_model,
    rent_estimate.rent_estimate_model,
    exit_risk.exit_risk_model,
    segments.tenant_payment_segments,
    forecast.collections_forecast,
    anomalies.receipt_anomaly_scores,
)

# Loads that write the same table in different forms, and so cannot share a warehouse.
_CONFLICTING_LOADS = (
    {"fact_invoices_load", "fact_invoice_payments_load"},
    {"fact_invoice_items_load", "snapshot_partition_reload"},
)

MONTH_END_REPORTS = (
    "arrears_aging",
    "billing_by_item",
    "building_monthly_collections",
    "collection_curves",
    "top_debtors_per_building",
)


def run_jobs(
    spark: SparkSession,
    store_path: str,
    warehouse: Warehouse | str,
    job_names: Sequence[str],
) -> None:
    """Run jobs in parallel, writing each report to a table named after its job.

    Multiple jobs share a cached store, so the current rows are cast and deduplicated only once.
    """
    job_names = list(dict.fromkeys(job_names))
    if unknown_jobs := [
        name for name in job_names if name not in REPORTS and name not in LOADS
    ]:
        raise ValueError(f"there is no job {', '.join(unknown_jobs)}")
    for conflicting_jobs in _CONFLICTING_LOADS:
        if conflicting_jobs <= set(job_names):
            raise ValueError(
                f"{' and '.join(sorted(conflicting_jobs))} write the same table"
            )
    warehouse = open_warehouse(spark, warehouse)

    with scratch_scope(spark):
        store = (SharedStore if len(job_names) > 1 else ExtractStore)(spark, store_path)
        parallel_map(spark, lambda name: _run_job(name, store, warehouse), job_names)


def run_month_end_reports(
    spark: SparkSession, store_path: str, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Write the month-end reports from one read of the source data and return their row counts."""
    warehouse = open_warehouse(spark, warehouse)
    run_jobs(spark, store_path, warehouse, MONTH_END_REPORTS)
    return union_by_name(
        warehouse.read(name).selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in MONTH_END_REPORTS
    )


def _run_job(name: str, store: ExtractStore, warehouse: Warehouse) -> None:
    spark = store.spark
    spark.sparkContext.setJobDescription(name)
    with scratch_scope(spark):
        if name in LOADS:
            LOADS[name](spark, store, warehouse)
        else:
            warehouse.replace(name, REPORTS[name](spark, store))
