"""Star schema table definitions for the two warehouse layouts.

The *full refresh* layout is overwritten on every run and keeps the legacy column names that its
reports use. The *snapshot* layout gains one partition per day and uses snake_case names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentmart.plans.joins import SourceReader, invoice_payments, resolved_apartments


@dataclass(frozen=True)
class TargetTable:
    """A warehouse table definition: its source and the columns used for control totals.

    Rows come from ``join`` if set, or else from the typed ``source``. ``columns`` selects columns
    and maps them to their stored names. By default, all columns except ``without`` are kept.
    """

    name: str
    source: str
    key: str = "id"
    amount: str | None = None
    columns: Mapping[str, str] | None = None
    without: tuple[str, ...] = ()
    join: Callable[[SourceReader], DataFrame] | None = None

    @property
    def is_dimension(self) -> bool:
        return self.name.startswith("dim_")

    def keeps(self, column: str) -> bool:
        """Return whether this table stores the given typed source column."""
        return (
            column not in self.without
            if self.columns is None
            else column in self.columns
        )

    def build(self, sources: SourceReader) -> DataFrame:
        df = self.join(sources) if self.join else sources(self.source)
        if self.columns is None:
            return df.drop(*self.without)
        return df.selectExpr(
            *(f"{name} AS {alias}" for name, alias in self.columns.items())
        )


# Full refresh tables. Table and column names are spelled as downstream consumers expect them.
FULL_REFRESH_TARGETS = (
    TargetTable(
        "dim_tenants",
        "tenants",
        key="tenant_id",
        columns={
            "id": "tenant_id",
            "first_name": "Firstname",
            "other_name": "Othername",
            "gender": "Gender",
            "phone_number": "Phonenumber",
            "email_address": "Emailaddress",
            "identification_type_id": "Identificationtypeid",
            "identification_number": "Identificationnumber",
            "employer": "Employer",
            "job_description": "Jobdescription",
            "next_of_kin_name": "Nextofkinname",
            "next_of_kin_phone": "Nextofkinphone",
            "next_of_kin_email": "Nextofkinemail",
            "apartment_id": "Apartmentid",
            "tenancy_from": "tenancy_from",
            "tenancy_to": "tenancy_to",
            "status": "Status",
            "tenancy_no": "tenancyNo",
        },
    ),
    TargetTable(
        "dim_apartments",
        "apartments",
        key="apartment_id",
        amount="Monthlyrent",
        columns={
            "id": "apartment_id",
            "building_id": "building_id",
            "floor": "Floor",
            "apartment_number": "apartmentNumber",
            "apartment_type_id": "apartmenttype_id",
            "monthly_rent": "Monthlyrent",
            "deposit": "Deposit",
            "electricity_meter_no": "Electricitymeterno",
            "water_meter_no": "Watermeterno",
        },
    ),
    TargetTable(
        "dim_buildings",
        "buildings",
        key="building_id",
        columns={
            "id": "building_id",
            "building_name": "Buildingname",
            "building_number": "Buildingnumber",
            "physical_address": "Physicaladdress",
            "paybill_number": "Paybillnumber",
        },
    ),
    TargetTable(
        "dim_apartmenttypes",
        "apartment_types",
        key="apartmenttype_id",
        columns={"id": "apartmenttype_id", "description": "Description"},
    ),
    TargetTable(
        "dim_identificationtypes",
        "identification_types",
        key="identification_type_id",
        columns={"id": "identification_type_id", "description": "Description"},
    ),
    TargetTable(
        "dim_mpesastatements",
        "mpesa_statements",
        key="MpesaId",
        amount="amount",
        columns={
            "mpesa_id": "MpesaId",
            "transaction_date": "TransactionDate",
            "amount": "amount",
            "transaction_type": "transactionType",
            "tenant_id": "tenantid",
        },
    ),
    TargetTable(
        "dim_tenancydocuments",
        "tenancy_documents",
        key="document_id",
        columns={
            "id": "document_id",
            "tenant_id": "tenantId",
            "document_data": "documentData",
            "filename": "Filename",
            "filetype": "Filetype",
        },
    ),
    TargetTable(
        "fact_invoices",
        "invoices",
        key="invoice_id",
        amount="PaidAmount",
        join=invoice_payments,
        columns={
            "invoice_id": "invoice_id",
            "tenancy_id": "Tenencyid",
            "apartment_id": "Apartmentid",
            "invoice_date": "Invoicedate",
            "status": "Status",
            "due_date": "dueDate",
            "arrear_amount": "Arrearamount",
            "paid_amount": "PaidAmount",
        },
    ),
    TargetTable(
        "fact_receipts",
        "receipts",
        key="receipt_id",
        amount="Recieptamount",
        columns={
            "id": "receipt_id",
            "invoice_id": "InvoiceId",
            "transaction_date": "Transactiondate",
            "payment_mode": "Paymentmode",
            "receipt_amount": "Recieptamount",
        },
    ),
    TargetTable(
        "fact_utilitybills",
        "utility_bills",
        key="utility_bill_id",
        amount="Water",
        columns={
            "id": "utility_bill_id",
            "tenant_id": "Tenantid",
            "water": "Water",
            "electricity": "Electricity",
            "garbage": "Garbage",
            "others": "Others",
        },
    ),
    TargetTable(
        "fact_exits",
        "exits",
        key="exit_id",
        amount="Netrefundable",
        columns={
            "id": "exit_id",
            "tenancy_id": "Tenancyid",
            "exit_date": "Exitdate",
            "effective_date": "Effectivedate",
            "deposit_payable": "Depositpayable",
            "status": "Status",
            "charges": "Charges",
            "date_paid": "Datepaid",
            "net_refundable": "Netrefundable",
        },
    ),
)

# Snapshot tables. Most are a typed source table with no further transformation.
TENANTS = TargetTable("dim_tenants", "tenants")
APARTMENTS = TargetTable(
    "dim_apartments", "apartments", amount="monthly_rent", join=resolved_apartments
)
BUILDINGS = TargetTable("dim_buildings", "buildings")
APARTMENT_TYPES = TargetTable("dim_apartmenttypes", "apartment_types")
IDENTIFICATION_TYPES = TargetTable("dim_identificationtypes", "identification_types")
DOCUMENTS = TargetTable("dim_tenancydocuments", "tenancy_documents")
EXITS = TargetTable("fact_exits", "exits", amount="net_refundable")
INVOICES = TargetTable(
    "fact_invoices", "invoices", amount="arrear_amount", without=("apartment_id",)
)
RECEIPTS = TargetTable(
    "fact_receipts", "receipts", amount="receipt_amount", without=("invoice_id",)
)
UTILITY_BILLS = TargetTable("fact_utilitybills", "utility_bills", amount="water")
INVOICE_ITEMS = TargetTable("fact_invoiceitems", "invoice_items", amount="amount")

SNAPSHOT_TARGETS = (
    TENANTS,
    APARTMENTS,
    BUILDINGS,
    APARTMENT_TYPES,
    IDENTIFICATION_TYPES,
    EXITS,
    INVOICES,
    RECEIPTS,
    UTILITY_BILLS,
    INVOICE_ITEMS,
)


def split_dimensions_and_facts(
    targets: Sequence[TargetTable],
) -> tuple[list[TargetTable], list[TargetTable]]:
    """Return ``(dimensions, facts)``, so dimensions can load before the facts that use them."""
    dimensions = [target for target in targets if target.is_dimension]
    return dimensions, [target for target in targets if not target.is_dimension]


def build_targets(
    targets: Iterable[TargetTable], sources: SourceReader
) -> dict[str, DataFrame]:
    """Build a DataFrame for each target, keyed by table name."""
    return {target.name: target.build(sources) for target in targets}
