"""Schemas of the twelve source tables: columns, data types, primary keys and foreign keys.

Each column has three names: *header* is its name in the CSV extract, *raw name* identifies the
unparsed value in the extract store, and *name* is the snake_case name of the typed column.
Readers, quality checks and loads all share these definitions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

SNAPSHOT_TS_COLUMN = "snapshot_ts"
CSV_SUFFIX_PATTERN = r"\.(?i:csv)(?:\.gz|\.bz2)?"


class FieldType(Enum):
    """Logical type of a column. Ids are ingested as integers, everything else as strings."""

    ID = "id"
    TEXT = "text"
    MONEY = "money"
    DATE = "date"
    TIME = "time"
    WHOLE = "whole"


@dataclass(frozen=True)
class Field:
    """A source table column. For a foreign key, ``parent`` is the referenced table."""

    header: str
    raw_name: str
    name: str
    kind: FieldType
    parent: str | None
    misspellings: tuple[str, ...]

    @property
    def raw_type(self) -> str:
        return "bigint" if self.kind is FieldType.ID else "string"

    @property
    def is_parsed(self) -> bool:
        """Whether the raw string requires parsing, which can fail."""
        return self.kind not in (FieldType.ID, FieldType.TEXT)


@dataclass(frozen=True)
class SourceTable:
    """A table in the source system. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    stamp: str = SNAPSHOT_TS_COLUMN

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def is_extracted(self) -> bool:
        """Whether the table arrives as full snapshots rather than as an append-only feed."""
        return self.stamp == SNAPSHOT_TS_COLUMN

    @property
    def file_stem(self) -> str:
        """The table name as used in file names, matched case-insensitively."""
        return self.name.replace("_", "")

    @property
    def raw_names(self) -> list[str]:
        return [column.raw_name for column in self.fields]

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{column.raw_name} {column.raw_type}" for column in self.fields
        )

    @property
    def stored_schema(self) -> str:
        """The DDL schema in the extract store: the raw columns plus the timestamp column."""
        return f"{self.raw_schema}, {self.stamp} timestamp_ntz"

    @property
    def parsed_fields(self) -> list[Field]:
        return [column for column in self.fields if column.is_parsed]

    def is_in_file(self, file_name: str) -> bool:
        """Return whether the name of a plain or compressed CSV file matches this table."""
        return (
            re.fullmatch(rf"(?i:{self.file_stem}){CSV_SUFFIX_PATTERN}", file_name)
            is not None
        )


def make_field(
    header: str,
    field_type: FieldType = FieldType.TEXT,
    *,
    raw_name: str | None = None,
    name: str | None = None,
    parent: str | None = None,
    misspellings: tuple[str, ...] = (),
) -> Field:
    """Create a field, deriving ``raw_name`` and ``name`` from the header unless provided."""
    snake_case = re.sub(r"(?<!^)(?=[A-Z])", "_", header).lower()
    return Field(
        header,
        raw_name or header.lower(),
        name or snake_case,
        field_type,
        parent,
        misspellings,
    )


def _make_extract_table(name: str, *fields: Field) -> SourceTable:
    return SourceTable(name, (make_field("Id", FieldType.ID), *fields))


# CSV headers of the source extracts, in file order, including the misspellings found in some
# exports.
_TABLES = (
    _make_extract_table("apartment_types", make_field("Description")),
    _make_extract_table("identification_types", make_field("Description")),
    _make_extract_table(
        "buildings",
        make_field("BuildingName"),
        make_field("BuildingNumber"),
        make_field("PhysicalAddress"),
        make_field("PayBillNumber", name="paybill_number"),
    ),
    _make_extract_table(
        "apartments",
        make_field("BuildingId", FieldType.ID, parent="buildings"),
        make_field("Floor", FieldType.WHOLE, raw_name="floorno"),
        make_field("ApartmentNumber"),
        make_field(
            "ApartmentTypeId",
            FieldType.ID,
            parent="apartment_types",
            misspellings=("apartmenttype",),
        ),
        make_field("MonthlyRent", FieldType.MONEY),
        make_field("Deposit", FieldType.MONEY),
        make_field("ElectricityMeterNo"),
        make_field("WaterMeterNo"),
    ),
    _make_extract_table(
        "tenants",
        make_field("FirstName"),
        make_field("OtherNames", name="other_name", misspellings=("othername",)),
        make_field("Gender"),
        make_field("PhoneNumber"),
        make_field("EmailAddress"),
        make_field("IdentificationTypeId", FieldType.ID, parent="identification_types"),
        make_field("IdentificationNumber"),
        make_field("Employer"),
        make_field("JobDescription"),
        make_field("NextOfKinName"),
        make_field("NextOfKinPhone"),
        make_field("NextOfKinEmail"),
        make_field("ApartmentId", FieldType.ID, parent="apartments"),
        make_field("TenancyFrom", FieldType.DATE),
        make_field("TenancyTo", FieldType.DATE),
        make_field("Status"),
        make_field("TenancyNo"),
    ),
    _make_extract_table(
        "invoices",
        make_field("InvoiceNo"),
        make_field("InvoiceDate", FieldType.DATE),
        make_field(
            "TenancyId", FieldType.ID, parent="tenants", misspellings=("tenencyid",)
        ),
        make_field("CancelledBy"),
        make_field("CreatedBy"),
        make_field("Status"),
        make_field("DueDate", FieldType.DATE),
        make_field("ApartmentNo"),
        make_field("BuildingNo"),
        make_field("IdNumber"),
        make_field("ArrearAmount", FieldType.MONEY),
        make_field("ApartmentId", FieldType.ID, parent="apartments"),
    ),
    _make_extract_table(
        "invoice_items",
        make_field("InvoiceId", FieldType.ID, parent="invoices"),
        make_field("Item"),
        make_field("Amount", FieldType.MONEY),
        make_field("Narration"),
    ),
    _make_extract_table(
        "receipts",
        make_field("ReceiptNo"),
        make_field("TransactionDate", FieldType.TIME),
        make_field("TenancyId", FieldType.ID, parent="tenants"),
        make_field("ReferenceNo"),
        make_field("PaymentMode"),
        make_field("ReceiptAmount", FieldType.MONEY, misspellings=("recieptamount",)),
        make_field("CapturedBy"),
        make_field("Narration"),
        make_field("Status"),
        make_field("IdNumber"),
        make_field("PayBillNo", name="paybill_no"),
        make_field("InvoiceId", FieldType.ID, parent="invoices"),
    ),
    _make_extract_table(
        "utility_bills",
        make_field("TenantId", FieldType.ID, parent="tenants"),
        make_field("Water", FieldType.MONEY),
        make_field("Electricity", FieldType.MONEY),
        make_field("Garbage", FieldType.MONEY),
        make_field("Others", FieldType.MONEY, raw_name="otherfees"),
        make_field("BuildingName"),
        make_field("ApartmentNo"),
        make_field("IdNumber"),
        make_field("Status"),
    ),
    _make_extract_table(
        "exits",
        make_field("ExitNo"),
        make_field("ExitDate", FieldType.DATE),
        make_field("TenancyId", FieldType.ID, parent="tenants"),
        make_field("EffectiveDate", FieldType.DATE),
        make_field("DepositPayable", FieldType.MONEY),
        make_field("Status"),
        make_field("Charges", FieldType.MONEY),
        make_field("DatePaid", FieldType.DATE),
        make_field("NetRefundable", FieldType.MONEY),
    ),
    _make_extract_table(
        "tenancy_documents",
        make_field("TenantId", FieldType.ID, parent="tenants"),
        make_field("DocumentData"),
        make_field("FileName", name="filename"),
        make_field("FileType", name="filetype"),
    ),
    SourceTable(
        "mpesa_statements",
        (
            make_field("MpesaId"),
            make_field("TransactionDate", FieldType.TIME),
            make_field("Amount", FieldType.MONEY),
            make_field("TransactionType"),
            make_field("TenantId", FieldType.ID, parent="tenants"),
        ),
        stamp="received_ts",
    ),
)

SOURCES: dict[str, SourceTable] = {table.name: table for table in _TABLES}
EXTRACTED_SOURCES: tuple[SourceTable, ...] = tuple(
    table for table in _TABLES if table.is_extracted
)
FEED_SOURCE = SOURCES["mpesa_statements"]
