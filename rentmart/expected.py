"""DuckDB reference queries that define the expected output of each job.

Each package has one file per result in its ``sql`` folder. The queries are deliberately naive,
using whole-partition windows and pairwise joins, so they share no logic with the Spark code and
only suit small datasets. The tests compare the two implementations.

A query can use the following views of any source table, all with the raw column names:

* ``newest_<table>``: raw rows of the latest extract, including duplicates;
* ``typed_<table>``: typed, deduplicated rows of all extracts;
* ``current_<table>`` and ``live_<table>``: typed current rows and their non-cancelled subset;
* ``<table>_report``: a single row whose ``day`` is the report date.
"""

from __future__ import annotations

import re
from importlib import resources

from rentmart.catalog import SOURCES, FieldType, SourceTable

_TIME_SQL = r"""CASE WHEN regexp_full_match(trim({cell}, ' '),
        '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
      AND left(trim({cell}, ' '), 4) BETWEEN '1900' AND '2099'
      THEN TRY_CAST(trim({cell}, ' ') AS TIMESTAMP) END"""

TYPED_CELL_SQL = {
    FieldType.MONEY: r"""CASE WHEN regexp_full_match(trim({cell}, ' '), '-?\d{{1,12}}(\.\d\d?)?')
      THEN TRY_CAST(trim({cell}, ' ') AS DECIMAL(14, 2)) END""",
    FieldType.WHOLE: r"""CASE WHEN regexp_full_match(trim({cell}, ' '), '-?\d{{1,9}}')
      THEN TRY_CAST(trim({cell}, ' ') AS INTEGER) END""",
    FieldType.TIME: _TIME_SQL,
    FieldType.DATE: f"CAST({_TIME_SQL} AS DATE)",
}

# Views shared by several queries, in dependency order.
_SHARED_VIEWS = (
    "lettings/tenancy_periods",
    "lettings/tenancy_buildings",
    "finance/billed_invoices",
    "finance/due_invoices",
    "finance/account_balances",
    "payments/payment_lines",
    "payments/coded_receipts",
    "documents/document_contents",
    "identity/full_names",
)


def build_expected_sql(name: str) -> str:
    """Build the complete reference query for a result named ``<package>/<file>``."""
    return with_views(_read_sql(name))


def with_views(query: str) -> str:
    """Return the query prefixed with CTEs for the views it depends on."""
    views = {}
    for table in SOURCES.values():
        views.update(_build_source_views(table))
    views.update((name.partition("/")[2], _read_sql(name)) for name in _SHARED_VIEWS)

    ctes: list[str] = []
    for name, view_sql in reversed(views.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{view_sql}\n)")
    definitions = ",\n".join([*ctes, f"result AS (\n{query.strip()}\n)"])
    return f"WITH {definitions}\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    package, _, query_name = name.partition("/")
    return (
        (resources.files(__package__) / package / "sql" / f"{query_name}.sql")
        .read_text()
        .strip()
    )


def _build_source_views(table: SourceTable) -> dict[str, str]:
    name = table.name
    select_list = ",\n    ".join(
        f"{TYPED_CELL_SQL.get(column.kind, '{cell}').format(cell=column.raw_name)}"
        f" AS {column.raw_name}"
        for column in table.fields
    )
    is_latest = f"snapshot_ts = (SELECT max(snapshot_ts) FROM {name})"
    latest_filter = f" WHERE {is_latest}" if table.is_extracted else ""
    is_live = "lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'"
    return {
        f"newest_{name}": f"SELECT * FROM {name}{latest_filter}",
        f"typed_{name}": f"SELECT {select_list}, {table.stamp} FROM (SELECT DISTINCT * FROM {name})",
        f"current_{name}": f"SELECT * FROM typed_{name}{latest_filter}",
        f"live_{name}": f"SELECT * FROM current_{name} WHERE {is_live}",
        f"{name}_report": f"SELECT CAST(max({table.stamp}) AS DATE) AS day FROM {name}",
    }
