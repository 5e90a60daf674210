"""Parse raw string columns into amounts, dates, timestamps and integers.

A plain cast is too lenient: it accepts ``1e3`` as money and ``2024`` as a date, and rounds off a
third decimal place. Values must therefore match one of the patterns below first. Anything else is
unparseable and becomes null instead of failing the job, regardless of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.catalog import FieldType, SourceTable

_UNPARSED_PREFIX = "unread_"
_DATE_PATTERN = "(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"

# Per field type: the regex a value must match (ignoring surrounding spaces) and its SQL type.
_PARSE_RULES = {
    FieldType.ID: ("-?[0-9]{1,19}", "bigint"),
    FieldType.MONEY: ("-?[0-9]{1,12}([.][0-9]{1,2})?", "decimal(14,2)"),
    FieldType.DATE: (_TIMESTAMP_PATTERN, "date"),
    FieldType.TIME: (_TIMESTAMP_PATTERN, "timestamp_ntz"),
    FieldType.WHOLE: ("-?[0-9]{1,9}", "int"),
}


def build_parse_sql(column: str, field_type: FieldType) -> str:
    """Build the SQL for ``parse_column``, for statements that parse many columns at once."""
    if field_type is FieldType.TEXT:
        return column
    pattern, sql_type = _PARSE_RULES[field_type]
    return rf"CASE WHEN {column} RLIKE r'^ *{pattern} *\z' THEN try_cast({column} AS {sql_type}) END"


def parse_column(column: str, field_type: FieldType) -> Column:
    """Parse a string column as ``field_type``, returning null for unparseable values."""
    return F.expr(build_parse_sql(column, field_type))


def typed(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Parse the table's columns and rename them to snake_case. Other columns pass through."""
    field_exprs = [
        f"{build_parse_sql(column.raw_name, column.kind) if column.is_parsed else column.raw_name}"
        f" AS {column.name}"
        for column in table.fields
        if column.raw_name in raw_df.columns
    ]
    return raw_df.selectExpr(
        *field_exprs, *(name for name in raw_df.columns if name not in table.raw_names)
    )


def parse_with_rejects(raw_df: DataFrame, table: SourceTable) -> DataFrame:
    """Parse rows with ``typed``, keeping each unparseable value in an ``unread_<name>`` column.

    Both parsed values and rejects can be selected from the result without parsing twice.
    """
    raw_value_exprs = (
        f"{column.raw_name} AS {_UNPARSED_PREFIX}{column.name}"
        for column in table.parsed_fields
    )
    parsed_df = typed(raw_df.selectExpr("*", *raw_value_exprs), table)
    names = (column.name for column in table.parsed_fields)
    reject_exprs = (
        f"IF({name} IS NULL, {_UNPARSED_PREFIX}{name}, NULL) AS {_UNPARSED_PREFIX}{name}"
        for name in names
    )
    return parsed_df.selectExpr(*get_value_columns(parsed_df), *reject_exprs)


def get_value_columns(parsed_df: DataFrame) -> list[str]:
    """Return the column names of a ``parse_with_rejects`` result, excluding the reject columns."""
    return [name for name in parsed_df.columns if not name.startswith(_UNPARSED_PREFIX)]


def get_rejected_cells(parsed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per non-null raw value that ``parse_with_rejects`` could not parse."""
    stack_args = ", ".join(
        f"'{column.raw_name}', '{column.kind.value}', {_UNPARSED_PREFIX}{column.name}"
        for column in table.parsed_fields
    )
    return parsed_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"CAST({table.key.name} AS string) AS row_key",
        f"stack({len(table.parsed_fields)}, {stack_args}) AS (column_name, expected, raw_value)",
    ).filter("raw_value IS NOT NULL")


def build_typed_schema(table: SourceTable) -> str:
    """Build the DDL schema of the columns that ``typed`` produces for a table."""
    sql_types = {
        FieldType.TEXT: "string",
        **{field_type: sql_type for field_type, (_, sql_type) in _PARSE_RULES.items()},
    }
    return ", ".join(
        f"{column.name} {sql_types[column.kind]}" for column in table.fields
    )
