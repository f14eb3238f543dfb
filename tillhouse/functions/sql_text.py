"""Render rows as single-line INSERT statements in the MySQL dialect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType

from tillhouse.schemas import Table

# String literal escapes. The backslash must come first to avoid double-escaping the others.
_ESCAPES = {"\\": "\\\\", "'": "''", "\n": "\\n", "\r": "\\r"}


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Render a SQL literal. Decimals drop trailing zeros but keep at least one decimal place."""
    text = value.cast("string")
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        text = F.regexp_extract(text, r"(.*\.[0-9]+?)0*\z", 1)
    if isinstance(data_type, StringType):
        for char, escaped in _ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
    if not isinstance(data_type, NumericType):
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statement(table: Table) -> Column:
    """Render each row as an INSERT statement for ``table``, with an explicit column list."""
    column_list = ", ".join(f"`{name}`" for name in table.columns)
    values = [sql_literal(F.col(field.name), field.dataType) for field in table.schema]
    prefix = F.lit(f"INSERT INTO `{table.name}` ({column_list}) VALUES (")
    return F.concat(prefix, F.concat_ws(", ", *values), F.lit(");"))
