"""Missing-value handling and row completeness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Null markers written by spreadsheets and data tools. Matched case-sensitively, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_LONGEST_MARKER = max(map(len, MISSING_MARKERS))


def is_missing_marker(text: Column) -> Column:
    """Check whether the string is empty or a missing-value marker. Null input yields null."""
    return (F.octet_length(text) <= _LONGEST_MARKER) & text.isin(*MISSING_MARKERS)


def marker_to_null(text: Column) -> Column:
    """Replace an empty string or missing-value marker with null."""
    return F.when(~is_missing_marker(text), text)


def is_complete(schema: StructType) -> Column:
    """Check that no column in ``schema`` has a missing value. The result is never null.

    Nearly every job starts with this check, so it is sent to Spark as one SQL expression instead
    of several hundred literals, and a length check short-circuits to avoid hashing long strings.
    """
    conditions = [f"`{name}` IS NOT NULL" for name in schema.names]
    conditions += [
        f"(octet_length(`{name}`) > {_LONGEST_MARKER} OR `{name}` NOT IN ({_MARKER_LIST}))"
        for name in text_columns(schema)
    ]
    return F.expr(" AND ".join(conditions))


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, which may contain missing-value markers."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a missing value, even in a column that a later step discards."""
    return df.filter(is_complete(df.schema))


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers with null in every string column."""
    string_cols = text_columns(df.schema)
    return df.withColumns({name: marker_to_null(F.col(name)) for name in string_cols})
