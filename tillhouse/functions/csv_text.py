"""Strict parsing of CSV lines and fields.

Spark's CSV reader silently repairs invalid quoting and malformed numbers. Incoming files with these
errors must be rejected instead, so their lines are validated and split with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.missing import is_missing_marker
from tillhouse.schemas import DATE, ID, INT, MONEY

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_VALUE_PATTERNS = {
    ID: INTEGER_PATTERN,
    INT: INTEGER_PATTERN,
    MONEY: r"\A-?[0-9]++(?:\.[0-9]{1,4})?\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid.

    A valid field has no double quotes, or is fully enclosed in them with inner quotes doubled.
    """
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse an ID, quantity, price or date, returning null if it is malformed or out of range."""
    return F.when(field.rlike(_VALUE_PATTERNS[data_type]), field.try_cast(data_type))


def is_malformed(field: Column, type_name: Column) -> Column:
    """Check whether a non-missing field fails to parse as the named type. Strings never fail."""
    parse_failed = F.lit(False)
    for data_type in _VALUE_PATTERNS:
        matches_type = type_name == data_type.simpleString()
        parse_failed = F.when(
            matches_type, parse_field(field, data_type).isNull()
        ).otherwise(parse_failed)
    return parse_failed & ~is_missing_marker(field)
