"""Parse and validate lines from many CSV files into typed records.

The input has one row per line: ``folder_id``, ``file_name``, ``line_no`` and ``line_text``. Each
file's header is parsed once into a layouts DataFrame, which is joined to the lines. This avoids
collecting a whole file in one task, and avoids shuffling the lines if the layouts can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import text_array, text_map
from tillhouse.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_malformed,
    split_fields,
)
from tillhouse.functions.missing import is_missing_marker, markers_to_null
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.schemas import ShopTable

FILE_KEY = ["folder_id", "file_name"]

_IS_RECORD = "line_no != header_no AND line_text != ''"
# Ordered from narrowest to widest; a column gets the widest type that any of its values needs.
_INFERRED_TYPES = ["integer", "number", "text"]


def read_layouts(lines: DataFrame, tables: Sequence[ShopTable]) -> DataFrame:
    """Return one row per file of ``tables``, with its ``header`` and each column's declared type.

    ``types`` is null if the header is empty, badly quoted, or has a duplicate or unknown column.
    """

    def build_type_map(table: ShopTable) -> Column:
        return text_map(
            {field.name: field.dataType.simpleString() for field in table.schema}
        )

    header = F.col("header")
    type_map = _lookup_by_file_name(tables, build_type_map)
    is_valid = F.array_size(
        F.array_intersect(header, F.map_keys(type_map))
    ) == F.array_size(header)
    types = F.when(is_valid, F.transform(header, lambda name: type_map[name]))
    table_lines = lines.filter(
        F.col("file_name").isin([table.csv_name for table in tables])
    )
    return materialize_with_stats(
        _parse_headers(table_lines).withColumn("types", types)
    )


def find_invalid_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the lines that make their file fail validation, with the first applicable ``reason``.

    The reason is ``header`` (which skips the file's other checks), ``quoting``, ``extra_fields``
    or ``bad_value``. Short lines, missing columns and missing values are not errors.
    """
    invalid_lines = _validate_lines(lines, layouts).filter("reason IS NOT NULL")
    return invalid_lines.select(*FILE_KEY, "line_no", "reason", "line_text")


def validate_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the layouts with per-file counts of ``records`` and invalid lines (``faults``)."""
    counts = (
        _validate_lines(lines, layouts)
        .groupBy(*FILE_KEY)
        .agg(
            F.count_if(F.expr(_IS_RECORD)).alias("records"),
            F.count("reason").alias("faults"),
        )
    )
    return materialize_with_stats(counts.join(layouts, FILE_KEY))


def parse_valid_records(
    lines: DataFrame, files: DataFrame, table: ShopTable
) -> DataFrame:
    """Parse the records of ``table`` from the ``files`` that passed validation."""
    positions = (
        f"INT(array_position(header, '{name}')) - 1 AS {name}" for name in table.columns
    )
    valid_files = files.filter("faults = 0").selectExpr(
        *FILE_KEY, "header_no", *positions
    )
    raw_records = (
        lines.filter(F.col("file_name") == table.csv_name)
        .join(valid_files, FILE_KEY)
        .filter(_IS_RECORD)
        .withColumn("fields", _split_fields())
        .selectExpr(*(f"get(fields, {name}) AS {name}" for name in table.columns))
    )
    return table.conform(markers_to_null(raw_records))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type (``integer``, ``number`` or ``text``) and count values per file and column.

    Lines that do not fit their header are skipped. A column with no values has a null type.
    """
    header = F.col("header")
    fields = F.col("fields")
    value = F.col("value")
    is_parseable = F.expr(_IS_RECORD) & (F.array_size(fields) <= F.array_size(header))
    type_rank = (
        F.when(value.rlike(INTEGER_PATTERN), 0)
        .when(value.rlike(NUMBER_PATTERN), 1)
        .when(~is_missing_marker(value), 2)
    )
    return (
        lines.join(materialize_with_stats(_parse_headers(lines)), FILE_KEY)
        .withColumn("fields", _split_fields())
        .withColumn("fields", F.when(is_parseable, fields))
        .select(*FILE_KEY, fields, F.posexplode(header).alias("index", "column_name"))
        .withColumn("value", F.get(fields, F.col("index")))
        .withColumn("width", type_rank)
        .groupBy(*FILE_KEY, (F.col("index") + 1).alias("column_no"), "column_name")
        .agg(
            F.get(text_array(_INFERRED_TYPES), F.max("width")).alias("inferred_type"),
            F.count("width").alias("value_count"),
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``header``, which is null if empty or badly quoted."""
    first_lines = lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("text"),
    )
    text = F.col("text")
    return first_lines.select(
        *FILE_KEY, "header_no", F.when(text != "", split_fields(text)).alias("header")
    )


def _validate_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    fields, types = F.col("fields"), F.col("types")
    bad_values = F.filter(
        fields, lambda field, index: is_malformed(field, F.get(types, index))
    )
    record_error = (
        F.when(fields.isNull(), "quoting")
        .when(F.array_size(fields) > F.array_size(types), "extra_fields")
        .when(F.array_size(bad_values) > 0, "bad_value")
    )
    reason = F.when(
        types.isNull(), F.when(F.expr("line_no = header_no"), "header")
    ).when(F.expr(_IS_RECORD), record_error)
    return (
        lines.join(layouts, FILE_KEY)
        .withColumn("fields", _split_fields())
        .withColumn("reason", reason)
    )


def _lookup_by_file_name(
    tables: Sequence[ShopTable], get_value: Callable[[ShopTable], Column]
) -> Column:
    """Return ``get_value(table)`` for the table that matches the row's ``file_name``."""
    file_name = F.col("file_name")
    return F.coalesce(
        *(F.when(file_name == table.csv_name, get_value(table)) for table in tables)
    )


def _split_fields() -> Column:
    """Split a line into fields, using a generator so the split is not inlined into every check."""
    return F.explode(F.array(split_fields(F.col("line_text"))))
