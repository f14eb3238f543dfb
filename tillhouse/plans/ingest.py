"""Ingest CSV files from a drop location into the operational tables, each file atomically."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import text_array, text_map
from tillhouse.schemas import (
    COUNT,
    ID,
    SHOP_TABLES,
    TEXT,
    ShopTable,
    Table,
    schema,
    shop_table,
)
from tillhouse.sources.csv_drop import read_lines
from tillhouse.sources.csv_records import (
    find_invalid_lines,
    validate_files,
    read_layouts,
    parse_valid_records,
)
from tillhouse.sources.store import LoadTransaction, TableStore

logger = logging.getLogger(__name__)

LOAD_LOG = Table(
    "load_log", schema(folder_id=ID, table_name=TEXT, status=TEXT, row_count=COUNT)
)
QUARANTINE = Table(
    "rejected_lines",
    schema(folder_id=ID, file_name=TEXT, line_no=COUNT, reason=TEXT, line_text=TEXT),
)


def ingest_drop(store: TableStore, location: str) -> tuple[DataFrame, DataFrame]:
    """Load all four tables from a drop location, and return the log entries and invalid lines."""
    lines = read_lines(store.spark, location)
    return ingest(store, lines), quarantine_invalid_lines(store, lines)


def ingest_table(store: TableStore, table_name: str, location: str) -> DataFrame:
    """Load the files for one table from a drop location, and return their log entries."""
    table = shop_table(table_name)
    return ingest(store, read_lines(store.spark, location, table.csv_name), [table])


def ingest(
    store: TableStore, lines: DataFrame, tables: Sequence[ShopTable] = SHOP_TABLES
) -> DataFrame:
    """Load every folder's file for each of ``tables``, then write and return the load log entries.

    ``status`` is ``loaded``, ``failed`` (the file has an invalid line) or ``missing``. A failed
    file does not block the others. ``lines`` comes from ``read_lines`` or a stored table of lines.
    """
    table_names = text_array(table.name for table in tables)
    expected = (
        lines.select("folder_id")
        .distinct()
        .withColumn("table_name", F.explode(table_names))
    )
    with store.load() as txn:
        log_entries = append_valid_files(txn, lines, tables)
        report = expected.join(log_entries, ["folder_id", "table_name"], "left")
        return txn.append(
            LOAD_LOG, report.fillna({"status": "missing", "row_count": 0})
        )


def append_valid_files(
    txn: LoadTransaction, lines: DataFrame, tables: Sequence[ShopTable]
) -> DataFrame:
    """Validate all files in one pass, append the valid ones, and return a log entry per file."""
    files = validate_files(lines, read_layouts(lines, tables))
    txn.append_in_order(
        {table: parse_valid_records(lines, files, table) for table in tables}
    )
    table_names = text_map({table.csv_name: table.name for table in tables})
    is_valid = F.col("faults") == 0
    return files.select(
        "folder_id",
        table_names[F.col("file_name")].alias("table_name"),
        F.when(is_valid, "loaded").otherwise("failed").alias("status"),
        F.when(is_valid, F.col("records")).otherwise(0).alias("row_count"),
    )


def quarantine_invalid_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Quarantine and return every line that causes its file to fail, with the rejection reason."""
    with store.load() as txn:
        return txn.append(
            QUARANTINE, find_invalid_lines(lines, read_layouts(lines, SHOP_TABLES))
        )


def warn_of_unloaded_files(report: DataFrame) -> None:
    """Log the number of missing or failed files per table; the load log has the details."""
    unloaded = (
        report.filter(F.col("status") != "loaded")
        .groupBy("table_name", "status")
        .count()
    )
    for table_name, status, count in sorted(unloaded.collect()):
        logger.warning("%d file(s) for the table %s: %s", count, table_name, status)
