"""Deduplicate the operational tables by id to prevent join fan-out in the sales fact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.missing import drop_incomplete_rows, is_complete
from tillhouse.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    repartition_for_aggregation,
)
from tillhouse.operators.repeats import count_repeats, replicate_rows
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import SHOP_TABLES, TEXT, Shop, ShopTable, Table, schema
from tillhouse.session import run_concurrently
from tillhouse.sources.store import LoadTransaction, TableStore

QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        StructType([*schema(table_name=TEXT, reason=TEXT), *table.schema]),
    )
    for table in SHOP_TABLES
}


def repair_duplicate_keys(
    shop: Shop, store: TableStore, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Keep the first complete row per id, quarantine the rest, and rebuild the warehouse.

    Rows are ordered by all columns, before any cleaning. Quarantined rows are stored unchanged,
    with a ``reason`` of ``incomplete``, ``copy`` (exact duplicate of the kept row) or ``conflict``.
    """
    with store.load() as load:
        run_concurrently(
            store.spark,
            (
                partial(_deduplicate_table, load, *entry)
                for entry in shop.tables().items()
            ),
        )
    refresh(store.view().shop(), store, calendar)


def _deduplicate_table(
    load: LoadTransaction, table: ShopTable, rows: DataFrame
) -> None:
    """Write one complete row per id to ``table`` and quarantine the rest.

    Only rows with duplicate ids are compared; the others are shuffled at most once. Identical rows
    are aggregated before the join to the surviving row, so that a hot key does not skew one task.
    """
    flagged = _flag_duplicates(rows, table.key)
    duplicates = materialize_with_stats(
        count_repeats(flagged.filter("repeated").select(*table.columns), "rows")
    )
    row_struct = F.struct(*table.columns)
    survivors = materialize_with_stats(
        duplicates.groupBy(table.key).agg(F.min(row_struct).alias("kept"))
    )
    unique_rows = flagged.filter("repeated IS NULL").select(*table.columns)
    load.replace(table, unique_rows.unionByName(survivors.select("kept.*")))

    matches_survivor = row_struct == F.col("kept")
    rejected_duplicates = (
        duplicates.join(survivors, table.key)
        .withColumn("reason", F.when(matches_survivor, "copy").otherwise("conflict"))
        .withColumn("rows", F.col("rows") - matches_survivor.cast("int"))
        .filter("rows > 0")
        .drop("kept")
    )
    incomplete = rows.filter(~is_complete(rows.schema)).withColumn(
        "reason", F.lit("incomplete")
    )
    rejected = replicate_rows(rejected_duplicates, "rows").unionByName(incomplete)
    load.replace(
        QUARANTINE_TABLES[table], rejected.withColumn("table_name", F.lit(table.name))
    )


def _flag_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return the complete rows, with ``repeated`` true for duplicate ids and null otherwise."""
    ids = rows.select(key).dropna()
    id_counts = count_repeats(
        repartition_for_aggregation(ids, rows.count(), key), "rows"
    )
    duplicate_ids = materialize_with_stats(
        id_counts.filter("rows > 1").select(key, F.lit(True).alias("repeated"))
    )
    flagged = drop_incomplete_rows(rows).join(duplicate_ids, key, "left")
    return flagged if fits_broadcast(duplicate_ids) else materialize_with_stats(flagged)
