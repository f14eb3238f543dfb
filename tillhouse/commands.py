"""Subcommand handlers. Each takes the parsed arguments and returns any results keyed by name."""

from __future__ import annotations

import dataclasses
import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.catalog import QUERIES, TABLES
from tillhouse.dashboard.filters import SalesFilter
from tillhouse.dashboard.panels import build_dashboard_from_store
from tillhouse.dashboard.star import StoredStar
from tillhouse.dashboard.startup import get_date_bounds, get_filter_options
from tillhouse.plans import compaction, daily_runs, ingest, loads, merges
from tillhouse.plans.dimensions import Calendar
from tillhouse.plans.exports import export_warehouse
from tillhouse.plans.extracts import ORDER_LINES, Extracts
from tillhouse.plans.refresh import control_totals, refresh, run_report
from tillhouse.plans.repairs import repair_duplicate_keys
from tillhouse.plans.sales import sales_lines
from tillhouse.quality.keys import key_report
from tillhouse.quality.monitors import detect_anomalous_days
from tillhouse.schemas import Shop
from tillhouse.sources.csv_drop import list_folders
from tillhouse.sources.database import Database
from tillhouse.sources.sample_shop import generate_shop
from tillhouse.sources.snapshots import read_shop, read_snapshot, write_shop
from tillhouse.sources.sql_script import write_script
from tillhouse.sources.staging import StagingArea
from tillhouse.sources.store import TableStore
from tillhouse.streaming.jobs import JOBS, StreamJobs
from tillhouse.streaming.sink import run_available_now

Results = dict[str, DataFrame]

MERGES = {
    "customers": (schemas.CUSTOMER_UPDATES, merges.restate_sales),
    "products": (schemas.PRODUCT_UPDATES, merges.rebuild_product_history),
    "statuses": (schemas.ORDER_UPDATES, merges.merge_statuses),
}


def ingest_csv(spark: SparkSession, args: Namespace) -> Results:
    """Load incoming CSV files into the operational tables and quarantine invalid records."""
    store = TableStore(spark, args.target)
    results = {"folders": list_folders(spark, args.source)}
    if args.table:
        results["files"] = ingest.ingest_table(store, args.table, args.source)
    else:
        results["files"], results["rejected"] = ingest.ingest_drop(store, args.source)
    ingest.warn_of_unloaded_files(results["files"])
    return results


def extract(spark: SparkSession, args: Namespace) -> None:
    """Stage the shop's customers, products and order lines as CSV."""
    is_database = args.source.startswith("jdbc:")
    source = (
        _build_database(spark, args.source, args)
        if is_database
        else _load_shop(spark, args)
    )
    Extracts.of(source).stage(StagingArea(spark, args.target))


def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic shop data as a Parquet export."""
    sample_shop = generate_shop(
        spark, args.customers, args.products, args.orders, args.seed
    )
    write_shop(sample_shop, args.target)


def refresh_warehouse(spark: SparkSession, args: Namespace) -> Results:
    """Rebuild the warehouse; reuse the run ID to resume an interrupted build."""
    store = TableStore(spark, args.target)
    source = (
        Extracts.staged(StagingArea(spark, args.source))
        if args.staged
        else _load_shop(spark, args)
    )
    actions = refresh(
        source,
        store,
        _build_calendar(args),
        args.run_id,
        args.retries,
        args.retry_delay,
    )
    return {"tables": run_report(store.view().warehouse(), actions)}


def repair(spark: SparkSession, args: Namespace) -> Results:
    """Deduplicate by ID, quarantine duplicates, and build the warehouse from the remaining rows."""
    if args.target.rstrip("/") == args.source.rstrip("/"):
        raise SystemExit(
            "The repaired tables would replace the source; give another target."
        )
    store = TableStore(spark, args.target)
    repair_duplicate_keys(_load_shop(spark, args), store, _build_calendar(args))
    return {"tables": control_totals(store.view().warehouse())}


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Append to one dimension, or rebuild the fact table from the stored dimensions."""
    shop = _load_shop(spark, args)
    store = TableStore(spark, args.target)
    match TABLES[args.table]:
        case schemas.CUSTOMER_DIM:
            loads.append_customers(store, shop.customers)
        case schemas.PRODUCT_DIM:
            loads.append_products(store, shop.products)
        case schemas.ORDER_DIM:
            loads.append_orders(store, shop.orders, shop.items)
        case schemas.DATE_DIM:
            loads.append_calendar(store, _build_calendar(args))
        case schemas.SALES_FACT:
            loads.rebuild_fact(store)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the star schema up to a date, or rerun daily loads from an earlier one."""
    shop = _load_shop(spark, args)
    store = TableStore(spark, args.target)
    if args.redo_from:
        daily_runs.run_daily_loads(
            shop, store, args.redo_from, args.date, _build_calendar(args)
        )
    else:
        daily_runs.catch_up(shop, store, args.date, _build_calendar(args))


def merge(spark: SparkSession, args: Namespace) -> Results:
    """Apply a change log to the warehouse."""
    log_table, merge_fn = MERGES[args.log]
    report_df = merge_fn(
        _open_warehouse(spark, args.target),
        read_snapshot(spark, args.source, log_table),
    )
    return {} if report_df is None else {"changes": report_df}


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files into a table; a restart resumes where the job stopped."""
    writer = JOBS[args.job](StreamJobs(args.source, TableStore(spark, args.target)))
    if args.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()


def fill_dates(spark: SparkSession, args: Namespace) -> None:
    """Backfill attributes for dates outside the calendar range."""
    loads.backfill_date_attributes(_open_warehouse(spark, args.target))


def compact(spark: SparkSession, args: Namespace) -> Results:
    """Compact small files in the given tables and list the folders they no longer reference."""
    store = TableStore(spark, args.target)
    results = {}
    for name in args.tables:
        if TABLES[name] == schemas.SALES_FACT:
            results["months"] = compaction.compact_fact(store, args.file_mb << 20)
        else:
            compaction.compact(store, TABLES[name], args.file_mb << 20)
    unused_folders = [
        (name, path)
        for name in args.tables
        for path in store.unused_folders(TABLES[name])
    ]
    return results | {
        "unused": spark.createDataFrame(
            unused_folders, "table_name string, folder string"
        )
    }


def check_keys(spark: SparkSession, args: Namespace) -> Results:
    """Count the warehouse's orphaned keys, and fail if the fact table has any."""
    return {
        "keys": key_report(
            _open_warehouse(spark, args.source).view().warehouse(),
            _build_calendar(args),
        )
    }


def check_days(spark: SparkSession, args: Namespace) -> Results:
    """List days with a suspected missing or duplicate load, up to the given date."""
    return {
        "days": detect_anomalous_days(
            sales_lines(_load_shop(spark, args)), args.date
        ).orderBy("date")
    }


def list_options(spark: SparkSession, args: Namespace) -> Results:
    """List the dashboard's filter options and date bounds."""
    star = StoredStar.of(_open_warehouse(spark, args.source).view().warehouse())
    options_df = get_filter_options(star).orderBy("dimension", "position")
    return {"options": options_df, "dates": get_date_bounds(star)}


def dashboard(spark: SparkSession, args: Namespace) -> Results:
    """Compute the dashboard's five charts for the given filters."""
    sales_filter = SalesFilter(
        **{f.name: getattr(args, f.name) for f in dataclasses.fields(SalesFilter)}
    )
    return build_dashboard_from_store(
        _open_warehouse(spark, args.source), sales_filter
    ).sorted_charts()


def query(spark: SparkSession, args: Namespace) -> Results:
    """Run a built-in query on a Parquet export."""
    return {args.name: QUERIES[args.name](spark, args.source)}


def export_parquet(spark: SparkSession, args: Namespace) -> None:
    """Export the operational tables to Parquet for use by the built-in queries."""
    write_shop(_load_shop(spark, args), args.target)


def export_sql(spark: SparkSession, args: Namespace) -> None:
    """Write the operational tables as a script of INSERT statements."""
    write_script(_load_shop(spark, args), args.target)


def export_database(spark: SparkSession, args: Namespace) -> None:
    """Append the shop's tables to a database, or replace the database's copy of the warehouse."""
    database = _build_database(spark, args.target, args)
    if args.tables == "warehouse":
        export_warehouse(_open_warehouse(spark, args.source), database)
        return
    for table, df in _load_shop(spark, args).tables().items():
        database.append(table, df)


def _load_shop(spark: SparkSession, args: Namespace) -> Shop:
    if args.source.startswith("jdbc:"):
        return Shop.open(_build_database(spark, args.source, args).read)
    view = TableStore(spark, args.source).view()
    if view.has_any([ORDER_LINES]):
        raise SystemExit(
            f"{args.source} is a staging area, which only refresh --staged can read."
        )
    return (
        view.shop()
        if view.has_any(schemas.SHOP_TABLES)
        else read_shop(spark, args.source)
    )


def _open_warehouse(spark: SparkSession, root: str) -> TableStore:
    store = TableStore(spark, root)
    if not store.view().has_any(schemas.WAREHOUSE_TABLES):
        raise SystemExit(f"There is no warehouse under {root}; build one with refresh.")
    return store


def _build_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, url, options, args.connections)


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(args.calendar_start, args.calendar_end)
