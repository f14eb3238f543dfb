"""Run warehouse jobs on the Parquet export in ``folder`` against an empty scratch store.

Each function is a dry run of one job and returns that job's output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import daily_runs, ingest, loads, merges
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar, order_dim
from tillhouse.plans.refresh import control_totals, refresh, union_warehouse_tables
from tillhouse.plans.repairs import repair_duplicate_keys
from tillhouse.schemas import (
    CSV_LINES,
    CUSTOMER,
    CUSTOMER_DIM,
    CUSTOMER_UPDATES,
    DATE_DIM,
    ORDER_DIM,
    ORDER_UPDATES,
    PRODUCT,
    PRODUCT_DIM,
    PRODUCT_UPDATES,
    SALES_FACT,
    shop_table,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import read_shop, read_snapshot
from tillhouse.sources.store import TableStore


def csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four CSV files in each landing folder and report the status of each file."""
    return ingest.ingest(
        TableStore.scratch(spark), read_snapshot(spark, folder, CSV_LINES)
    )


def csv_table_load(
    spark: SparkSession, folder: str, table_name: str = "customer"
) -> DataFrame:
    """Ingest the CSV files for one operational table and return that table."""
    store = TableStore.scratch(spark)
    table = shop_table(table_name)
    ingest.ingest(store, read_snapshot(spark, folder, CSV_LINES), [table])
    return store.read(table)


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each CSV line that would fail its file's load, with the rejection reason."""
    return ingest.quarantine_invalid_lines(
        TableStore.scratch(spark), read_snapshot(spark, folder, CSV_LINES)
    )


def load_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load the customer dimension."""
    store = TableStore.scratch(spark)
    loads.append_customers(store, read_snapshot(spark, folder, CUSTOMER))
    return store.read(CUSTOMER_DIM)


def load_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load the product dimension."""
    store = TableStore.scratch(spark)
    loads.append_products(store, read_snapshot(spark, folder, PRODUCT))
    return store.read(PRODUCT_DIM)


def load_order_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to their items and load the order dimension and the dates it references."""
    shop = read_shop(spark, folder)
    store = TableStore.scratch(spark)
    loads.append_orders(store, shop.orders, shop.items)
    return store.read(ORDER_DIM)


def load_date_dim(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Load the calendar, then add a placeholder row for each missing order date."""
    return _store_with_dates(spark, folder, calendar).read(DATE_DIM)


def date_backfill_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension, then backfill the attributes of its placeholder rows."""
    store = _store_with_dates(spark, folder, DEFAULT_CALENDAR)
    loads.backfill_date_attributes(store)
    return store.read(DATE_DIM)


def _store_with_dates(
    spark: SparkSession, folder: str, calendar: Calendar
) -> TableStore:
    shop = read_shop(spark, folder)
    store = TableStore.scratch(spark)
    loads.append_calendar(store, calendar)
    with store.load() as load:
        loads.register_dates(
            load, order_dim(shop.orders, shop.items).select("order_date")
        )
    return store


def replace_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, then rebuild the sales fact from them and verify its foreign keys."""
    shop = read_shop(spark, folder)
    store = TableStore.scratch(spark)
    loads.append_calendar(store)
    run_concurrently(
        spark,
        [
            lambda: loads.append_customers(store, shop.customers),
            lambda: loads.append_products(store, shop.products),
            lambda: loads.append_orders(store, shop.orders, shop.items),
        ],
    )
    loads.rebuild_fact(store)
    return store.read(SALES_FACT)


def warehouse_refresh(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run the daily build and return the control totals of the five stored tables."""
    store = TableStore.scratch(spark)
    refresh(read_shop(spark, folder), store, calendar)
    return control_totals(store.view().warehouse())


def repeated_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by id, rebuild the warehouse, and return sales with dimension attributes."""
    store = TableStore.scratch(spark)
    repair_duplicate_keys(read_shop(spark, folder), store)
    warehouse = store.view().warehouse()
    attribute_columns = [
        "product_name",
        "product_category",
        "product_brand",
        "full_name",
    ]
    return (
        warehouse.sales_fact.join(warehouse.product_dim, "product_id")
        .join(warehouse.customer_dim, "customer_id")
        .select(*SALES_FACT.columns, *attribute_columns)
    )


def customer_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension, then upsert new and changed customers."""
    store = TableStore.scratch(spark)
    loads.append_customers(store, read_snapshot(spark, folder, CUSTOMER))
    merges.merge_customers(store, read_snapshot(spark, folder, CUSTOMER_UPDATES))
    return store.read(CUSTOMER_DIM)


def order_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order dimension, then merge the latest statuses from the status log."""
    shop = read_shop(spark, folder)
    store = TableStore.scratch(spark)
    loads.append_orders(store, shop.orders, shop.items)
    merges.merge_statuses(store, read_snapshot(spark, folder, ORDER_UPDATES))
    return store.read(ORDER_DIM)


def product_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product history, with a validity period for each version."""
    store = TableStore.scratch(spark)
    merges.rebuild_product_history(store, read_snapshot(spark, folder, PRODUCT_UPDATES))
    return store.read(merges.PRODUCT_HISTORY)


def sales_fact_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, apply customer updates, and report the customers whose sales changed."""
    store = TableStore.scratch(spark)
    refresh(read_shop(spark, folder), store)
    return merges.restate_sales(store, read_snapshot(spark, folder, CUSTOMER_UPDATES))


def sales_fact_catch_up(
    spark: SparkSession,
    folder: str,
    first_run: dt.date = dt.date(2023, 12, 28),
    through: dt.date = dt.date(2023, 12, 31),
    repeated_run: dt.date = dt.date(2023, 12, 30),
) -> DataFrame:
    """Load the history, backfill the later daily runs, rerun one, and summarize each date."""
    shop = read_shop(spark, folder)
    store = TableStore.scratch(spark)
    daily_runs.run_daily_loads(shop, store, first_run)
    daily_runs.catch_up(shop, store, through)
    daily_runs.run_daily_loads(shop, store, repeated_run)
    return daily_runs.summarize_loaded_days(store)
