"""Atomic loads of individual warehouse tables. A failed load raises and commits nothing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes
from tillhouse.plans import dimensions
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.quality.keys import verify_fact
from tillhouse.schemas import CUSTOMER_DIM, DATE_DIM, ORDER_DIM, PRODUCT_DIM, SALES_FACT
from tillhouse.sources.store import LoadTransaction, TableStore

logger = logging.getLogger(__name__)

# Store metadata keys that track incremental loads into the star schema since the last refresh.
DAILY_RUNS = "star/daily_runs"
STREAMED_SALES = "star/has_sales_without_order_lines"


def append_customers(store: TableStore, customers: DataFrame) -> None:
    """Clean operational customers and append them to ``customer_dim``."""
    store.append(CUSTOMER_DIM, dimensions.customer_dim(customers))


def append_products(store: TableStore, products: DataFrame) -> None:
    """Clean operational products and append them to ``product_dim``."""
    store.append(PRODUCT_DIM, dimensions.product_dim(products))


def append_orders(store: TableStore, orders: DataFrame, items: DataFrame) -> None:
    """Append complete order lines to ``order_dim``, atomically with their ``date_dim`` rows."""
    with store.load() as txn:
        append_order_lines(txn, dimensions.order_dim(orders, items))


def append_order_lines(txn: LoadTransaction, lines: DataFrame) -> None:
    """Append cleaned order lines to ``order_dim``, and any new dates to ``date_dim``.

    Both are committed atomically, so a line is never visible before its date. This allows the
    dates to be read from the newly written files instead of computing the lines twice.
    """
    register_dates(txn, txn.append(ORDER_DIM, lines).select("order_date"))


def append_sales(txn: LoadTransaction, sales: DataFrame) -> None:
    """Append rows to the fact table and register their dates, without adding order lines."""
    txn.notes[STREAMED_SALES] = True
    register_dates(txn, txn.append(SALES_FACT, sales).select("date"))


def register_dates(txn: LoadTransaction, dates: DataFrame) -> None:
    """Insert a placeholder row into ``date_dim`` for each new date in single-column ``dates``."""
    txn.append_if_any(DATE_DIM, dimensions.missing_date_rows(txn.read(DATE_DIM), dates))


def append_calendar(store: TableStore, calendar: Calendar = DEFAULT_CALENDAR) -> None:
    """Append the calendar's dates to ``date_dim``, skipping those that already exist."""
    with store.load() as txn:
        existing = txn.read(DATE_DIM)
        if placeholder_count := txn.paths(DATE_DIM) and _count_placeholder_dates(
            existing, calendar
        ):
            logger.warning(
                "%d calendar days stay without attributes; run fill-dates.",
                placeholder_count,
            )
        register_calendar(txn, calendar)


def register_calendar(txn: LoadTransaction, calendar: Calendar) -> None:
    """Insert a fully populated row for each calendar date missing from ``date_dim``."""
    existing = txn.read(DATE_DIM)
    calendar_df = calendar.rows(existing.sparkSession).toDF(*DATE_DIM.columns)
    txn.append_if_any(DATE_DIM, calendar_df.join(existing, "date", "left_anti"))


def _count_placeholder_dates(date_dim: DataFrame, calendar: Calendar) -> int:
    return date_dim.filter(
        calendar.holds(F.col("date")) & F.col("quarter").isNull()
    ).count()


def backfill_date_attributes(store: TableStore) -> None:
    """Backfill null attributes in ``date_dim``, so that the quarterly chart includes all sales."""
    attributes = calendar_attributes(F.col("date"))
    filled_cols = {
        name: F.coalesce(name, derived) for name, derived in attributes.items()
    }
    with store.load() as txn:
        txn.replace(DATE_DIM, txn.read(DATE_DIM).withColumns(filled_cols))


def rebuild_fact(store: TableStore) -> None:
    """Rebuild ``sales_fact`` from the stored dimensions, aborting if any key is orphaned."""
    with store.load() as txn:
        sources = map(txn.read, (ORDER_DIM, PRODUCT_DIM, CUSTOMER_DIM))
        txn.replace(SALES_FACT, dimensions.sales_fact(*sources))
        txn.notes[STREAMED_SALES] = None
        verify_fact(txn.warehouse())
