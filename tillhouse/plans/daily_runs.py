"""Incremental daily loads that keep the star schema current without a full rebuild."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.functions.dates import in_date_range
from tillhouse.functions.money import total
from tillhouse.operators.joins import materialize_with_stats, filter_to_key_range
from tillhouse.plans import dimensions
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.loads import DAILY_RUNS, register_calendar, register_dates
from tillhouse.quality.keys import verify_fact
from tillhouse.schemas import (
    CUSTOMER_DIM,
    ORDER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    Shop,
    Table,
)
from tillhouse.sources.store import LoadTransaction, TableStore
from tillhouse.workspace import short_lived_scratch

logger = logging.getLogger(__name__)

_DAY = dt.timedelta(days=1)


def run_daily_loads(
    shop: Shop,
    store: TableStore,
    start_date: dt.date,
    end_date: dt.date | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Run the daily load for ``start_date``, or every day through ``end_date``, in one transaction.

    The customer and product dimensions are synced with the source. Order lines and sales for those
    days are overwritten, so reruns are idempotent and pick up late-arriving orders. The initial
    load also backfills all earlier days. Other days are restated only where one of their customers
    or products was added or removed. A sale with an orphaned key fails the run.
    """
    end_date = end_date or start_date
    if end_date < start_date:
        raise ValueError(
            f"The runs end on {end_date}, before they start on {start_date}."
        )
    with short_lived_scratch(store.spark), store.load() as txn:
        since = (
            start_date if txn.notes.get(DAILY_RUNS) or txn.paths(SALES_FACT) else None
        )
        customer_ids = _sync_dimension(
            txn, CUSTOMER_DIM, dimensions.customer_dim(shop.customers)
        )
        product_ids = _sync_dimension(
            txn, PRODUCT_DIM, dimensions.product_dim(shop.products)
        )
        out_of_range_lines = txn.read(ORDER_DIM).filter(
            ~in_date_range(F.col("order_date"), since, end_date)
        )
        _restate_sales(txn, out_of_range_lines, customer_ids, product_ids)

        lines = txn.replace_days(
            ORDER_DIM, since, end_date, _build_order_lines(shop, since, end_date)
        )
        register_calendar(txn, calendar)
        register_dates(txn, lines.select("order_date"))
        txn.replace_days(SALES_FACT, since, end_date, _build_sales(txn, lines))
        verify_fact(txn.warehouse(since, end_date))
        txn.notes[DAILY_RUNS] = _add_run_span(
            txn.notes.get(DAILY_RUNS), start_date, end_date, since
        )
    logger.info("Published the daily runs from %s to %s.", start_date, end_date)


def catch_up(
    shop: Shop,
    store: TableStore,
    through: dt.date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Run all pending daily loads, up to and including ``through``.

    Resumes on the day after the latest run. After a full refresh, resumes on the last loaded order
    date, which may be incomplete.
    """
    view = store.view()
    if runs := view.notes.get(DAILY_RUNS):
        start_date = dt.date.fromisoformat(runs["spans"][-1][1]) + _DAY
    else:
        loaded_lines = view.read_days(ORDER_DIM, None, through)
        start_date = loaded_lines.agg(F.max("order_date")).first()[0] or through
    if start_date <= through:
        run_daily_loads(shop, store, start_date, through, calendar)


def summarize_loaded_days(store: TableStore) -> DataFrame:
    """Return each date's line count and total amount, and the daily run that loaded it."""
    view, date = store.view(), F.col("date")
    runs = view.notes.get(DAILY_RUNS) or {}
    spans = typed_literal(runs.get("spans", []), "array<array<date>>")
    has_daily_run = F.exists(spans, lambda span: date.between(span[0], span[1]))
    backfill_date = F.lit(runs.get("history")).cast("date")
    return (
        view.read(SALES_FACT)
        .groupBy(date)
        .agg(
            F.count("*").alias("line_count"),
            total("total_amount").alias("total_amount"),
        )
        .withColumn("run_date", F.when(has_daily_run, date).otherwise(backfill_date))
    )


def _sync_dimension(
    txn: LoadTransaction, dimension: Table, source: DataFrame
) -> DataFrame:
    """Sync a dimension with ``source`` and return the keys whose row count changed."""
    key = dimension.columns[0]
    net_change = F.sum("change").alias("change")
    existing = txn.read(dimension).withColumn("change", F.lit(-1))
    deltas = source.withColumn("change", F.lit(1)).unionByName(existing)
    changes = materialize_with_stats(
        deltas.groupBy(*dimension.columns).agg(net_change).filter("change != 0")
    )
    if not changes.isEmpty():
        txn.upsert(
            dimension, changes.select(key), source.join(changes, key, "left_semi")
        )
    return changes.groupBy(key).agg(net_change).filter("change != 0").select(key)


def _restate_sales(
    txn: LoadTransaction,
    lines: DataFrame,
    customer_ids: DataFrame,
    product_ids: DataFrame,
) -> None:
    """Rebuild the sales for ``lines`` that reference any of the given customers or products."""
    customer_lines = lines.join(customer_ids, "customer_id", "left_semi")
    product_lines = lines.join(product_ids, "product_id", "left_semi")
    product_only_lines = product_lines.join(customer_ids, "customer_id", "left_anti")
    lines = materialize_with_stats(customer_lines.unionByName(product_only_lines))
    if not lines.isEmpty():
        keys = lines.selectExpr(
            "order_date AS date", "order_id", "product_id", "customer_id"
        )
        txn.upsert(SALES_FACT, keys, _build_sales(txn, lines))


def _build_order_lines(
    shop: Shop, since: dt.date | None, end_date: dt.date
) -> DataFrame:
    orders = shop.orders.filter(in_date_range(F.col("order_date"), since, end_date))
    if since is None:
        return dimensions.order_dim(orders, shop.items)
    # Items have no date, but order ids increase over time, so an id filter can skip old files.
    orders = materialize_with_stats(orders)
    return dimensions.order_dim(
        orders, filter_to_key_range(shop.items, orders, "order_id")
    )


def _build_sales(txn: LoadTransaction, lines: DataFrame) -> DataFrame:
    return dimensions.sales_fact(lines, txn.read(PRODUCT_DIM), txn.read(CUSTOMER_DIM))


def _add_run_span(
    runs: dict | None, start_date: dt.date, end_date: dt.date, since: dt.date | None
) -> dict:
    """Merge a date range into the run metadata's ``spans``; ``history`` dates the backfill run."""
    runs = runs or {"spans": [], "history": None if since else start_date.isoformat()}
    spans = []
    for start, end in sorted(
        [*runs["spans"], [start_date.isoformat(), end_date.isoformat()]]
    ):
        if spans and (dt.date.fromisoformat(start) - _DAY).isoformat() <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return runs | {"spans": spans}
