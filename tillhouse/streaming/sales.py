"""Streaming jobs that update the order dimension, sales fact and dashboard totals.

An item can reference an order of any age, so the order and item lookup tables are partitioned by
order ID bucket. Each micro-batch reads only the partitions that contain its order IDs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.dashboard.star import LiveStar
from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.functions.money import as_money, line_amount
from tillhouse.operators.joins import materialize_with_stats, prepare_skew_join
from tillhouse.operators.repeats import replicate_rows
from tillhouse.plans import dimensions
from tillhouse.plans.loads import append_order_lines, append_sales
from tillhouse.plans.sales import counted_dimensions, totals, apply_line_weights
from tillhouse.schemas import (
    BY_ORDER_BUCKET,
    COUNT,
    DATE,
    ID,
    INT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    Shop,
    Table,
    schema,
)
from tillhouse.sources.store import LoadTransaction, TableStore, StoreView
from tillhouse.streaming.sink import increment_totals, build_store_writer

DASHBOARD_TOTALS = Table(
    "dashboard_totals",
    schema(
        date=DATE,
        product_category=TEXT,
        product_brand=TEXT,
        total_amount=MONEY_TOTAL,
        line_count=COUNT,
    ),
    dated_by="date",
)
ARRIVED_ORDERS = Table(
    "arrived_orders",
    schema(order_id=ID, order_date=DATE, customer_id=ID, order_status=TEXT),
    partitioning=BY_ORDER_BUCKET,
)
ARRIVED_ITEMS = Table(
    "arrived_items",
    schema(order_id=ID, product_id=ID, product_price=MONEY, quantity=INT),
    partitioning=BY_ORDER_BUCKET,
)
_STANDING_ORDERS = Table(
    "standing_orders",
    schema(order_id=ID, date=DATE, customer_id=ID, customer_rows=COUNT),
    partitioning=BY_ORDER_BUCKET,
)


def build_sales_fact_writer(shop: Shop, store: TableStore) -> DataStreamWriter:
    """Build a writer that appends to ``sales_fact``. Only ``shop.items`` is a streaming input."""
    to_weighted_lines = _build_weighted_lines_transform(
        shop.orders, *counted_dimensions(shop)
    )

    def process_batch(txn: LoadTransaction, items_df: DataFrame) -> None:
        sales_df = to_weighted_lines(items_df).withColumn(
            "total_amount", as_money(F.col("amount"))
        )
        append_sales(txn, replicate_rows(sales_df, "line_count"))

    return build_store_writer(
        drop_incomplete_rows(shop.items), store, "sales_fact", process_batch
    )


def build_dashboard_totals_writer(shop: Shop, store: TableStore) -> DataStreamWriter:
    """Build a writer that totals streaming ``shop.items`` by order date, with no lateness limit."""
    group_keys = ["date", "product_category", "product_brand"]
    to_weighted_lines = _build_weighted_lines_transform(
        shop.orders, *LiveStar.of(shop).counted_dimensions(*group_keys)
    )

    def process_batch(txn: LoadTransaction, items_df: DataFrame) -> None:
        increment_totals(
            txn,
            DASHBOARD_TOTALS,
            group_keys,
            totals(to_weighted_lines(items_df), *group_keys),
        )

    return build_store_writer(
        drop_incomplete_rows(shop.items), store, "dashboard_totals", process_batch
    )


def build_order_dim_writer(
    orders_df: DataFrame, items_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that appends each line to ``order_dim`` once its order and item both arrive.

    Either side can be arbitrarily late, so no watermark can safely evict rows. A stream-stream
    join would keep every row in the state store and send each hot order to a single task. Instead,
    both sides are stored as Parquet tables and each batch joins only the relevant partitions.
    """
    combined_df = (
        drop_incomplete_rows(orders_df)
        .select(*ARRIVED_ORDERS.columns)
        .unionByName(
            drop_incomplete_rows(items_df).select(*ARRIVED_ITEMS.columns),
            allowMissingColumns=True,
        )
    )

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        new_orders_df = txn.append(
            ARRIVED_ORDERS, batch_df.filter(F.col("order_date").isNotNull())
        )
        early_items_df = read_rows_for_batch_orders(txn, ARRIVED_ITEMS, new_orders_df)
        new_items_df = txn.append(
            ARRIVED_ITEMS, batch_df.filter(F.col("order_date").isNull())
        )
        known_orders_df = read_rows_for_batch_orders(txn, ARRIVED_ORDERS, new_items_df)
        lines_df = dimensions.order_lines(known_orders_df, new_items_df).unionByName(
            dimensions.order_lines(new_orders_df, early_items_df)
        )
        append_order_lines(txn, lines_df)

    return build_store_writer(
        combined_df,
        store,
        "order_dim",
        process_batch,
        own_tables=[ARRIVED_ORDERS, ARRIVED_ITEMS],
    )


def read_rows_for_batch_orders(
    view: StoreView, table: Table, batch_df: DataFrame
) -> DataFrame:
    """Read rows whose ``order_id`` is in the batch from a table partitioned by order bucket.

    The IDs are materialized with size statistics so that, for a small batch, Spark can broadcast
    them and filter the scan before any shuffle.
    """
    if not view.paths(table):
        return view.read(table)
    order_ids_df = materialize_with_stats(batch_df.select("order_id").distinct())
    buckets = order_ids_df.agg(
        F.collect_set(F.expr(BY_ORDER_BUCKET.expression))
    ).first()[0]
    pruned_df = view.read(table, F.col(BY_ORDER_BUCKET.column).isin(buckets))
    return pruned_df.join(order_ids_df, "order_id", "left_semi")


def _build_weighted_lines_transform(
    orders_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Clean and join the static tables once and return a transform from items to weighted lines."""
    static_store = TableStore.scratch(orders_df.sparkSession)
    clean_orders_df = drop_incomplete_rows(orders_df).withColumnRenamed(
        "order_date", "date"
    )
    customers_df = prepare_skew_join(customers_df, "customer_id")
    static_store.append(
        _STANDING_ORDERS, clean_orders_df.join(customers_df, "customer_id")
    )
    view, products_df = static_store.view(), materialize_with_stats(products_df)

    def to_weighted_lines(items_df: DataFrame) -> DataFrame:
        matched_orders_df = read_rows_for_batch_orders(view, _STANDING_ORDERS, items_df)
        lines_df = items_df.join(matched_orders_df, "order_id").join(
            products_df, "product_id"
        )
        return apply_line_weights(lines_df.withColumn("amount", line_amount()))

    return to_weighted_lines
