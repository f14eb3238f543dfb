"""Build sales lines for reports and charts directly from the operational tables.

A duplicate dimension key fans out every sale that references it. To avoid generating those rows,
each dimension is pre-aggregated with row counts before the join, and each sale is weighted by the
product of the counts. The resulting *weighted lines* have these measures:

``amount``
    The amount of one line.
``line_count``
    The number of identical lines the row represents.
``total_amount``
    Their summed amount. Like ``line_count``, it is additive over any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.functions.money import line_amount
from tillhouse.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    prepare_skew_join,
)
from tillhouse.operators.repeats import count_repeats
from tillhouse.schemas import MONEY_TOTAL, Shop


def sales_lines(shop: Shop, *product_columns: str) -> DataFrame:
    """Return the sales fact as weighted lines, with the requested product columns.

    Also includes ``date``, ``order_id``, ``order_item_id``, ``customer_id``, ``product_id``,
    ``quantity`` and the ``product_price`` paid.
    """
    return join_counted_dimensions(shop, *counted_dimensions(shop, *product_columns))


def counted_dimensions(
    shop: Shop, *product_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return complete products and customers with ``product_rows`` and ``customer_rows`` counts."""
    products = drop_incomplete_rows(shop.products).select(
        "product_id", *product_columns
    )
    customers = drop_incomplete_rows(shop.customers).select("customer_id")
    return count_repeats(products, "product_rows"), count_repeats(
        customers, "customer_rows"
    )


def join_counted_dimensions(
    shop: Shop,
    products: DataFrame,
    customers: DataFrame,
    few_customers: bool = False,
    few_products: bool = False,
) -> DataFrame:
    """Build weighted lines from dimensions with ``product_rows`` and ``customer_rows`` counts.

    The join order minimizes shuffles of the order items, the largest table.
    """
    items = drop_incomplete_rows(shop.items).drop("product_name")
    orders = drop_incomplete_rows(shop.orders).selectExpr(
        "order_id", "customer_id", "order_date AS date"
    )
    products = prepare_skew_join(products, "product_id")
    customers = prepare_skew_join(customers, "customer_id")
    items_with_products = items.join(products, "product_id")
    if fits_broadcast(orders):
        lines = items_with_products.join(orders, "order_id").join(
            customers, "customer_id"
        )
    elif few_customers:
        customer_orders = materialize_with_stats(orders.join(customers, "customer_id"))
        lines = items.join(customer_orders, "order_id").join(products, "product_id")
    elif few_products:
        product_lines = materialize_with_stats(
            materialize_with_stats(items_with_products).join(orders, "order_id")
        )
        lines = product_lines.join(customers, "customer_id")
    else:
        lines = items_with_products.join(
            orders.join(customers, "customer_id"), "order_id"
        )
    return apply_line_weights(lines.withColumn("amount", line_amount()))


def apply_line_weights(lines: DataFrame) -> DataFrame:
    """Derive ``line_count`` and ``total_amount`` from ``amount`` and the dimension row counts."""
    weight_sql = "(product_rows * customer_rows)"
    measures = {
        "line_count": F.expr(weight_sql),
        "total_amount": F.expr(
            f"IF({weight_sql} = 1, amount, amount * {weight_sql})"
        ).cast(MONEY_TOTAL),
    }
    return lines.withColumns(measures).drop("product_rows", "customer_rows")


def summed_measures() -> list[Column]:
    """Return sums of ``total_amount`` and ``line_count``, for weighted lines or their subtotals."""
    return [F.sum(name).alias(name) for name in ("total_amount", "line_count")]


def totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``total_amount`` and ``line_count`` per group."""
    return lines.groupBy(*keys).agg(*summed_measures())


def sum_amounts(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``total_amount`` per group."""
    return lines.groupBy(*keys).agg(F.sum("total_amount").alias("total_amount"))


def month_end() -> Column:
    """Return the last day of the month of ``date``, for use as a grouping key."""
    return F.last_day("date").alias("month_end")
