"""Sales report entry points. Each reads a Parquet export of the shop from ``folder``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import order_dim
from tillhouse.plans.sales import sales_lines
from tillhouse.reports import affinity, customers, estimates, orders, products, trends
from tillhouse.schemas import ORDER_UPDATES, PRODUCT_UPDATES
from tillhouse.sources.snapshots import read_shop, read_snapshot
from tillhouse.sources.store import TableStore


def _read_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_lines(read_shop(spark, folder))


def _read_category_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_lines(read_shop(spark, folder), "product_category")


def category_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per category with month-over-month and year-over-year growth."""
    return trends.month_growth(_read_category_lines(spark, folder))


def rolling_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per category with trailing and year-to-date totals."""
    return trends.rolling_totals(_read_category_lines(spark, folder))


def category_sales_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each category's year-over-year sales change into volume, price and range effects."""
    return trends.year_bridge(_read_category_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by sales for each category and year."""
    return products.top_products(_read_category_lines(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by cumulative sales: A (first 80%), B (next 15%) and C (the rest)."""
    return products.abc_classes(_read_sales_lines(spark, folder))


def sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return discounts per month and category, relative to the list price on the order date."""
    updates = read_snapshot(spark, folder, PRODUCT_UPDATES)
    return products.discounts(_read_category_lines(spark, folder), updates)


def stock_cover(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Return each product's days of stock cover at its recent sales rate."""
    shop = read_shop(spark, folder)
    return products.days_of_cover(
        shop.products, order_dim(shop.orders, shop.items), as_of
    )


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer's purchases from 1 to 5 for recency, frequency and spend."""
    return customers.rfm_scores(_read_sales_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each monthly cohort who buy again in later months."""
    return customers.cohorts(_read_sales_lines(spark, folder))


def order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly order count and the mean, median and 90th-percentile order value."""
    return orders.order_values(_read_sales_lines(spark, folder))


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipped and delivered counts and mean stage durations for each month's new orders."""
    return orders.fulfilment_times(read_snapshot(spark, folder, ORDER_UPDATES))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of orders awaiting shipment and orders in transit."""
    return orders.status_backlog(read_snapshot(spark, folder, ORDER_UPDATES))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five products most often bought in the same order as each product."""
    return affinity.top_copurchased_products(
        affinity.order_baskets(_read_sales_lines(spark, folder))
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products ordered together."""
    return affinity.frequent_itemsets(
        affinity.order_baskets(_read_sales_lines(spark, folder))
    )


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return affinity.centrality(affinity.order_baskets(_read_sales_lines(spark, folder)))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store buyer sketches per month and category, then estimate buyers at every rollup level."""
    store = TableStore.scratch(spark)
    sketches = estimates.buyer_sketches(_read_category_lines(spark, folder))
    store.replace(estimates.BUYER_SKETCHES, sketches)
    return estimates.distinct_buyers(store.read(estimates.BUYER_SKETCHES))


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of line amounts for each category."""
    return estimates.amount_percentiles(_read_category_lines(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that account for at least 0.5% of a year's sales lines."""
    return estimates.best_sellers(_read_sales_lines(spark, folder))
