"""Data-quality reports on a Parquet export of the shop in ``folder``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import DEFAULT_CALENDAR, customer_dim, order_dim
from tillhouse.plans.refresh import refresh
from tillhouse.plans.sales import sales_lines
from tillhouse.quality import accounts, audits, keys, monitors
from tillhouse.schemas import CUSTOMER, PRODUCT, PRODUCT_UPDATES
from tillhouse.sources.snapshots import read_shop, read_snapshot
from tillhouse.sources.store import TableStore


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then count the stored rows with orphaned foreign keys."""
    store = TableStore.scratch(spark)
    refresh(read_shop(spark, folder), store)
    return keys.key_report(store.view().warehouse())


def date_match_count(spark: SparkSession, folder: str) -> DataFrame:
    """Check each order date against the calendar, before the missing dates are added."""
    shop = read_shop(spark, folder)
    return keys.calendar_coverage(
        order_dim(shop.orders, shop.items), DEFAULT_CALENDAR.rows(spark)
    )


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source column's missing values and the rows dropped solely because of them."""
    return audits.missing_values(read_shop(spark, folder))


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate ids that would fan out sales."""
    return audits.find_duplicate_ids(read_shop(spark, folder))


def lost_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and amount of order items dropped at each step of the fact build."""
    return audits.summarize_item_outcomes(read_shop(spark, folder))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders excluded from the warehouse because they have no complete items."""
    shop = read_shop(spark, folder)
    return audits.find_orders_without_items(shop.orders, shop.items)


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the accounts that share an email address or a phone number."""
    return accounts.group_linked_accounts(
        customer_dim(read_snapshot(spark, folder, CUSTOMER))
    )


def multiplied_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly sales in the source, fact and charts to show fan-out from duplicate ids."""
    return monitors.measure_join_fanout(sales_lines(read_shop(spark, folder)))


def unusual_sales_days(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Return the days up to ``as_of`` with duplicated items or an anomalous line count."""
    return monitors.detect_anomalous_days(sales_lines(read_shop(spark, folder)), as_of)


def catalogue_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose ``product_dim`` rows differ between the daily build and the stream."""
    return monitors.catalogue_differences(
        read_snapshot(spark, folder, PRODUCT),
        read_snapshot(spark, folder, PRODUCT_UPDATES),
    )
