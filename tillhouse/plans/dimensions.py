"""Transform operational tables into the warehouse's dimension tables and sales fact table.

Rows with missing values are dropped before columns are selected. Duplicate rows and duplicate ids
are not removed, so they fan out in joins; ``tillhouse.quality`` reports where that happens.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, date_literal, in_date_range
from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.functions.money import as_money, line_amount
from tillhouse.functions.text import clean_email, full_name
from tillhouse.schemas import ORDER_DIM, PRODUCT_DIM


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range with fully populated attributes in the date dimension."""

    start: dt.date = dt.date(2021, 1, 1)
    end: dt.date = dt.date(2022, 12, 31)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before it starts on {self.start}."
            )

    def holds(self, date: Column) -> Column:
        """Return whether ``date`` is within the calendar's range."""
        return in_date_range(date, self.start, self.end)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Generate one date dimension row per day."""
        offsets = spark.range((self.end - self.start).days + 1, numPartitions=1)
        date = F.date_add(date_literal(self.start), F.col("id").cast("int"))
        return build_date_rows(offsets.select(date.alias("date")))


DEFAULT_CALENDAR = Calendar()


def build_date_rows(dates: DataFrame) -> DataFrame:
    """Build fully populated date dimension rows from the ``date`` column."""
    return dates.select("date").withColumns(calendar_attributes(F.col("date")))


def missing_date_rows(date_dim: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a placeholder row (only ``date`` set) for each new date in single-column ``dates``."""
    new_dates = (
        dates.toDF("date").dropna().distinct().join(date_dim, "date", "left_anti")
    )
    return date_dim.limit(0).unionByName(new_dates, allowMissingColumns=True)


def date_dim(calendar: Calendar, order_dim: DataFrame) -> DataFrame:
    """Build the date dimension, with placeholder rows for order dates outside the calendar."""
    dates = order_dim.select(F.col("order_date").alias("date"))
    out_of_range = dates.filter(~calendar.holds(F.col("date"))).distinct()
    return calendar.rows(order_dim.sparkSession).unionByName(
        out_of_range, allowMissingColumns=True
    )


def customer_dim(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from complete rows, normalising names and lowercasing emails."""
    return drop_incomplete_rows(customers).select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "phone_number",
        clean_email(F.col("email")).alias("email"),
        "address",
    )


def product_dim(products: DataFrame) -> DataFrame:
    """Build the product dimension from complete rows, dropping description and stock."""
    return drop_incomplete_rows(products).select(*PRODUCT_DIM.columns)


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join orders to their items, dropping orders without items and orphaned items."""
    return orders.join(items, "order_id")


def order_dim(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the order dimension with one row per complete order line, regardless of status."""
    return order_lines(
        drop_incomplete_rows(orders), drop_incomplete_rows(items)
    ).select(*ORDER_DIM.columns)


def sales_fact(
    order_dim: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Build fact rows, with line amounts, from order lines that match a product and a customer."""
    return (
        order_dim.join(product_dim.select("product_id"), "product_id")
        .join(customer_dim.select("customer_id"), "customer_id")
        .select(
            F.col("order_date").alias("date"),
            "order_id",
            "product_id",
            "customer_id",
            as_money(line_amount()).alias("total_amount"),
        )
    )
