"""Product reports: top sellers, ABC classification, discounts and stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range
from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.changes import with_value_at_day_start
from tillhouse.operators.repeats import count_where
from tillhouse.operators.windows import (
    group_sum,
    row_position,
    running_sum,
    range_partitioned_window,
    top_per_group,
)
from tillhouse.plans.sales import sum_amounts, month_end

# A product gets the first class whose limit exceeds the sales percentage of higher-ranked products.
CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}


def top_products(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by sales for each year and category, breaking ties by lowest id."""
    group_cols = ["year", "product_category"]
    sales = (
        lines.withColumn("year", F.year("date"))
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("total_amount").alias("total_amount"),
            F.sum(F.col("quantity") * F.col("line_count")).alias("units"),
        )
    )
    top_ranked = top_per_group(
        sales, group_cols, [F.desc("total_amount"), "product_id"], limit
    )
    return top_ranked.select(
        *group_cols, "position", "product_id", "total_amount", "units"
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share of sales."""
    amount = F.col("total_amount")
    running_total = F.col("running")
    grand_total = F.col("whole")
    ranked = range_partitioned_window(
        sum_amounts(lines, "product_id").filter(amount > 0),
        [],
        [amount.desc(), "product_id"],
        position=row_position(),
        running=running_sum(amount),
        whole=group_sum(amount),
    )
    class_exprs = (
        F.when((running_total - amount) * 100 < grand_total * percent, name)
        for name, percent in CLASS_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        amount,
        "position",
        safe_divide(running_total, grand_total).alias("running_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )


def discounts(lines: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Compare amounts paid with the list price as of the order date, by month and category."""
    prices = product_updates.withColumnRenamed("product_price", "list_price")
    priced_lines = with_value_at_day_start(
        lines, prices.dropna(subset=["list_price"]), "product_id", "list_price"
    )
    list_price = F.col("list_price")
    return priced_lines.groupBy(month_end(), "product_category").agg(
        F.sum("line_count").alias("line_count"),
        count_where(list_price.isNull(), "line_count").alias("unpriced_lines"),
        count_where(F.col("product_price") < list_price, "line_count").alias(
            "discounted_lines"
        ),
        total(F.when(list_price.isNotNull(), F.col("total_amount"))).alias(
            "paid_amount"
        ),
        total(F.col("quantity") * F.col("line_count") * list_price).alias(
            "list_amount"
        ),
    )


def days_of_cover(
    products: DataFrame, order_dim: DataFrame, as_of: dt.date, days: int = 90
) -> DataFrame:
    """Compute each product's stock cover from its sales rate over the ``days`` ending on ``as_of``.

    If a product has multiple catalogue rows, its minimum stock is used.
    """
    min_stock = F.min("product_quantity").alias("stock")
    stock = drop_incomplete_rows(products).groupBy("product_id").agg(min_stock)
    is_recent = in_date_range(
        F.col("order_date"), as_of - dt.timedelta(days=days - 1), as_of
    )
    sales = (
        order_dim.filter(is_recent)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    available_stock = F.greatest("stock", F.lit(0)).cast("long")
    return (
        stock.join(sales, "product_id", "left")
        .fillna(0, ["units_sold"])
        .withColumn(
            "days_of_cover", safe_divide(available_stock * days, F.col("units_sold"))
        )
    )
