"""Aggregations for the dashboard charts.

Every function takes weighted sales lines, or aggregates of them at a finer grain than its output.
``group_cols`` lists extra grouping columns, such as a saved view ID, to build one chart per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.gaps import fill_missing_months
from tillhouse.operators.windows import group_sum, row_position, summary_window
from tillhouse.plans.sales import sum_amounts, month_end, totals

QUARTERS = (1, 2, 3, 4)


def monthly_trend(sales_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return sales per month, filling missing months between the first and last sale with 0."""
    return fill_missing_months(
        sum_amounts(sales_df, *group_cols, month_end()), group_cols
    )


def monthly_volume(sales_df: DataFrame) -> DataFrame:
    """Return the monthly trend with each month's ``line_count``."""
    return fill_missing_months(totals(sales_df, month_end()))


def cumulative_trend(sales_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the monthly trend with ``running_amount``, the cumulative sum through each month."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("month_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_trend(sales_df, group_cols).withColumn(
        "running_amount", F.sum("total_amount").over(running_window)
    )


def daily_totals(sales_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return sales per day, omitting days without sales."""
    return sum_amounts(sales_df, *group_cols, "date")


def quarter_totals(sales_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return sales per quarter number and category, aggregated across years.

    Sales outside the calendar range have a null quarter and are excluded from this chart only.
    """
    return sum_amounts(
        sales_df.dropna(subset=["quarter"]), *group_cols, "quarter", "product_category"
    )


def quarter_bars(sales_df: DataFrame) -> DataFrame:
    """Return the quarterly totals with their display order in ``position``."""
    totals_df = quarter_totals(sales_df)
    return summary_window(
        totals_df, ["quarter", "product_category"], position=row_position()
    )


def quarter_series(sales_df: DataFrame) -> DataFrame:
    """Pivot each category's sales into ``q1`` to ``q4``; quarters without sales are null."""
    quarter_aggs = (
        F.sum(F.when(F.col("quarter") == quarter, F.col("total_amount"))).alias(
            f"q{quarter}"
        )
        for quarter in QUARTERS
    )
    return (
        sales_df.dropna(subset=["quarter"])
        .groupBy("product_category")
        .agg(*quarter_aggs)
    )


def line_counts(
    sales_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count sales lines (not products or units) per value of ``label_col``."""
    return sales_df.groupBy(*group_cols, label_col).agg(
        F.sum("line_count").alias("line_count")
    )


def pie_slices(sales_df: DataFrame, label_col: str) -> DataFrame:
    """Return line counts with their ``share`` of the total and ``position`` by descending count."""
    line_count = F.col("line_count")
    return summary_window(
        line_counts(sales_df, label_col),
        [line_count.desc(), label_col],
        position=row_position(),
        all_lines=group_sum(line_count),
    ).select(
        label_col,
        line_count,
        (line_count / F.col("all_lines")).alias("share"),
        "position",
    )
