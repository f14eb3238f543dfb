"""Aggregates and samples of the fact table that keep the dashboard responsive at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.dashboard.filters import ALL
from tillhouse.dashboard.star import Star
from tillhouse.functions.dates import month_label
from tillhouse.functions.draws import RowRandom
from tillhouse.functions.money import as_money
from tillhouse.operators.windows import top_per_group
from tillhouse.plans.sales import month_end, summed_measures, totals
from tillhouse.schemas import COUNT, INT, MONEY_TOTAL, TEXT, Table, schema
from tillhouse.session import materialize

SALES_CUBE = Table(
    "sales_cube",
    schema(
        level=INT,
        month=TEXT,
        product_category=TEXT,
        product_brand=TEXT,
        total_amount=MONEY_TOTAL,
        line_count=COUNT,
        customer_names=COUNT,
    ),
)
# The bit that each cube dimension sets in the grouping ID (level) when it is rolled up to All.
_GROUPING_BITS = {"month_end": 4, "product_category": 2, "product_brand": 1}
_CUBE_DIMENSIONS = tuple(_GROUPING_BITS)


def label_rollup_as_all(name: str) -> Column:
    """Replace the nulls that mark a rolled-up cube dimension with ``All``."""
    return F.coalesce(name, F.lit(ALL)).alias(name)


def build_sales_cube(star: Star) -> DataFrame:
    """Build a cube of sales, line counts and distinct customer names by month, category and brand.

    ``level`` is the grouping ID: it adds 4 if month is rolled up, 2 for category and 1 for brand.
    This distinguishes a subtotal from a dimension value that is literally ``All``.
    """
    lines = star.lines("product_category", "product_brand", "full_name")
    customer_totals = totals(
        lines, month_end(), "product_category", "product_brand", "full_name"
    )
    first_flags = _first_occurrence_flags()
    base_totals = (
        customer_totals.withColumns(first_flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *summed_measures(), *(F.count_if(flag).alias(flag) for flag in first_flags)
        )
    )
    name_counts = F.array(*map(F.sum, first_flags)).alias("names_by_level")
    cube = base_totals.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("level"), *summed_measures(), name_counts
    )
    return SALES_CUBE.conform(
        cube.withColumn("customer_names", F.col("names_by_level")[F.col("level")])
        .withColumn("month", month_label(F.col("month_end")))
        .withColumns(
            {
                name: label_rollup_as_all(name)
                for name in ("month", *_CUBE_DIMENSIONS[1:])
            }
        )
    )


def _first_occurrence_flags() -> dict[str, Column]:
    """Return a flag per cube level that marks each customer name's first row in its group.

    Summing the flags counts distinct names, whereas ``count_distinct`` would shuffle every row
    eight times. A name has at most one row per cube cell. Three sort orders are enough, since
    every grouping set is a prefix of some rotation of the dimensions.
    """
    flags = {}
    for start in range(len(_CUBE_DIMENSIONS)):
        sort_cols = _CUBE_DIMENSIONS[start:] + _CUBE_DIMENSIONS[:start]
        name_window = Window.partitionBy("full_name").orderBy(*sort_cols)
        level, is_first = (
            sum(_GROUPING_BITS.values()),
            F.row_number().over(name_window) == 1,
        )
        flags[level] = is_first
        for dimension in sort_cols:
            level -= _GROUPING_BITS[dimension]
            is_first |= F.lag(dimension).over(name_window) != F.col(dimension)
            flags[level] = is_first
    return {f"first_at_{level}": flags[level] for level in sorted(flags)}


def sample_by_month(star: Star, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` lines from each month, uniformly and without replacement.

    ``weight`` is the number of lines each sampled line represents. Conceptually, every line gets an
    exponential arrival time and the earliest are selected. Duplicate lines hash to the same value,
    so their earliest arrival times are generated directly: with ``k`` duplicates remaining, the
    gap to the next arrival is exponential with rate ``k``.
    """
    key_cols = ["date", "product_name", "amount"]
    distinct_lines = materialize(
        star.lines("product_name")
        .groupBy(*key_cols)
        .agg(F.sum("line_count").alias("copies"))
    ).select(month_end(), "*")
    monthly_counts = distinct_lines.groupBy("month_end").agg(
        F.sum("copies").alias("month_lines")
    )

    copy_number = F.col("turn")
    copies = F.col("copies")
    gap = -F.log(RowRandom(seed, *key_cols, copy_number).fraction("gap")) / (
        copies - copy_number + 1
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(copy_number)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def select_earliest(
        df: DataFrame, copy_numbers: Column, arrival_time: Column
    ) -> DataFrame:
        arrivals_df = df.withColumn("turn", copy_numbers).withColumn(
            "wait", arrival_time
        )
        return top_per_group(
            arrivals_df, ["month_end"], ["wait", *key_cols], size, "sample_no"
        )

    # A duplicate can only be sampled if its first copy is, so only explode those candidates.
    candidates_df = select_earliest(distinct_lines, F.lit(1), gap)
    all_copy_numbers = F.explode(
        F.sequence(F.lit(1), F.least(copies, F.lit(size)).cast("int"))
    )
    sampled_df = select_earliest(
        candidates_df, all_copy_numbers, F.sum(gap).over(running_window)
    )
    return sampled_df.join(monthly_counts, "month_end").select(
        "month_end",
        "sample_no",
        "date",
        "product_name",
        as_money(F.col("amount")).alias("total_amount"),
        (F.col("month_lines") / F.least("month_lines", F.lit(size))).alias("weight"),
    )
