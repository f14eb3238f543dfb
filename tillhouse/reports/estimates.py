"""Approximate aggregations based on small, mergeable, single-pass sketches."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.dashboard.summaries import label_rollup_as_all
from tillhouse.functions.dates import month_label
from tillhouse.functions.money import as_money
from tillhouse.operators.joins import materialize_with_stats, prepare_skew_join
from tillhouse.operators.repeats import replicate_rows
from tillhouse.plans.sales import month_end
from tillhouse.schemas import TEXT, Table, schema
from tillhouse.session import materialize

BUYER_SKETCHES = Table(
    "buyer_sketches", schema(month=TEXT, product_category=TEXT, sketch=BinaryType())
)
# 2**14 registers: at most 8 KiB per sketch, with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids for each month and category."""
    sketch = F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch")
    sketches = lines.groupBy(month_end(), "product_category").agg(sketch)
    return BUYER_SKETCHES.conform(
        sketches.withColumn("month", month_label(F.col("month_end")))
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate buyers by month and category (level 0), month (1), category (2) and overall (3)."""
    cube = sketches.cube("month", "product_category").agg(
        F.grouping_id().cast("int").alias("level"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    buyers = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias("buyers")
    return cube.select(
        "level",
        label_rollup_as_all("month"),
        label_rollup_as_all("product_category"),
        buyers,
    )


def amount_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of line amounts for each category.

    The sketch stores doubles, which lose precision for very large amounts. Its result is only used
    as a cutoff, and the exact decimal amount is selected from the few that round to that cutoff.
    """
    lines = materialize_with_stats(
        lines.selectExpr("product_category", "amount", "line_count AS copies")
    )
    rounded = F.col("amount").cast("double")
    fractions = [percent / 100 for percent in percentiles]
    cutoffs = materialize_with_stats(
        replicate_rows(lines, "copies")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(rounded, fractions, _RANK_ACCURACY).alias("marks"),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "marks"))
    keys = ["product_category", "percentile", "line_count"]
    estimate = F.col("estimate")
    # Lines below the cutoff are grouped under a null estimate, which sorts first.
    running_count = F.sum("copies").over(Window.partitionBy(*keys).orderBy(estimate))
    nearest_amount = F.coalesce(
        F.min(F.when(F.col("reached"), estimate)), F.max(estimate)
    )
    return (
        lines.join(cutoffs, "product_category")
        .select("*", by_percentile.alias("percentile", "mark"))
        .filter(rounded <= F.col("mark"))
        .groupBy(
            *keys, F.when(rounded == F.col("mark"), F.col("amount")).alias("estimate")
        )
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "reached", running_count * 100 >= F.col("line_count") * F.col("percentile")
        )
        .groupBy(*keys)
        .agg(as_money(nearest_amount).alias("estimate"))
    )


def best_sellers(lines: DataFrame, min_share: Fraction = Fraction(1, 200)) -> DataFrame:
    """Return products that account for at least ``min_share`` of a year's sales lines.

    Map-side aggregation leaves one count per product in each task before the shuffle. This is cheap
    compared with the join that builds the lines, so no sketch is used and the counts are exact.
    """
    product_counts = materialize(
        lines.groupBy(F.year("date").alias("year"), "product_id").agg(
            F.sum("line_count").alias("estimated_lines")
        )
    )
    yearly_totals = product_counts.groupBy("year").agg(
        F.sum("estimated_lines").alias("year_lines")
    )
    return product_counts.join(prepare_skew_join(yearly_totals, "year"), "year").filter(
        F.col("estimated_lines") * min_share.denominator
        >= F.col("year_lines") * min_share.numerator
    )
