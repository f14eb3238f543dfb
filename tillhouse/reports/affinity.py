"""Market basket analysis. A basket is the set of products in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.centrality import basket_pagerank
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.windows import top_per_group


def order_baskets(lines: DataFrame) -> Baskets:
    """Group sales lines into one basket per order."""
    return Baskets.of(lines, basket="order_id", item="product_id")


def top_copurchased_products(baskets: Baskets, limit: int = 5) -> DataFrame:
    """Return each product's most frequently co-purchased products, with at least two shared orders.

    ``lift`` is the ratio of observed co-occurrences to those expected by chance.
    """
    top_pairs = top_per_group(
        baskets.recurring_pairs(), ["item"], [F.desc("shared"), "other"], limit
    )
    item_counts = materialize_with_stats(
        baskets.item_counts().select("item", F.col("baskets").cast("double"))
    )
    expected_count = F.col("baskets") * F.col("other_baskets") / baskets.count()
    return (
        top_pairs.join(item_counts, "item")
        .join(item_counts.toDF("other", "other_baskets"), "other")
        .select(
            F.col("item").alias("product_id"),
            "position",
            F.col("other").alias("other_product_id"),
            F.col("shared").alias("pair_orders"),
            (F.col("shared") / expected_count).alias("lift"),
        )
    )


def frequent_itemsets(
    baskets: Baskets,
    min_orders: int = 5,
    least_share: Fraction = Fraction(1, 10_000),
    largest: int = 4,
) -> DataFrame:
    """Return the itemsets that meet minimum support, as ascending product ids padded with nulls."""
    min_support = max(min_orders, math.ceil(baskets.count() * least_share))
    return baskets.frequent_sets(min_support, largest).select(
        *(
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(largest)
        ),
        F.col("shared").alias("order_count"),
    )


def centrality(baskets: Baskets) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    edges = materialize_with_stats(baskets.ordinary_ties())
    scores = baskets.partner_counts(edges).join(
        basket_pagerank(edges, baskets.wide), "item"
    )
    return scores.withColumnRenamed("item", "product_id")
