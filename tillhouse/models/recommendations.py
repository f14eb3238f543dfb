"""Product recommendations using item-to-item collaborative filtering.

Two products are linked if they co-occur in at least two orders. A link's strength is the fraction
of the first product's orders that contain the second. A candidate's score is the total strength of
its links from all products the customer has purchased.

A best seller is linked to most of the catalogue, so expanding every link would approach a cross
join of customers and products. Three steps compute the exact top-k while avoiding that (Cao and
Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004):

1. Use a few strong links to compute a lower bound on the customer's k-th highest score.
2. Expand all links except weak ones whose combined strength is well below that bound.
   This pruning budget is split equally among the customer's high-degree products.
3. Look up the pruned links only for candidates that could still reach the top-k.

Links are shuffled to each customer's partition as arrays and aggregated locally. Each task emits
only the partial scores that can still reach the top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import (
    materialize_with_stats,
    repartition_for_aggregation,
    prepare_skew_join,
)
from tillhouse.operators.repeats import count_repeats, replicate_with_index
from tillhouse.operators.unions import union_all
from tillhouse.operators.windows import (
    row_position,
    range_partitioned_window,
    top_per_group,
)
from tillhouse.workspace import Workspace

# Smoothing: pseudo-count of single-item orders that down-weights links from rarely ordered products.
PRIOR_ORDERS = 5
# Fixed-point scale for strengths, so that sums do not depend on aggregation order.
STRENGTH_SCALE = 1 << 24
# The links pruned in step 2 sum to less than the lower bound divided by this.
_MARGIN = 2
# Initial number of links scanned per product in step 2, doubled until the rest can be pruned.
_LEAST_DEPTH = 16
# Maximum number of links per array.
_PAGE_LINKS = 128
# Customers with more products than this are aggregated across multiple tasks to avoid skew.
_MANY_PRODUCTS = 5_000

_RECOMMENDATION_KEY = ["customer_id", "other"]


def recommend(lines: DataFrame, before: dt.date, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products that each customer had not purchased by ``before``.

    A positive ``score`` is the total link strength from the customer's purchases. Remaining slots
    are filled by popularity with negative scores, so a list is only short if no products are left.
    Ties are broken by lowest id, so a shorter list is always a prefix of a longer one.
    """
    training_lines = lines.filter(F.col("date") < date_literal(before))
    with Workspace(lines.sparkSession) as workspace:
        training_lines = workspace.store(
            training_lines.selectExpr("customer_id", "order_id", "product_id AS item")
        )
        links = workspace.store(
            _build_item_links(Baskets.of(training_lines, "order_id", "item"), workspace)
        )
        pages = workspace.store(_paginate_links(links))
        purchases = workspace.store(_customer_purchases(training_lines, links))
        customers = workspace.store(
            _with_score_thresholds(purchases, pages, limit, workspace)
        )
        related = _score_candidates(
            purchases, customers, links, pages, limit, workspace
        )
        popular = _popular_candidates(purchases, customers.filter("floor = 0"), limit)
        candidates = workspace.store(
            related.unionByName(popular, allowMissingColumns=True)
        )
        score = F.coalesce(F.sum("strength") / STRENGTH_SCALE, -F.min("rank")).alias(
            "score"
        )
        scored = (
            repartition_for_aggregation(candidates, candidates.count(), "customer_id")
            .groupBy(*_RECOMMENDATION_KEY)
            .agg(score)
        )
        top_k = top_per_group(
            scored, ["customer_id"], [F.desc("score"), "other"], limit
        )
        return materialize_with_stats(
            top_k.selectExpr("customer_id", "position", "other AS product_id", "score")
        )


def _build_item_links(baskets: Baskets, workspace: Workspace) -> DataFrame:
    """Build the link table: ``item``, ``other``, ``strength`` and ``rank`` within each item."""
    strength = F.ceil(
        F.col("shared") * STRENGTH_SCALE / (F.col("baskets") + PRIOR_ORDERS)
    )
    pair_counts = baskets.recurring_pairs().join(
        prepare_skew_join(baskets.item_counts(), "item"), "item"
    )
    links = workspace.store(
        pair_counts.select("item", "other", strength.cast("int").alias("strength"))
    )
    return range_partitioned_window(
        links, ["item"], [F.desc("strength"), "other"], rank=row_position()
    )


def _paginate_links(links: DataFrame) -> DataFrame:
    """Group each item's links, strongest first, into pages of ``others`` and ``strengths`` arrays."""
    paged = links.withColumn("page", F.expr(f"(rank - 1) DIV {_PAGE_LINKS}"))
    return (
        repartition_for_aggregation(paged, links.count(), "item", "page")
        .groupBy("item", "page")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "other", "strength"))).alias(
                "links"
            )
        )
        .selectExpr(
            "item", "page", "links.other AS others", "links.strength AS strengths"
        )
    )


def _customer_purchases(training_lines: DataFrame, links: DataFrame) -> DataFrame:
    """Return each customer's distinct items, with each item's link count as ``degree``.

    ``stops`` holds the strength of the next link at each possible cutoff depth in step 2.
    """
    is_cutoff = F.col("rank").isin(
        [(_LEAST_DEPTH << doublings) + 1 for doublings in range(48)]
    )
    cutoff_strengths = F.sort_array(
        F.collect_list(F.when(is_cutoff, F.col("strength"))), asc=False
    )
    link_stats = links.groupBy("item").agg(
        F.count("*").alias("degree"), cutoff_strengths.alias("stops")
    )
    customer_items = training_lines.select("customer_id", "item")
    purchases = repartition_for_aggregation(
        customer_items, customer_items.count(), *customer_items.columns
    ).distinct()
    return purchases.join(prepare_skew_join(link_stats, "item"), "item", "left").fillna(
        0, ["degree"]
    )


def _with_score_thresholds(
    purchases: DataFrame, pages: DataFrame, limit: int, workspace: Workspace
) -> DataFrame:
    """Step 1: compute each customer's lower bound (``floor``), ``products`` and ``long_lists`` counts.

    The highest-degree item is scanned deep enough to yield ``limit`` unpurchased products if any
    item can. A customer with a lower bound of 0, for whom nothing is pruned, therefore has few links.
    """
    customers = workspace.store(
        purchases.groupBy("customer_id").agg(
            F.count("*").alias("products"),
            F.count_if(F.col("degree") > _LEAST_DEPTH).alias("long_lists"),
            F.max_by("item", "degree").alias("best_linked"),
        )
    )
    depth_expr = (
        f"least(degree, IF(item = best_linked, products, 0) + {limit:d}) AS depth"
    )
    scans = purchases.join(customers, "customer_id").selectExpr(
        "customer_id", "products", "item", depth_expr, "0L AS needed"
    )
    thresholds = union_all(
        _score_thresholds(scores, limit)
        for scores in _partial_scores(workspace.store(scans), pages)
    )
    return customers.join(thresholds, "customer_id", "left").fillna(0, ["floor"])


def _score_candidates(
    purchases: DataFrame,
    customers: DataFrame,
    links: DataFrame,
    pages: DataFrame,
    limit: int,
    workspace: Workspace,
) -> DataFrame:
    """Steps 2 and 3: return all ``strength`` contributions for products that can reach the top-k."""
    cutoffs_passed = F.expr(
        f"array_size(filter(stops, next -> next * long_lists * {_MARGIN} > floor))"
    )
    scans = workspace.store(
        purchases.join(customers, "customer_id")
        .withColumn("passed", F.coalesce(cutoffs_passed, F.lit(0)))
        .selectExpr(
            "customer_id",
            "products",
            "item",
            f"least(degree, shiftleft({_LEAST_DEPTH}L, passed)) AS depth",
            f"floor - floor DIV {_MARGIN} AS needed",
            "get(stops, passed) AS skipped",
        )
    )
    partial_scores = workspace.store(union_all(_partial_scores(scans, pages)))

    truncated_scans = scans.filter("skipped IS NOT NULL")
    slack = truncated_scans.groupBy("customer_id").agg(F.sum("skipped").alias("slack"))
    bounds = _score_thresholds(partial_scores, limit).join(slack, "customer_id", "left")
    candidates = workspace.store(
        partial_scores.join(
            prepare_skew_join(bounds, "customer_id"), "customer_id", "left"
        )
        .filter("strength + coalesce(slack, 0) >= coalesce(floor, 0)")
        .select(*_RECOMMENDATION_KEY, "strength")
    )
    lookups = candidates.drop("strength").join(truncated_scans, "customer_id")
    tail_links = links.filter(F.col("rank") > _LEAST_DEPTH)
    pruned_links = lookups.join(tail_links, ["item", "other"]).filter("rank > depth")
    return candidates.union(pruned_links.select(*candidates.columns))


def _partial_scores(scans: DataFrame, pages: DataFrame) -> list[DataFrame]:
    """Sum the top ``depth`` links of each purchase, keeping scores of at least ``needed``.

    Each customer appears in only one returned DataFrame. The first is partitioned by customer.
    """
    is_small = F.col("products") <= _MANY_PRODUCTS
    exploded_count, skewed_count = scans.agg(
        F.sum(F.when(is_small, F.col("depth") + 1)), F.count_if(~is_small)
    ).first()
    page_dfs = [
        repartition_for_aggregation(
            _lookup_link_pages(scans.filter(is_small), pages),
            exploded_count or 0,
            "customer_id",
        )
    ]
    if skewed_count:
        page_dfs.append(_lookup_link_pages(scans.filter(~is_small), pages))
    return list(map(_sum_link_strengths, page_dfs))


def _lookup_link_pages(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each scan to its link pages up to ``depth``. Items without links get an empty page."""
    page = F.expr(f"explode(sequence(0L, greatest(depth - 1, 0) DIV {_PAGE_LINKS}))")
    slice_length = f"INT(least(depth - page * {_PAGE_LINKS}, {_PAGE_LINKS}))"
    return (
        scans.withColumn("page", page)
        .join(pages, ["item", "page"], "left")
        .selectExpr(
            "customer_id",
            "needed",
            "item",
            f"coalesce(slice(others, 1, {slice_length}), array()) AS others",
            f"slice(strengths, 1, {slice_length}) AS strengths",
        )
    )


def _sum_link_strengths(lists: DataFrame) -> DataFrame:
    """Sum link strengths per customer and candidate, keeping totals of at least ``needed``.

    Each item is prepended to its own links, so position 0 flags it as purchased and excludes it.
    """
    return (
        lists.selectExpr(
            "*", "posexplode(concat(array(item), others)) AS (place, other)"
        )
        .groupBy(*_RECOMMENDATION_KEY, "needed")
        .agg(
            F.expr("sum(get(strengths, place - 1)) AS strength"),
            F.min("place").alias("place"),
        )
        .filter("place > 0 AND strength >= needed")
        .select(*_RECOMMENDATION_KEY, "strength")
    )


def _exclude_purchased(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    return candidates.join(
        purchases.withColumnRenamed("item", "other"), _RECOMMENDATION_KEY, "left_anti"
    )


def _score_thresholds(partial_scores: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit``-th highest score as ``floor`` for each customer with enough candidates."""
    top_k = top_per_group(partial_scores, ["customer_id"], [F.desc("strength")], limit)
    return top_k.filter(F.col("position") == limit).selectExpr(
        "customer_id", "strength AS floor"
    )


def _popular_candidates(
    purchases: DataFrame, customers: DataFrame, limit: int
) -> DataFrame:
    """Return enough popular, unpurchased products to fill ``limit`` slots for each customer."""
    buyer_counts = count_repeats(purchases.selectExpr("item AS other"), "buyers")
    ranked = range_partitioned_window(
        buyer_counts, [], [F.desc("buyers"), "other"], rank=row_position()
    )
    candidate_ranks = replicate_with_index(
        customers.selectExpr("customer_id", f"products + {limit:d} AS rank"), "rank"
    )
    return _exclude_purchased(
        candidate_ranks.join(ranked, "rank").select(*_RECOMMENDATION_KEY, "rank"),
        purchases,
    )
