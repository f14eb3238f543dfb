"""Exact co-occurrence counts over baskets of any size. No basket is dropped or truncated.

An ordinary basket has a bounded number of items, and its pairs are generated from a single array.
A *wide* basket is never collected into one row or task, and an item's pairs are not generated from
its widest basket: a recurring pair must also occur in another, so the widest only needs a lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    materialize_with_stats,
    repartition_for_aggregation,
    prepare_skew_join,
    repartition_for_fanout,
)
from tillhouse.operators.repeats import count_repeats
from tillhouse.operators.unions import union_all
from tillhouse.session import materialize

# Maximum number of rows from one basket that are collected or paired at once.
BLOCK_ROWS = 512


@dataclass(frozen=True)
class Baskets:
    """An index of the items in each basket."""

    ordinary: DataFrame
    """One row per ``basket``, with an array of its distinct ``items``."""
    wide: DataFrame
    """One row per ``basket`` and distinct ``item``, with the basket's ``width``."""
    block_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, basket: str, item: str, block_rows: int = BLOCK_ROWS
    ) -> Baskets:
        """Index two id columns of ``df``. Baskets with more than ``block_rows`` rows are wide."""
        df = materialize(df.select(basket, item).toDF("basket", "item"))
        sizes = count_repeats(df.select("basket"), "rows")
        wide_keys = materialize_with_stats(sizes.filter(F.col("rows") > block_rows))
        ordinary = df.join(wide_keys, "basket", "left_anti").groupBy("basket")
        wide_items = df.join(wide_keys, "basket", "left_semi").distinct()
        widths = prepare_skew_join(
            count_repeats(wide_items.select("basket"), "width"), "basket"
        )
        wide = wide_items.join(widths, "basket")
        return cls(
            materialize(ordinary.agg(F.collect_set("item").alias("items"))),
            # limit(0) lets the optimizer prune all wide-basket branches when there are none.
            wide.limit(0) if wide_keys.isEmpty() else materialize_with_stats(wide),
            block_rows,
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self.ordinary.select("basket")
            .union(self.wide.select("basket").distinct())
            .count()
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        ordinary_items = self.ordinary.select(F.explode("items").alias("item"))
        return count_repeats(ordinary_items.union(self.wide.select("item")), "baskets")

    def ordinary_ties(self) -> DataFrame:
        """Count ``shared`` ordinary baskets per ``item`` and ``other``, in both directions."""
        pairs = _unique_item_pairs(
            self.ordinary.withColumn("items", F.sort_array("items"))
        )
        (num_pairs,) = self.ordinary.selectExpr(
            "sum(size(items) * (size(items) - 1L) DIV 2)"
        ).first()
        pairs = repartition_for_aggregation(
            pairs.drop("basket"), num_pairs or 0, "item", "other"
        )
        pair_counts = count_repeats(pairs, "shared")
        return pair_counts.selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "shared"
        )

    def recurring_pairs(self, at_least: int = 2) -> DataFrame:
        """Return ``item``, ``other`` pairs with ``shared >= at_least``, in both directions."""
        if at_least < 2:
            raise ValueError(
                "Pairs that occur only once can be counted, but not listed."
            )
        pairs = self._ties_beyond_widest(self.ordinary_ties(), at_least - 1)
        pair_counts = pairs.selectExpr(
            "item", "other", "elsewhere + INT(in_widest) AS shared"
        )
        return pair_counts.filter(F.col("shared") >= at_least)

    def partner_counts(self, ordinary_pairs: DataFrame | None = None) -> DataFrame:
        """Count distinct co-occurring items (``partners``) for each ``item`` that has any.

        Pass ``ordinary_pairs`` to reuse a precomputed result of ``ordinary_ties()``.
        """
        pairs = self.ordinary_ties() if ordinary_pairs is None else ordinary_pairs
        pairs_outside_widest = self._ties_beyond_widest(pairs, 1).filter(
            "NOT in_widest"
        )
        return (
            self._widest()
            .selectExpr("item", "width - 1 AS partners")
            .unionByName(pairs_outside_widest.selectExpr("item", "1 AS partners"))
            .groupBy("item")
            .agg(F.sum("partners").alias("partners"))
            .filter("partners > 0")
        )

    def frequent_sets(self, at_least: int, largest: int) -> DataFrame:
        """Find frequent itemsets of size 2 to ``largest`` with minimum support ``at_least``.

        Returns sorted ``items`` arrays and their ``shared`` basket counts. An itemset is stored as
        a ``prefix`` plus one ``item``, rarest item first to limit the fan-out of each prefix. Two
        frequent itemsets with the same prefix in the same basket are joined into a larger candidate.
        """
        frequent_items = materialize_with_stats(
            self.item_counts().filter(F.col("baskets") >= at_least)
        )
        filtered_baskets = self._restricted_to(frequent_items)
        frequent_pairs = materialize_with_stats(
            filtered_baskets.recurring_pairs(at_least)
        )
        ordered_pairs = materialize_with_stats(
            frequent_pairs.join(frequent_items, "item")
            .join(frequent_items.toDF("other", "other_baskets"), "other")
            .filter(
                "baskets < other_baskets OR (baskets = other_baskets AND item < other)"
            )
            .selectExpr("array(item) AS prefix", "other AS item", "shared")
        )
        levels = [ordered_pairs]
        candidates = filtered_baskets._places_of_pairs(ordered_pairs)
        for _ in range(largest - 2):
            # Materialize only occurrences of frequent itemsets; candidates are counted on the fly.
            occurrences = materialize_with_stats(
                candidates.join(self._with_blocks(levels[-1]), ["prefix", "item"])
            )
            candidates = _join_siblings(occurrences, frequent_pairs)
            support_counts = count_repeats(
                candidates.select("prefix", "item"), "shared"
            )
            levels.append(
                materialize_with_stats(
                    support_counts.filter(F.col("shared") >= at_least)
                )
            )
        return union_all(levels).select(
            F.sort_array(_full_itemset()).alias("items"), "shared"
        )

    def _restricted_to(self, item_counts: DataFrame) -> Baskets:
        """Keep only items in ``item_counts``, rarest first. Wide baskets retain their ``width``."""
        ordinary_items = self.ordinary.select(
            "basket", F.explode("items").alias("item")
        )
        items_by_frequency = F.sort_array(F.collect_list(F.struct("baskets", "item")))[
            "item"
        ]
        ordinary = (
            ordinary_items.join(item_counts, "item")
            .groupBy("basket")
            .agg(items_by_frequency.alias("items"))
        )
        wide = self.wide.join(item_counts, "item", "left_semi")
        return Baskets(
            materialize(ordinary.filter("size(items) > 1")), wide, self.block_rows
        )

    def _places_of_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return a superset of the occurrences of ``pairs`` as ``basket``, ``prefix``, ``item``."""
        ordinary = _unique_item_pairs(self.ordinary).selectExpr(
            "basket", "array(item) AS prefix", "other AS item"
        )
        wide = (
            repartition_for_fanout(self.wide, "basket", "item")
            .select("basket", F.array("item").alias("prefix"))
            .join(pairs.drop("shared"), "prefix")
            .join(self.wide, ["basket", "item"], "left_semi")
        )
        return ordinary.unionByName(wide)

    def _with_blocks(self, itemsets: DataFrame) -> DataFrame:
        """Return ``prefix``, ``item`` and the number of ``blocks`` needed for the prefix's items."""
        block_counts = itemsets.groupBy("prefix").agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        return materialize_with_stats(
            itemsets.drop("shared").join(
                prepare_skew_join(block_counts, "prefix"), "prefix"
            )
        )

    def _widest(self) -> DataFrame:
        """Return the ``widest`` basket and its ``width`` for each ``item`` in a wide basket."""
        widest = F.max(F.struct("width", F.col("basket").alias("widest")))
        return (
            self.wide.groupBy("item").agg(widest.alias("top")).select("item", "top.*")
        )

    def _ties_beyond_widest(
        self, ordinary_pairs: DataFrame, at_least: int
    ) -> DataFrame:
        """Return pairs that co-occur ``at_least`` times outside the first item's widest basket.

        ``elsewhere`` holds that count; ``in_widest`` flags pairs that also occur in that basket.
        """
        widest = prepare_skew_join(self._widest().drop("width"), "item")
        non_widest = self.wide.join(widest, "item").filter("basket != widest")
        lookup = self.wide.selectExpr(
            "basket AS widest", "item AS other", "true AS in_widest"
        )
        # Pair counts are already complete for items in at most one wide basket.
        updated_counts = (
            ordinary_pairs.join(non_widest, "item", "left_semi")
            .unionByName(self._meetings_in_blocks(non_widest))
            .groupBy("item", "other")
            .agg(F.sum("shared").alias("shared"))
        )
        return (
            ordinary_pairs.join(non_widest, "item", "left_anti")
            .unionByName(updated_counts)
            .withColumnRenamed("shared", "elsewhere")
            .filter(F.col("elsewhere") >= at_least)
            .join(widest, "item", "left")
            .join(lookup, ["widest", "other"], "left")
            .fillna(False, ["in_widest"])
        )

    def _meetings_in_blocks(self, wide_items: DataFrame) -> DataFrame:
        """Pair ``wide_items`` with the other items in their baskets, salting the join by block."""
        num_blocks_expr = f"CEIL(width / {self.block_rows:d})"
        replicated = wide_items.selectExpr(
            "basket", "item", f"explode(sequence(1, {num_blocks_expr})) AS block"
        )
        salted = self.wide.selectExpr(
            "basket",
            "item AS other",
            f"pmod(xxhash64(item), {num_blocks_expr}) + 1 AS block",
        )
        pairs = repartition_for_fanout(replicated, "basket", "block").join(
            salted, ["basket", "block"]
        )
        return pairs.filter("item != other").selectExpr("item", "other", "1 AS shared")


def _full_itemset() -> Column:
    return F.concat("prefix", F.array("item"))


def _unique_item_pairs(baskets: DataFrame) -> DataFrame:
    """Pair each ``item`` with every ``other`` that follows it in the array of its ``basket``."""
    exploded = baskets.select("*", F.posexplode("items").alias("place", "item"))
    following_items = "slice(items, place + 2, size(items))"
    return exploded.selectExpr("basket", "item", f"explode({following_items}) AS other")


def _join_siblings(occurrences: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Generate larger candidate itemsets by self-joining ``occurrences`` on basket and prefix.

    Only items that form one of ``frequent_pairs`` are combined. The join is salted by block to
    distribute a wide basket across tasks.
    """
    join_keys = ["basket", "prefix", "block"]
    replicated = occurrences.selectExpr(
        "basket", "prefix", "item", "explode(sequence(1, blocks)) AS block"
    )
    salted = occurrences.selectExpr(
        "basket", "prefix", "item AS other", "pmod(xxhash64(item), blocks) + 1 AS block"
    )
    return (
        repartition_for_fanout(replicated, *join_keys)
        .join(salted, join_keys)
        .filter("item < other")
        .join(frequent_pairs, ["item", "other"], "left_semi")
        .select("basket", _full_itemset().alias("prefix"), F.col("other").alias("item"))
    )
