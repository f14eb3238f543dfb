"""The star schema: the sales fact table joined to its product, customer and date dimensions.

Queries return weighted sales lines (see ``tillhouse.plans.sales``). Each dimension is filtered and
pruned to the requested attributes before it is joined to the fact table. A large filtered dimension
is materialized with size statistics and joined first, dropping unmatched sales before the shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dashboard.filters import NO_FILTER, SalesFilter
from tillhouse.functions.money import as_money
from tillhouse.operators.joins import (
    fits_broadcast,
    materialize_with_stats,
    prepare_skew_join,
)
from tillhouse.operators.repeats import count_repeats, replicate_rows
from tillhouse.plans.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    customer_dim,
    product_dim,
)
from tillhouse.plans.sales import join_counted_dimensions, apply_line_weights
from tillhouse.schemas import Shop, Warehouse

ATTRIBUTES = (
    "product_name",
    "product_category",
    "product_brand",
    "full_name",
    "quarter",
)


@dataclass(frozen=True)
class Star(ABC):
    """A source of sales lines for the dashboard, with its product and customer dimensions."""

    products: DataFrame
    customers: DataFrame

    @abstractmethod
    def lines(self, *attributes: str, where: SalesFilter = NO_FILTER) -> DataFrame:
        """Return the filtered weighted lines with their keys and the requested ``ATTRIBUTES``."""


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema backed by existing warehouse tables."""

    dates: DataFrame
    fact: DataFrame

    @classmethod
    def of(cls, tables: Warehouse) -> StoredStar:
        """Create a star schema from the given warehouse tables."""
        return cls(
            tables.product_dim, tables.customer_dim, tables.date_dim, tables.sales_fact
        )

    def lines(self, *attributes: str, where: SalesFilter = NO_FILTER) -> DataFrame:
        """Join the stored fact table to its dimensions, the most selective one first."""
        dimensions = [("product", self.products), ("customer", self.customers)]
        if where.names_customer:
            dimensions.reverse()
        lines = self.fact.filter(where.on_dates())
        for entity, dim_df in dimensions:
            dim_counts = _count_dimension_rows(dim_df, entity, attributes, where)
            if _has_filter_columns(dim_df, where) and not fits_broadcast(dim_counts):
                dim_counts = materialize_with_stats(dim_counts)
            lines = lines.join(
                prepare_skew_join(dim_counts, f"{entity}_id"), f"{entity}_id"
            )
        joined_df = lines.join(self.dates.select("date", "quarter"), "date")
        return apply_line_weights(joined_df.withColumnRenamed("total_amount", "amount"))


@dataclass(frozen=True)
class LiveStar(Star):
    """A star schema equivalent to a refreshed warehouse, computed directly from the shop tables."""

    shop: Shop
    calendar: Calendar

    @classmethod
    def of(cls, shop: Shop, calendar: Calendar = DEFAULT_CALENDAR) -> LiveStar:
        """Create a star schema from the given operational tables."""
        return cls(
            product_dim(shop.products), customer_dim(shop.customers), shop, calendar
        )

    def lines(self, *attributes: str, where: SalesFilter = NO_FILTER) -> DataFrame:
        """Clean and join the operational tables, accounting for both joins to each dimension."""
        lines = join_counted_dimensions(
            self.shop,
            *self.counted_dimensions(*attributes, where=where),
            few_customers=where.names_customer,
            few_products="product_name" in where.choices,
        )
        if "quarter" in attributes:
            date = F.col("date")
            lines = lines.withColumn(
                "quarter", F.when(self.calendar.holds(date), F.quarter(date))
            )
        return lines.filter(where.on_dates())

    def counted_dimensions(
        self, *attributes: str, where: SalesFilter = NO_FILTER
    ) -> tuple[DataFrame, DataFrame]:
        """Return the product and customer dimensions with each row's join multiplicity."""
        return (
            _compute_join_multiplicity(self.products, "product", attributes, where),
            _compute_join_multiplicity(self.customers, "customer", attributes, where),
        )


def get_sales_lines(star: Star, where: SalesFilter = NO_FILTER) -> DataFrame:
    """Return one row per sales line matching the filter, preserving duplicates."""
    lines = star.lines(*ATTRIBUTES, where=where).select(
        "date",
        *ATTRIBUTES,
        as_money(F.col("amount")).alias("total_amount"),
        "line_count",
    )
    return replicate_rows(lines, "line_count")


def _has_filter_columns(dim_df: DataFrame, where: SalesFilter) -> bool:
    return any(column in dim_df.columns for column in where.choices)


def _count_dimension_rows(
    dim_df: DataFrame, entity: str, attributes: Sequence[str], where: SalesFilter
) -> DataFrame:
    """Count the dimension rows matching the filter, grouped by ID and the requested attributes."""
    for column, value in where.choices.items():
        if column in dim_df.columns:
            dim_df = dim_df.filter(F.col(column) == F.lit(value))
    dim_attributes = [name for name in attributes if name in dim_df.columns]
    return count_repeats(
        dim_df.select(f"{entity}_id", *dim_attributes), f"{entity}_rows"
    )


def _compute_join_multiplicity(
    dim_df: DataFrame, entity: str, attributes: Sequence[str], where: SalesFilter
) -> DataFrame:
    """Compute the combined fan-out of two joins to a dimension, so one join can replace both.

    Building the fact table joins all rows for an ID; querying it joins those matching the filter.
    """
    join_key = f"{entity}_id"
    count_col = f"{entity}_rows"
    star_counts = _count_dimension_rows(dim_df, entity, attributes, where)
    if not _has_filter_columns(dim_df, where) and set(attributes).isdisjoint(
        dim_df.columns
    ):
        return star_counts.withColumn(count_col, F.expr(f"{count_col} * {count_col}"))
    fact_counts = prepare_skew_join(
        count_repeats(dim_df.select(join_key), "in_fact"), join_key
    )
    joined_df = star_counts.join(fact_counts, join_key).withColumn(
        count_col, F.expr(f"{count_col} * in_fact")
    )
    # The join adds no rows, but the optimizer cannot infer that and would overestimate its size.
    if fits_broadcast(star_counts):
        joined_df = F.broadcast(joined_df)
    elif _has_filter_columns(dim_df, where):
        joined_df = materialize_with_stats(joined_df)
    return joined_df.drop("in_fact")
