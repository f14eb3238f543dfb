"""Build all five dashboard charts for a single filter or for all saved views at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.dashboard import charts
from tillhouse.dashboard.filters import ALL, NO_FILTER, FILTER_COLUMNS, SalesFilter
from tillhouse.dashboard.star import ATTRIBUTES, Star, StoredStar
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.operators.unions import union_all
from tillhouse.plans.sales import summed_measures, totals
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import materialize
from tillhouse.sources.store import TableStore

_CHART_ATTRIBUTES = ("quarter", "product_category", "product_brand")


@dataclass(frozen=True)
class Dashboard:
    """Five charts derived from two small aggregates, computed in one scan of the fact table."""

    days: DataFrame
    """Totals per date."""
    assortment: DataFrame
    """Totals per quarter number, category and brand."""
    by: Sequence[str] = ()

    @classmethod
    def of(cls, lines: DataFrame, by: Sequence[str] = ()) -> Dashboard:
        """Aggregate weighted sales lines into one dashboard per group of the ``by`` columns."""
        grouped = lines.groupingSets(
            [[*by, "date"], [*by, *_CHART_ATTRIBUTES]], *by, "date", *_CHART_ATTRIBUTES
        )
        totals_df = materialize(grouped.agg(*summed_measures()))
        return cls(
            totals_df.filter("date IS NOT NULL"), totals_df.filter("date IS NULL"), by
        )

    def charts(self) -> dict[str, DataFrame]:
        """Return the charts by name, each with its label columns followed by its value column."""
        return {
            "monthly": charts.monthly_trend(self.days, self.by),
            "daily": charts.daily_totals(self.days, self.by),
            "category_quarter": charts.quarter_totals(self.assortment, self.by),
            "brand": charts.line_counts(self.assortment, "product_brand", self.by),
            "category": charts.line_counts(
                self.assortment, "product_category", self.by
            ),
        }

    def sorted_charts(self) -> dict[str, DataFrame]:
        """Sort each chart for display: pie charts by descending count, the others by label."""
        ordered = {}
        for name, chart in self.charts().items():
            *label_cols, value_col = chart.columns[len(self.by) :]
            value_order = [F.desc(value_col)] if value_col == "line_count" else []
            ordered[name] = chart.orderBy(*self.by, *value_order, *label_cols)
        return ordered

    def as_rows(self) -> DataFrame:
        """Union all charts into one DataFrame with ``panel``, ``label`` and ``value`` columns."""
        panels = []
        for name, chart in self.charts().items():
            *label_cols, value_col = chart.columns[len(self.by) :]
            label = F.concat_ws(
                ":", *(F.col(column).cast("string") for column in label_cols)
            )
            panels.append(
                chart.select(
                    *self.by,
                    F.lit(name).alias("panel"),
                    label.alias("label"),
                    F.col(value_col).cast(MONEY_TOTAL).alias("value"),
                )
            )
        return union_all(panels)


def build_dashboard(star: Star, where: SalesFilter = NO_FILTER) -> Dashboard:
    """Build the dashboard for a single filter."""
    return Dashboard.of(star.lines(*_CHART_ATTRIBUTES, where=where))


def build_dashboard_from_store(
    store: TableStore, where: SalesFilter = NO_FILTER
) -> Dashboard:
    """Build the dashboard from a stored warehouse, pruning months outside the date filter."""
    warehouse = store.view().warehouse(where.start_date, where.end_date)
    return build_dashboard(StoredStar.of(warehouse), where)


def build_saved_view_dashboards(star: Star, views: DataFrame) -> Dashboard:
    """Build a dashboard per saved view, keyed by ``filter_id``, in one scan of the fact table.

    Each view's join key comes from its first filter value other than ``All``. An aggregated row
    is exploded into a key for each of its four filter columns, plus one for unfiltered views, so
    it only joins to candidate views, regardless of how many are saved.
    """
    filter_keys = (
        F.when(F.col(name) != ALL, _view_lookup_key(name, name))
        for name in FILTER_COLUMNS
    )
    keyed_views = views.select(
        F.coalesce(*filter_keys, F.lit(0)).alias("file_key"),
        F.struct("*").alias("view"),
    )
    lookup_keys = F.array(
        F.lit(0), *(_view_lookup_key(*pair) for pair in FILTER_COLUMNS.items())
    )
    keyed_totals = _preaggregate_for_views(star, views).withColumn(
        "file_key", F.explode(lookup_keys)
    )

    date = F.col("date")
    matches_view = date.between(
        F.coalesce("view.start_date", date), F.coalesce("view.end_date", date)
    )
    for filter_name, column in FILTER_COLUMNS.items():
        matches_view &= F.col(f"view.{filter_name}").isin(ALL, F.col(column))
    matched_df = keyed_totals.join(keyed_views, "file_key").filter(matches_view)
    return Dashboard.of(
        matched_df.withColumn("filter_id", F.col("view.filter_id")), ["filter_id"]
    )


def _preaggregate_for_views(star: Star, views: DataFrame) -> DataFrame:
    """Pre-aggregate sales, grouping product and customer names that no view references under null.

    The join to the views then fans out these aggregates rather than individual sales lines.
    """

    def nullify_unreferenced(dim_df: DataFrame, filter_name: str) -> DataFrame:
        column = FILTER_COLUMNS[filter_name]
        referenced_df = prepare_skew_join(
            views.select(F.col(filter_name).alias("named")).distinct(), "named"
        )
        joined_df = dim_df.join(referenced_df, F.col(column) == F.col("named"), "left")
        return joined_df.drop(column).withColumnRenamed("named", column)

    collapsed_star = replace(
        star,
        products=nullify_unreferenced(star.products, "product_name"),
        customers=nullify_unreferenced(star.customers, "customer_name"),
    )
    return totals(collapsed_star.lines(*ATTRIBUTES), "date", *ATTRIBUTES)


def _view_lookup_key(filter_name: str, value_col: str) -> Column:
    """Hash a filter value into a join key. Collisions are safe, as the full filter is rechecked.

    The low bits identify the filter field, so a row cannot join to the same view twice.
    """
    filter_index = list(FILTER_COLUMNS).index(filter_name) + 1
    return F.shiftleft(F.xxhash64(value_col), 3).bitwiseOR(filter_index)
