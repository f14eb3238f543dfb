"""Dashboard queries. Each reads a Parquet export of the shop tables from ``folder``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import charts, panels, startup, summaries
from tillhouse.dashboard.filters import SalesFilter
from tillhouse.dashboard.star import LiveStar, StoredStar, get_sales_lines
from tillhouse.plans.ingest import ingest, warn_of_unloaded_files
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import CSV_LINES, DASHBOARD_FILTERS
from tillhouse.sources.snapshots import read_shop, read_snapshot
from tillhouse.sources.store import TableStore

# Default filters, used when the caller does not provide one.
SPEAKER_SALES_FILTER = SalesFilter(
    product_name="Tessvar Speaker 5",
    brand="Quorvane",
    start_date=dt.date(2020, 11, 15),
    end_date=dt.date(2023, 2, 14),
)
AUDIO_SALES_FILTER = SalesFilter(
    category="Audio", start_date=dt.date(2020, 7, 15), end_date=dt.date(2023, 6, 15)
)
SEASONAL_CUSTOMER = "Ysmeril-Tavo O'Kelvran"


def _load_star(spark: SparkSession, folder: str) -> LiveStar:
    return LiveStar.of(read_shop(spark, folder))


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sales line with its product, customer and quarter (the source of all charts)."""
    return get_sales_lines(_load_star(spark, folder))


def filtered_sales(
    spark: SparkSession, folder: str, where: SalesFilter = SPEAKER_SALES_FILTER
) -> DataFrame:
    """Return sales lines filtered by product, customer, category, brand and date range."""
    return get_sales_lines(_load_star(spark, folder), where)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per calendar month, zero-filling months with no sales."""
    return charts.monthly_trend(_load_star(spark, folder).lines())


def customer_monthly_trend(
    spark: SparkSession, folder: str, customer_name: str = SEASONAL_CUSTOMER
) -> DataFrame:
    """Return the monthly trend across all accounts with the given normalized full name."""
    lines = _load_star(spark, folder).lines(
        where=SalesFilter(customer_name=customer_name)
    )
    return charts.monthly_trend(lines)


def product_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trend and running total for each product name."""
    return charts.cumulative_trend(
        _load_star(spark, folder).lines("product_name"), ["product_name"]
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per day for the stacked bar chart."""
    return charts.daily_totals(_load_star(spark, folder).lines())


def sales_by_category_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per quarter number and category, in display order."""
    return charts.quarter_bars(
        _load_star(spark, folder).lines("product_category", "quarter")
    )


def category_quarter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return one chart series per category, with a column for each quarter."""
    return charts.quarter_series(
        _load_star(spark, folder).lines("product_category", "quarter")
    )


def lines_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's sales line count, share and rank for the pie chart."""
    return charts.pie_slices(
        _load_star(spark, folder).lines("product_brand"), "product_brand"
    )


def lines_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's sales line count, share and rank for the pie chart."""
    return charts.pie_slices(
        _load_star(spark, folder).lines("product_category"), "product_category"
    )


def distinct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct sales rows, numbered in date order."""
    return startup.get_distinct_rows(_load_star(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last sale dates, used as the date filter's bounds and default range."""
    return startup.get_date_bounds(_load_star(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selectable products, customers, categories and brands, in display order."""
    return startup.get_filter_options(_load_star(spark, folder))


def sales_dashboard(
    spark: SparkSession, folder: str, where: SalesFilter = AUDIO_SALES_FILTER
) -> DataFrame:
    """Build the warehouse and return all five charts for the given filter."""
    store = TableStore.scratch(spark)
    refresh(read_shop(spark, folder), store)
    return panels.build_dashboard_from_store(store, where).as_rows()


def csv_to_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Run end to end: ingest incoming CSV files, build the warehouse and aggregate by month."""
    store = TableStore.scratch(spark)
    warn_of_unloaded_files(ingest(store, read_snapshot(spark, folder, CSV_LINES)))
    refresh(store.view().shop(), store)
    return charts.monthly_volume(StoredStar.of(store.view().warehouse()).lines())


def saved_filter_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return all five charts for every saved view."""
    views = read_snapshot(spark, folder, DASHBOARD_FILTERS)
    return panels.build_saved_view_dashboards(
        _load_star(spark, folder), views
    ).as_rows()


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales cube over month, category and brand, and return the stored table."""
    store = TableStore.scratch(spark)
    store.replace(
        summaries.SALES_CUBE, summaries.build_sales_cube(_load_star(spark, folder))
    )
    return store.read(summaries.SALES_CUBE)


def sales_chart_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample up to 200 lines per month, with weights, for the chart with one bar per line."""
    return summaries.sample_by_month(_load_star(spark, folder), seed=seed)
