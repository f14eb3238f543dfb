from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import (
    collect_multiset,
    make_customer,
    get_data_dir,
    day,
    make_order_item,
    make_order,
    make_product,
    collect_rows,
    make_shop,
    run_sql,
)
from tillhouse.dashboard import panels, queries, startup, summaries
from tillhouse.dashboard.filters import SalesFilter
from tillhouse.dashboard.star import LiveStar, StoredStar, get_sales_lines
from tillhouse.plans.refresh import refresh
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module", params=["live", "stored"])
def star(spark, request):
    shop = make_shop(
        spark,
        products=[
            make_product(1, product_name="Radio"),
            make_product(2, product_name="Radio", product_brand="Zed"),
            make_product(3, product_name="All", product_category="Cables"),
        ],
        customers=[
            make_customer(1),
            make_customer(2, first_name="SEAN ", last_name="o'hara"),
        ],
        orders=[
            make_order(1, 1, "2021-01-10"),
            make_order(2, 2, "2022-01-20"),
            make_order(3, 2, "2022-11-05"),
            make_order(4, 2, "2023-02-01"),
            make_order(5, 1, "2024-01-01"),
        ],
        items=[
            make_order_item(1, 1),
            make_order_item(1, 1),
            make_order_item(2, 2, "2.5", 2),
            make_order_item(3, 3, "4"),
            make_order_item(4, 1, "7", -1),
        ],
    )
    if request.param == "live":
        return LiveStar.of(shop)
    store = TableStore.scratch(spark)
    refresh(shop, store)
    return StoredStar.of(store.view().warehouse())


def collect_charts(star, sales_filter=SalesFilter()) -> dict[str, list]:
    charts = panels.build_dashboard(star, sales_filter).sorted_charts()
    return {name: collect_rows(chart_df) for name, chart_df in charts.items()}


def test_only_quarter_chart_combines_years_and_excludes_sales_outside_date_dim(star):
    charts = collect_charts(star)
    assert charts["category_quarter"] == [(1, "Audio", 25), (4, "Cables", 4)]
    assert [amount for _, amount in charts["daily"]] == [20, 5, 4, -7]
    assert charts["brand"] == [("Acme", 4), ("Zed", 1)]
    assert charts["category"] == [("Audio", 4), ("Cables", 1)]


def test_monthly_trend_spans_matching_sales_not_filter_range(star):
    sales_filter = SalesFilter(
        customer_name="Sean O'Hara", start_date=day("2022-06-01")
    )
    assert [
        (str(month_end), amount)
        for month_end, amount in collect_charts(star, sales_filter)["monthly"]
    ] == [
        ("2022-11-30", 4),
        ("2022-12-31", 0),
        ("2023-01-31", 0),
        ("2023-02-28", -7),
    ]


@pytest.mark.parametrize(
    "where, lines",
    [
        (SalesFilter(), 5),
        (SalesFilter(product_name="Radio"), 4),
        (SalesFilter(product_name="radio"), 0),
        (SalesFilter(product_name="Radio", brand="Zed", category="Audio"), 1),
        (SalesFilter(start_date=day("2022-01-20"), end_date=day("2022-11-05")), 2),
        (SalesFilter(start_date=day("2022-11-05"), end_date=day("2022-01-20")), 0),
    ],
)
def test_filters_use_exact_names_and_inclusive_date_bounds(star, where, lines):
    assert len(collect_rows(get_sales_lines(star, where))) == lines


def test_filter_values_are_safe_from_sql_injection(star):
    # Synthetic SQL injection payload.
    assert not any(collect_charts(star, SalesFilter(brand="x' OR '1'='1")).values())


def test_startup_returns_filter_options_date_bounds_and_distinct_rows(star):
    options = sorted(collect_rows(startup.get_filter_options(star)))
    assert [row[1:] for row in options if row[0] == "product_name"] == [
        (1, "All"),
        (2, "All"),
        (3, "Radio"),
    ]
    assert collect_rows(startup.get_date_bounds(star)) == [
        (day("2021-01-10"), day("2023-02-01"))
    ]
    distinct_df = startup.get_distinct_rows(star).select("position", "total_amount")
    assert sorted(collect_rows(distinct_df)) == [(1, 10), (2, 5), (3, 4), (4, -7)]


def test_counts_duplicate_dimension_rows_without_materializing_join_fanout(spark):
    shop = make_shop(
        spark,
        products=[make_product(1)] * 3000
        + [make_product(1, product_brand="Zed")] * 1000,
        customers=[make_customer(1)] * 5000,
        orders=[make_order(1)],
        items=[make_order_item(1)],
    )
    assert collect_charts(LiveStar.of(shop))["brand"] == [
        ("Acme", 4000 * 3000 * 5000**2),
        ("Zed", 4000 * 1000 * 5000**2),
    ]


def test_sample_is_stratified_by_month_and_estimates_monthly_totals(spark):
    data_dir = get_data_dir("sf0.01")
    population = defaultdict(list)
    sample = defaultdict(list)
    population_sql = (
        "SELECT last_day(date), date, product_name, total_amount FROM sales_star"
    )
    for month, *line in run_sql(data_dir, population_sql):
        population[month].append(tuple(line))
    for month, *row in collect_rows(queries.sales_chart_sample(spark, data_dir)):
        sample[month].append(tuple(row))

    assert sample.keys() == population.keys()
    for month, rows in sample.items():
        amounts = [float(amount) for _, _, amount in population[month]]
        sample_size = min(200, len(amounts))
        assert sorted(row[0] for row in rows) == list(range(1, sample_size + 1))
        assert Counter(row[1:4] for row in rows) <= Counter(population[month])
        assert {row[4] for row in rows} == {len(amounts) / sample_size}
        standard_error = (
            statistics.stdev(amounts)
            * len(amounts)
            * math.sqrt(1 / sample_size - 1 / len(amounts))
        )
        estimate = sum(float(row[3]) * row[4] for row in rows)
        assert estimate == pytest.approx(sum(amounts), abs=4 * standard_error + 1e-6)


def test_duplicate_lines_are_sampled_individually_regardless_of_partitioning(
    spark, request
):
    months = [
        f"{year}-{month:02}-01" for year in range(2020, 2024) for month in range(1, 13)
    ]
    prices = ["1"] * 75 + [str(price) for price in range(2, 27)]
    shop = make_shop(
        spark,
        orders=[make_order(n, date=date) for n, date in enumerate(months)],
        items=[
            make_order_item(n, price=price)
            for n in range(len(months))
            for price in prices
        ],
    )
    sample = collect_multiset(
        summaries.sample_by_month(LiveStar.of(shop), size=20, seed=1)
    )
    assert statistics.mean(row[4] == 1 for row in sample) == pytest.approx(
        0.75, abs=0.05
    )
    assert sample != collect_multiset(
        summaries.sample_by_month(LiveStar.of(shop), size=20, seed=2)
    )
    request.getfixturevalue("spread_out")
    assert sample == collect_multiset(
        summaries.sample_by_month(LiveStar.of(shop), size=20, seed=1)
    )
