"""End-to-end query tests on small datasets with hand-calculated expected values."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_customer,
    day,
    parse_timestamp,
    make_order_item,
    make_order,
    make_product,
    collect_rows,
    make_status_update,
)
from tillhouse import schemas
from tillhouse.catalog import QUERIES
from tillhouse.operators.baskets import Baskets
from tillhouse.reports.affinity import frequent_itemsets
from tillhouse.sources.snapshots import snapshot_file

TABLES = {
    "products": schemas.PRODUCT,
    "customers": schemas.CUSTOMER,
    "orders": schemas.ORDER,
    "items": schemas.ORDER_ITEM,
    "views": schemas.DASHBOARD_FILTERS,
    "statuses": schemas.ORDER_UPDATES,
}
# Covers duplicate names, literal "All" values, offsetting amounts, and a sale outside the calendar.
SHOP = dict(
    products=[
        make_product(1, product_name="Radio"),
        make_product(2, product_name="Radio", product_brand="All"),
        make_product(
            3, product_name="All", product_category="All", product_brand="acme"
        ),
    ],
    customers=[
        make_customer(1),
        make_customer(2, last_name="Buyer1"),
        make_customer(3),
    ],
    orders=[
        make_order(1, 1, "2021-01-15"),
        make_order(2, 2, "2021-03-10"),
        make_order(3, 3, "2022-01-20"),
        make_order(4, 1, "2022-04-01"),
        make_order(5, 3, "2023-01-05"),
    ],
    items=[
        *(make_order_item(1, 1, "10"), make_order_item(1, 3, "4")),
        make_order_item(2, 2, "6"),
        make_order_item(3, 1, "10", quantity=2),
        *(make_order_item(4, 3, "5"), make_order_item(4, 3, "5", quantity=-1)),
        *(make_order_item(5, 2, "7"), make_order_item(5, 1, "1")),
    ],
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on given rows, defaulting to product 1 and customer 1."""

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        for table_name, rows in (
            dict(products=[make_product(1)], customers=[make_customer(1)]) | tables
        ).items():
            pq.write_table(
                make_arrow_table(TABLES[table_name], rows),
                tmp_path / snapshot_file(TABLES[table_name]),
            )
        result_df = QUERIES[query_name](spark, str(tmp_path))
        return collect_rows(result_df.orderBy(*result_df.columns))

    return run_query


def make_sales(*dated_amounts: tuple[str, int | str]) -> dict[str, list]:
    """Build one single-item order for each (date, amount) pair."""
    return dict(
        orders=[make_order(n, date=date) for n, (date, _) in enumerate(dated_amounts)],
        items=[
            make_order_item(n, price=str(amount))
            for n, (_, amount) in enumerate(dated_amounts)
        ],
    )


def test_pie_slices_break_ties_by_code_point(answer):
    expected_brands = [
        ("Acme", 3, 3 / 8, 1),
        ("All", 2, 2 / 8, 3),
        ("acme", 3, 3 / 8, 2),
    ]
    assert answer("lines_by_brand", **SHOP) == expected_brands
    assert answer("lines_by_category", **SHOP) == [
        ("All", 3, 3 / 8, 2),
        ("Audio", 5, 5 / 8, 1),
    ]


def test_quarter_totals_combine_years_and_distinguish_zero_from_null(answer):
    expected_bars = [(1, "All", 4, 1), (1, "Audio", 36, 2), (2, "All", 0, 3)]
    assert answer("sales_by_category_quarter", **SHOP) == expected_bars
    expected_series = [("All", 4, 0, None, None), ("Audio", 36, None, None, None)]
    assert answer("category_quarter_series", **SHOP) == expected_series


def test_cube_grouping_level_distinguishes_totals_from_literal_all(answer):
    cube = answer("dashboard_cube", **SHOP)
    assert [row for row in cube if row[0] >= 4] == [
        (4, "All", "All", "acme", 4, 3, 1),
        (4, "All", "Audio", "Acme", 31, 3, 2),
        (4, "All", "Audio", "All", 13, 2, 2),
        (5, "All", "All", "All", 4, 3, 1),
        (5, "All", "Audio", "All", 44, 5, 2),
        (6, "All", "All", "Acme", 31, 3, 2),
        (6, "All", "All", "All", 13, 2, 2),
        (6, "All", "All", "acme", 4, 3, 1),
        (7, "All", "All", "All", 48, 8, 2),
    ]
    assert [row for row in cube if row[1] == "2022-04"] == [
        (level, "2022-04", "All", brand, 0, 2, 1)
        for level, brand in enumerate(["acme", "All"] * 2)
    ]
    assert {sum(row[4] for row in cube if row[0] == level) for level in range(8)} == {
        48
    }


def test_saved_views_treat_all_as_unfiltered_and_reversed_date_range_as_empty(answer):
    views = [
        (1, "All", "All", "All", "All", day("2023-01-05"), day("2021-01-15")),
        (2, "Radio", "Ana Buyer1", "All", "All", None, day("2021-03-10")),
        (3, "All", "All", "All", "All", day("2023-01-05"), None),
        (4, "All", "All", "All", "ACME", None, None),
    ]
    pie_rows = [("brand", "Acme", 1), ("brand", "All", 1), ("category", "Audio", 2)]
    assert answer("saved_filter_dashboards", views=views, **SHOP) == [
        *((2, *row) for row in pie_rows),
        (2, "category_quarter", "1:Audio", 16),
        (2, "daily", "2021-01-15", 10),
        (2, "daily", "2021-03-10", 6),
        (2, "monthly", "2021-01-31", 10),
        (2, "monthly", "2021-02-28", 0),
        (2, "monthly", "2021-03-31", 6),
        *((3, *row) for row in pie_rows),
        (3, "daily", "2023-01-05", 8),
        (3, "monthly", "2023-01-31", 8),
    ]


def test_product_trends_group_by_name_and_fill_missing_months(answer):
    trends = answer("product_monthly_trends", **SHOP)
    assert [name for name, *_ in trends] == ["All"] * 16 + ["Radio"] * 25
    assert [*trends[15:19], trends[-1]] == [
        ("All", day("2022-04-30"), 0, 4),
        ("Radio", day("2021-01-31"), 10, 10),
        ("Radio", day("2021-02-28"), 0, 10),
        ("Radio", day("2021-03-31"), 6, 16),
        ("Radio", day("2023-01-31"), 8, 44),
    ]


def test_dates_outside_calendar_are_unmatched(answer):
    assert [
        (str(date), *counts) for date, *counts in answer("date_match_count", **SHOP)
    ] == [
        ("2021-01-15", 1, 2),
        ("2021-03-10", 1, 1),
        ("2022-01-20", 1, 1),
        ("2022-04-01", 1, 2),
        ("2023-01-05", 0, 2),
    ]


def test_growth_requires_positive_baseline_month(answer):
    amounts = [
        ("2021-01-09", 10),
        ("2021-02-09", -5),
        ("2022-01-09", 20),
        ("2022-02-09", 30),
    ]
    monthly_growth = [
        row[2:] for row in answer("category_month_growth", **make_sales(*amounts))
    ]
    empty_months = [(0, None, None)] * 10
    assert monthly_growth == [
        (10, None, None),
        (-5, -0.5, None),
        *empty_months,
        (20, None, 2),
        (30, 1.5, None),
    ]


def test_rolling_totals_use_calendar_days_and_ytd_resets_each_year(answer):
    amounts = [("2021-12-31", 1), ("2022-01-06", 10), ("2022-01-28", 100)]
    totals_by_date = {
        str(row[1]): row[2:]
        for row in answer("rolling_category_sales", **make_sales(*amounts))
    }
    assert len(totals_by_date) == 29
    assert [totals_by_date[f"2022-01-{n:02}"] for n in (1, 6, 7, 27, 28)] == [
        (0, 1, 1, 0),
        (10, 11, 11, 10),
        (0, 10, 11, 10),
        (0, 0, 11, 10),
        (100, 100, 110, 110),
    ]


def test_top_products_break_ties_by_lowest_id(answer):
    items = [make_order_item(1, n, "5") for n in range(1, 13)] + [
        make_order_item(1, 12, "1", 3),
        make_order_item(1, 1, "5", -2),
    ]
    products = [make_product(n) for n in range(1, 13)]
    top_products = answer(
        "top_products_per_category",
        products=products,
        orders=[make_order(1)],
        items=items,
    )
    assert [row[2:] for row in top_products] == [
        (1, 12, 8, 4),
        *((n, n, 5, 1) for n in range(2, 11)),
    ]


def test_stock_cover_uses_90_day_window_and_includes_unknown_customers(answer):
    stock_levels = [(1, 30), (1, 20), (2, -4), (3, 7), (4, 7)]
    assert answer(
        "stock_cover",
        products=[make_product(n, product_quantity=stock) for n, stock in stock_levels],
        orders=[
            make_order(1, 9, "2023-10-02"),
            make_order(2, 9, "2023-10-03"),
            make_order(3, 9, "2023-12-31"),
        ],
        items=[
            make_order_item(1, 1, "1", 50),
            make_order_item(2, 1, "1", 12),
            make_order_item(3, 1, "1", -2),
            make_order_item(3, 2),
        ]
        + [make_order_item(3, 3, "1", -1)],
    ) == [(1, 20, 10, 180), (2, -4, 1, 0), (3, 7, -1, None), (4, 7, 0, None)]


def test_cohort_retention_counts_returns_as_activity(answer):
    orders = [
        make_order(1, 1, "2021-12-01"),
        make_order(2, 2, "2021-12-31"),
        make_order(3, 2, "2022-02-01"),
    ]
    assert answer(
        "cohort_retention",
        customers=[make_customer(n) for n in (1, 2, 3)],
        orders=[*orders, make_order(4, 3, "2022-02-28")],
        items=[
            make_order_item(1),
            make_order_item(1),
            make_order_item(2),
            make_order_item(3, quantity=-1),
            make_order_item(4),
        ],
    ) == [
        (day("2021-12-31"), 0, 2, 2, 30),
        (day("2021-12-31"), 2, 2, 1, -10),
        (day("2022-02-28"), 0, 1, 1, 10),
    ]


def test_median_order_value_is_discrete_for_odd_and_even_counts(answer):
    amounts_by_date = {
        "2022-01-09": [9, -3, 6],
        "2022-02-09": [1, 2, 8, 9],
        "2022-03-09": range(1, 11),
    }
    shop = make_sales(
        *(
            (date, amount)
            for date in amounts_by_date
            for amount in amounts_by_date[date]
        )
    )
    monthly_stats = [row[1:] for row in answer("order_value_by_month", **shop)]
    assert monthly_stats == [(3, 4, 6, 9), (4, 5, 2, 9), (10, 5.5, 5, 9)]


def test_best_sellers_require_half_percent_of_yearly_lines(answer):
    assert answer(
        "approx_best_sellers",
        products=[make_product(1), make_product(2)],
        orders=[make_order(1, date="2021-12-31"), make_order(2)],
        items=[make_order_item(1)] * 199
        + [make_order_item(2)] * 299
        + [make_order_item(1, 2), make_order_item(2, 2, quantity=99)],
    ) == [(2021, 1, 199, 200), (2021, 2, 1, 200), (2022, 1, 299, 300)]


def test_line_amount_quantiles_preserve_decimal_precision(answer):
    amounts = [
        "1234567890123.4567",
        *(f"999999999999999.999{digit}" for digit in "789"),
    ]
    shop = make_sales(*(("2022-01-01", amount) for amount in amounts))
    estimates = [row[-1] for row in answer("approx_line_amount_quantiles", **shop)]
    assert estimates == [*map(Decimal, amounts), Decimal(amounts[-1])]


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(answer):
    baskets = [(1, 2, 2), (1, 2), (1, 3), (4,), (4,), (4,)]
    assert answer(
        "products_bought_together",
        products=[make_product(n) for n in range(1, 5)],
        orders=[make_order(n) for n in range(6)],
        items=[
            make_order_item(n, product_id)
            for n, basket in enumerate(baskets)
            for product_id in basket
        ],
    ) == [(1, 1, 2, 2, 2), (2, 1, 1, 2, 2)]


@pytest.mark.parametrize(
    ("singles", "pairs"), [(0, [1, 3]), (35, [1, 3]), (36, [1]), (46, [])]
)
def test_frequent_itemsets_require_five_orders_and_min_support(spark, singles, pairs):
    baskets = [(1, 2)] * 6 + [(3, 4)] * 5 + [(5, 6)] * 4 + [(7,)] * singles
    rows = [
        (n, product_id) for n, basket in enumerate(baskets) for product_id in basket
    ]
    basket_index = Baskets.of(spark.createDataFrame(rows, "o long, p long"), "o", "p")
    itemsets_df = frequent_itemsets(
        basket_index, least_share=Fraction(1, 10), largest=2
    )
    assert sorted(first_item for first_item, *_ in collect_rows(itemsets_df)) == pairs


def test_missing_value_is_sole_cause_only_in_otherwise_complete_row(answer):
    city_variants = [
        make_customer(n, city=city)
        for n, city in enumerate([None, "", "NA", "NA ", "none"])
    ]
    customers = [*city_variants, make_customer(None, city="null")]
    profile = answer("missing_value_profile", customers=customers, orders=[], items=[])
    assert len(profile) == 28 and ("shop_orders", "order_id", 0, 0, 0, 0) in profile
    assert [row for row in profile if any(row[3:])] == [
        ("shop_customers", "city", 6, 1, 3, 3),
        ("shop_customers", "customer_id", 6, 1, 0, 0),
    ]


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(answer):
    assert answer(
        "repeated_key_audit",
        customers=[make_customer(1, city=city) for city in (None, None, "", "Elmport")],
        orders=[
            make_order(1),
            make_order(1),
            make_order(2),
            make_order(None),
            make_order(None),
        ],
        items=[],
    ) == [("shop_customers", 1, 4, 3, 1), ("shop_orders", 1, 2, 1, 2)]


def test_reconciliation_attributes_dropped_items_to_first_failed_check(answer):
    orders = [
        make_order(1),
        make_order(2, order_status="NA"),
        make_order(3, 9),
        make_order(4, 2),
    ]
    dropped_items = [
        make_order_item(9, 9, "2"),
        make_order_item(2, 9, "3"),
        make_order_item(3, 9, "4"),
        make_order_item(3, 2, "5"),
        make_order_item(3, 1, "6"),
    ]
    assert answer(
        "lost_sales_reconciliation",
        products=[
            make_product(1),
            make_product(1),
            make_product(2, product_brand=None),
        ],
        customers=[make_customer(1), make_customer(2, city="")],
        orders=[*orders, make_order(5, 9), make_order(5)],
        items=[
            *dropped_items,
            make_order_item(4, 1, "7"),
            make_order_item(1),
            make_order_item(5),
            make_order_item(9, price=None),
            make_order_item(None, 1, "1"),
        ],
    ) == [
        ("incomplete_customer", 1, 7),
        ("incomplete_item", 2, 1),
        ("incomplete_order", 1, 3),
        ("incomplete_product", 1, 5),
        ("kept", 2, 20),
        ("unknown_customer", 1, 6),
        ("unknown_order", 1, 2),
        ("unknown_product", 1, 4),
    ]


def test_orders_without_items_includes_orders_with_only_incomplete_items(answer):
    unmatched_orders = answer(
        "orders_without_items",
        orders=[
            make_order(1),
            make_order(2),
            make_order(2),
            make_order(3, order_status="NA"),
            make_order(None),
        ],
        items=[
            make_order_item(1),
            make_order_item(1, None),
            make_order_item(2, None),
            make_order_item(2, None),
            make_order_item(None),
        ],
    )
    actual = [
        (order_id, status, item_count)
        for order_id, _, _, status, item_count in unmatched_orders
    ]
    assert actual == [
        (None, "Shipped", 0),
        (2, "Shipped", 2),
        (2, "Shipped", 2),
        (3, "NA", 0),
    ]


def test_status_updates_are_deduplicated_and_late_only_after_one_hour(answer):
    statuses = [
        *[make_status_update(1, 7, "Shipped", "2023-03-12 02:00", "2023-03-12 03:00")]
        * 2,
        make_status_update(
            2, None, " SHIPPED ", "2023-03-12 02:59:59", "2023-03-12 04:00"
        ),
        make_status_update(3, 7, " ", "2023-03-12 03:00"),
        make_status_update(4, 7, "NA", "2023-03-12 03:00"),
    ]
    assert answer("stream_status_counts", statuses=statuses) == [
        (parse_timestamp("2023-03-12 02:00"), "shipped", 2, 1),
        (parse_timestamp("2023-03-12 03:00"), "", 1, 0),
    ]
