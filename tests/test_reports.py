"""Brute-force checks for reports with no SQL definition, and edge-case tests for the others."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.brute_force import components, pagerank
from tests.support import (
    make_customer,
    get_data_dir,
    day,
    make_df,
    make_order_item,
    make_order,
    make_product,
    collect_rows,
    make_shop,
    run_sql,
    make_status_update,
    update,
)
from tillhouse.plans.dimensions import customer_dim
from tillhouse.plans.sales import sales_lines
from tillhouse.quality.accounts import group_linked_accounts
from tillhouse.quality.queries import linked_customer_accounts
from tillhouse.reports import customers, orders, products, queries, trends
from tillhouse.reports.estimates import buyer_sketches, distinct_buyers
from tillhouse.schemas import CUSTOMER, ORDER_UPDATES, PRODUCT_UPDATES


def test_approx_distinct_buyers_is_within_tolerance_at_every_cube_level(spark):
    data_dir = get_data_dir("sf0.1")
    exact_counts = run_sql(
        data_dir,
        """
        SELECT grouping(m, c), coalesce(m, 'All'), coalesce(c, 'All'), count(DISTINCT customer_id)
        FROM (SELECT strftime(date, '%Y-%m') AS m, product_category AS c, * FROM sales_lines)
        GROUP BY CUBE (m, c)
        """,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_buyer_estimate_ignores_duplicates_and_row_order(spark):
    lines_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS customer_id", "DATE '2022-01-01' AS date", "'Audio' AS product_category"
    )
    expected, actual = (
        sorted(collect_rows(distinct_buyers(buyer_sketches(df))))
        for df in (lines_df, lines_df.union(lines_df).repartition(3))
    )
    assert expected == actual


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    sorted_amounts_sql = (
        "SELECT product_category, list_sort(list(amount)) FROM sales_lines GROUP BY 1"
    )
    amounts = dict(run_sql(data_dir, sorted_amounts_sql))
    estimates = collect_rows(queries.approx_line_amount_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts)
    for category, percentile, line_count, estimate in estimates:
        lower_rank = bisect_left(amounts[category], estimate)
        upper_rank = bisect_right(amounts[category], estimate)
        assert line_count == len(amounts[category]) and lower_rank < upper_rank
        assert (
            lower_rank / line_count - 0.005
            <= percentile / 100
            <= upper_rank / line_count + 0.005
        )


def test_product_centrality_matches_direct_solution(spark):
    data_dir = get_data_dir("sf0.01")
    edge_weights = {
        (a, b): weight
        for a, b, weight in run_sql(data_dir, "SELECT * FROM product_ties")
    }
    degrees = run_sql(
        data_dir, "SELECT product_id, count(*) FROM product_ties GROUP BY 1"
    )
    actual = collect_rows(queries.product_copurchase_rank(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(degrees)
    assert {row[0]: row[2] for row in actual} == pytest.approx(
        pagerank(edge_weights), rel=1e-6
    )


def test_linked_accounts_match_brute_force_connected_components(spark):
    data_dir = get_data_dir("sf0.1")
    edges = []
    groups = defaultdict(list)
    contacts = run_sql(
        data_dir, "SELECT customer_id, email, phone_number FROM customer_dim"
    )
    for customer_id, email, phone in contacts:
        edges.append((customer_id, email if "@" in email else customer_id))
        edges.append((customer_id, re.sub("[^0-9]", "", phone) or customer_id))
    for node, label in components(edges).items():
        if isinstance(node, int):
            groups[label].append(node)
    expected = [
        (node, min(group), len(group)) for group in groups.values() for node in group
    ]
    assert sorted(collect_rows(linked_customer_accounts(spark, data_dir))) == sorted(
        expected
    )


def test_links_only_complete_accounts_with_valid_contact_details(spark):
    # These contact details are synthetic.
    accounts = [
        make_customer(1, email=" Shared@shop.example"),
        make_customer(2, email="shared@SHOP.example"),
        make_customer(2, phone_number="(555) 01-00"),
        make_customer(3, phone_number="5550100"),
        make_customer(4, email="5550100", phone_number="unlisted"),
        make_customer(5, email="5550100", phone_number="unlisted"),
        make_customer(6, phone_number="5550100", city=None),
    ]
    groups_df = group_linked_accounts(customer_dim(make_df(spark, CUSTOMER, accounts)))
    assert sorted(collect_rows(groups_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(spark):
    shop = make_shop(
        spark,
        products=[make_product(n) for n in range(4)],
        orders=[make_order(1)],
        items=[
            make_order_item(1, n, price)
            for n, price in enumerate(["80", "15", "5", "0"])
        ],
    )
    assert sorted(collect_rows(products.abc_classes(sales_lines(shop)))) == [
        (0, 80, 1, 0.8, "A"),
        (1, 15, 2, 0.95, "B"),
        (2, 5, 3, 1.0, "C"),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    prices = ["1", "1", "1", "2", "3"]
    shop = make_shop(
        spark,
        customers=[make_customer(n) for n in range(5)],
        orders=[make_order(n, n) for n in range(5)],
        items=[make_order_item(n, price=price) for n, price in enumerate(prices)],
    )
    scores = [
        row[-3:]
        for row in sorted(collect_rows(customers.rfm_scores(sales_lines(shop))))
    ]
    assert scores == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 4), (1, 1, 5)]


def test_list_price_takes_effect_at_first_midnight_at_or_after_change(spark):
    shop = make_shop(
        spark,
        orders=[make_order(month, date=f"2022-0{month}-15") for month in (1, 2, 3, 4)],
        items=[make_order_item(month) for month in (1, 2, 3, 4)],
    )
    change_log = [
        update(
            2,
            "2022-02-15",
            make_product(1, product_price=Decimal(10), product_name=None),
        ),
        update(1, "2022-02-15", make_product(1, product_price=Decimal(99))),
        update(
            3, "2022-03-15 00:00:00.000001", make_product(1, product_price=Decimal(12))
        ),
        update(4, "2022-04-01", make_product(1, product_price=None)),
    ]
    lines_df = sales_lines(shop, "product_category")
    report = sorted(
        collect_rows(
            products.discounts(lines_df, make_df(spark, PRODUCT_UPDATES, change_log))
        )
    )
    assert [row[3:] for row in report] == [
        (1, 0, 0, 0),
        (0, 0, 10, 10),
        (0, 0, 10, 10),
        (0, 1, 10, 12),
    ]


def test_fulfilment_times_ignore_out_of_sequence_stages(spark):
    status_updates = [
        make_status_update(1, 1, "Shipped", "2023-03-10"),
        make_status_update(2, 1, " pending", "2023-03-11"),
        make_status_update(3, 1, "Delivered", "2023-03-12"),
        make_status_update(4, 1, "SHIPPED", "2023-03-13 00:30"),
        make_status_update(5, 2, "Pending", "2023-03-01"),
        make_status_update(6, 2, "Delivered", "2023-03-02"),
        make_status_update(7, 3, "Shipped", "2023-03-02"),
    ]
    report_df = orders.fulfilment_times(
        make_df(spark, ORDER_UPDATES, status_updates * 2)
    )
    assert collect_rows(report_df) == [(day("2023-03-31"), 2, 1, 0, 48.5, None)]


def test_backlog_counts_orders_by_end_of_day_status(spark):
    status_updates = [
        make_status_update(1, 1, "Pending", "2023-03-01 08:00"),
        make_status_update(2, 1, "SHIPPED ", "2023-03-01 20:00"),
        make_status_update(3, 1, "Delivered", "2023-03-04"),
        make_status_update(4, 2, "Pending", "2023-03-02"),
        make_status_update(5, 2, "NULL", "2023-03-03"),
    ]
    backlog = sorted(
        collect_rows(
            orders.status_backlog(make_df(spark, ORDER_UPDATES, status_updates * 2))
        )
    )
    assert [(date.day, *counts) for date, *counts in backlog] == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 0),
    ]


def test_year_bridge_decomposes_change_into_volume_price_and_assortment(spark):
    shop = make_shop(
        spark,
        products=[make_product(n) for n in (1, 2, 3)],
        orders=[make_order(1, date="2021-06-01"), make_order(2, date="2022-06-01")],
        items=[
            make_order_item(1, 1, "10", 2),
            make_order_item(2, 1, "9", 5),
            make_order_item(1, 2, "4"),
            make_order_item(2, 3, "7"),
        ],
    )
    bridge_df = trends.year_bridge(sales_lines(shop, "product_category"))
    assert collect_rows(bridge_df) == [(2022, "Audio", 24, 30, -5, 3, 52)]
