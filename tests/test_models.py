"""Model tests covering holdout accuracy, data leakage and very small training sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import rank_all_recommendations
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
)
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import forecast_sales
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.plans.sales import sales_lines
from tillhouse.schemas import PRODUCT
from tillhouse.sources.snapshots import read_shop

CUTOFF, END = day("2023-07-01"), day("2023-12-31")


def test_forecast_outperforms_previous_quarter_mean(spark):
    data_dir = get_data_dir("sf0.1")
    result = queries.category_sales_forecast(spark, data_dir).collect()
    daily_sales_sql = (
        "SELECT product_category, date, sum(amount) FROM sales_lines GROUP BY ALL"
    )
    daily_sales = {}
    previous_quarter_sales = Counter()
    for category, date, amount in run_sql(data_dir, daily_sales_sql):
        daily_sales[category, date] = amount
        if date < day("2023-10-01"):
            previous_quarter_sales[category] += amount if date >= CUTOFF else 0
    assert Counter(row.product_category for row in result) == dict.fromkeys(
        previous_quarter_sales, 92
    )
    for row in result:
        assert 0 <= row.forecast < np.inf
        assert row.actual == daily_sales.get((row.product_category, row.date), 0)
        assert row.baseline == pytest.approx(
            float(previous_quarter_sales[row.product_category]) / 92
        )

    def sum_squared_errors(column: str) -> float:
        return sum((row[column] - float(row.actual)) ** 2 for row in result)

    assert sum_squared_errors("forecast") < 0.5 * sum_squared_errors("baseline")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_compact_clusters(spark, size):
    data_dir = get_data_dir(size)
    result = collect_rows(queries.customer_segments(spark, data_dir))
    rfm_select = "SELECT customer_id, max(last_date) OVER () - last_date, order_count, total_amount"
    expected = run_sql(data_dir, f"{rfm_select} FROM purchase_summaries")
    assert {row[:4] for row in result} == set(expected)

    _, recency, order_counts, spend, labels = np.array(result, dtype=float).T
    features = np.column_stack([recency, np.log(order_counts), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_repeat_purchase_scores_meet_auc_and_brier_thresholds(spark):
    data_dir = get_data_dir("sf0.01")
    result = collect_rows(queries.repeat_purchase_scores(spark, data_dir))
    labels_sql = f"SELECT customer_id, last_date >= '{CUTOFF}' FROM purchase_summaries"
    expected = run_sql(data_dir, f"{labels_sql} WHERE first_date < '{CUTOFF}'")
    assert sorted((row[0], row[2]) for row in result) == sorted(expected)

    _, probabilities, labels = np.array(result, dtype=float).T
    pairwise_margins = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    assert (np.sign(pairwise_margins).mean() + 1) / 2 >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_recommendations_outperform_popularity_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    purchases = run_sql(
        data_dir, "SELECT customer_id, product_id, date FROM sales_lines"
    )
    for customer_id, product_id, date in purchases:
        (train if date < CUTOFF else holdout)[customer_id].add(product_id)
    for customer_id, *recommendation in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        recommendations[customer_id].append(recommendation)
    buyer_counts = Counter(
        product_id for history in train.values() for product_id in history
    )
    popular_ids = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for customer_id, history in train.items():
        ranks, recommended_ids, scores = zip(*recommendations[customer_id])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {
                    product_id
                    for product_id in recommended_ids
                    if product_id in buyer_counts
                }
                - history
            )
            == 10
        )
        hits += len(holdout[customer_id].intersection(recommended_ids))
        baseline_ids = islice(
            (product_id for product_id in popular_ids if product_id not in history), 10
        )
        baseline_hits += len(holdout[customer_id].intersection(baseline_ids))
    assert hits > 1.2 * baseline_hits


def test_all_products_of_a_repeated_order_are_linked(spark):
    """Customer 0 orders the same 20 products twice; every other customer orders one of them."""
    lines_df = spark.range(1, 21).selectExpr(
        "id AS product_id",
        "stack(3, 0L, -1L, 0L, -2L, id, id) AS (customer_id, order_id)",
        "DATE '2020-01-01' AS date",
    )
    result_df = recommend(lines_df, CUTOFF, limit=25)
    actual = sorted(
        collect_rows(result_df.select("customer_id", "product_id", F.round("score", 6)))
    )
    assert actual == [(*pair, 2 / (3 + 5)) for pair in permutations(range(1, 21), 2)]


@pytest.mark.parametrize("limit", [3, 10])
def test_recommendations_match_brute_force(spark, limit):
    data_dir = get_data_dir("sf0.01")
    train_sql = f"SELECT customer_id, order_id, product_id FROM sales_lines WHERE date < '{CUTOFF}'"
    result_df = recommend(sales_lines(read_shop(spark, data_dir)), CUTOFF, limit)
    rankings = rank_all_recommendations(run_sql(data_dir, train_sql))
    assert sorted(collect_rows(result_df)) == [
        row for row in rankings if row[1] <= limit
    ]


def test_category_predictions_meet_accuracy_threshold(spark):
    data_dir = get_data_dir("sf0.1")
    result = collect_rows(queries.product_category_prediction(spark, data_dir))
    label_expr = "CASE WHEN product_category NOT IN (FROM missing_markers) THEN product_category END"
    expected = run_sql(data_dir, f"SELECT product_id, {label_expr} FROM shop_products")
    assert Counter(row[:2] for row in result) == Counter(
        r for r in expected if r[0] is not None
    )
    assert {row[2] for row in result} <= {category for _, category in expected} - {None}
    assert (
        np.mean([label == predicted for _, label, predicted in result if label]) >= 0.7
    )


def test_category_prediction_has_no_target_leakage(spark):
    def get_predictions(*rows: tuple) -> list:
        catalogue = [
            make_product(n, product_name=name, product_category=category)
            for n, name, category in rows
        ]
        result = collect_rows(predict_categories(make_df(spark, PRODUCT, catalogue)))
        return [predicted for product_id, _, predicted in result if product_id == 1]

    other_products = [
        (2, "loud speaker", "Audio"),
        (3, "long cable", "Cables"),
        (None, "lens", "Cameras"),
    ]
    for own_category in ("Cables", "Unique", "NA"):
        assert (
            get_predictions(*other_products, *[(1, "odd speaker", own_category)] * 3)
            == ["Audio"] * 3
        )
    assert get_predictions((1, None, "Audio"), (2, "cable", "Cables")) == ["Cables"]
    assert get_predictions((1, "speaker", "Audio"), (2, "cable", None)) == [None]


@pytest.mark.parametrize(
    "predict",
    [
        lambda df: forecast_sales(df, CUTOFF, END).drop("actual", "baseline"),
        lambda df: predict_repeat_purchases(df, CUTOFF, END).drop("bought_again"),
        lambda df: recommend(df, CUTOFF),
    ],
    ids=["forecast", "repeat purchase", "recommendations"],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, predict):
    lines_df = sales_lines(
        read_shop(spark, get_data_dir("sf0.001")), "product_category"
    )
    with_holdout, without_holdout = (
        {row[:-1]: row[-1] for row in collect_rows(predict(input_df))}
        for input_df in (lines_df, lines_df.filter(F.col("date") < CUTOFF))
    )
    assert with_holdout == pytest.approx(without_holdout, rel=1e-9)


def test_models_handle_tiny_dataset_with_returns(spark):
    shop = make_shop(
        spark,
        products=[
            make_product(1),
            make_product(2),
            make_product(3, product_category="New"),
        ],
        customers=[make_customer(n) for n in (1, 2, 3)],
        orders=[make_order(n, n, "2023-06-30") for n in (1, 2, 3)]
        + [make_order(4, 3, "2023-08-01")],
        items=[
            make_order_item(1, quantity=-3),
            make_order_item(2, quantity=-3),
            make_order_item(3),
            make_order_item(3, 2),
            make_order_item(4, 3),
        ],
    )
    lines_df = sales_lines(shop, "product_category")
    forecasts_df = forecast_sales(lines_df, CUTOFF, END).select(
        "product_category", "forecast"
    )
    assert set(collect_rows(forecasts_df)) == {("Audio", 0.0)}
    assert sorted(row[:3] for row in collect_rows(recommend(lines_df, CUTOFF))) == [
        (1, 1, 2),
        (2, 1, 2),
    ]
    predictions = sorted(collect_rows(predict_repeat_purchases(lines_df, CUTOFF, END)))
    assert predictions == [(1, 0.5, False), (2, 0.5, False), (3, 0.5, True)]
    first, second, third = (
        row[-1] for row in sorted(collect_rows(segment_customers(lines_df)))
    )
    assert first == second != third
