"""Tests for the query plan properties that determine whether jobs scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    get_data_dir,
    day,
    get_final_plan,
    collect_rows,
    build_shop_sales,
)
from tillhouse.catalog import QUERIES
from tillhouse.dashboard import charts
from tillhouse.dashboard.filters import SalesFilter
from tillhouse.dashboard.star import LiveStar, StoredStar, get_sales_lines
from tillhouse.models.categories import predict_categories
from tillhouse.operators import centrality
from tillhouse.operators.baskets import Baskets
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import CSV_LINES, ORDER_UPDATES, SHOP_TABLES, Shop
from tillhouse.sources.csv_records import find_invalid_lines, read_layouts
from tillhouse.sources.sample_shop import generate_shop
from tillhouse.sources.snapshots import read_shop, read_snapshot, watch_snapshot
from tillhouse.streaming.sink import run_available_now, build_store_writer


def add_key_skew(df: DataFrame, *keys: str) -> DataFrame:
    """Skew each key column by setting it to 1 in about a third of the rows."""
    for key in keys:
        is_hot = F.xxhash64(F.lit(key), df.columns[0]) % 3 == 0
        df = df.withColumn(key, F.when(is_hot, 1).otherwise(F.col(key)))
    return df


def get_skew_join_keys(df: DataFrame) -> list[str]:
    return sorted(re.findall(r"Join\(skew=true\) \[(\w+)#", get_final_plan(df)))


@pytest.fixture
def small_tasks(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        }
    )


@pytest.fixture
def hot_shop(spark) -> Shop:
    sample = generate_shop(spark, customers=500, products=500, orders=30_000)
    items_df = add_key_skew(sample.items, "product_id", "order_id")
    return Shop(
        sample.products,
        sample.customers,
        add_key_skew(sample.orders, "customer_id"),
        items_df,
    )


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.mark.parametrize(
    "name",
    [
        "sales_star",
        "monthly_sales_trend",
        "sales_at_list_price",
        "lost_sales_reconciliation",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, name):
    plan = get_final_plan(QUERIES[name](spark, get_data_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_chart_uses_skew_joins_for_product_customer_and_order_keys(
    hot_shop, small_tasks
):
    chart_df = charts.line_counts(
        LiveStar.of(hot_shop).lines("product_brand"), "product_brand"
    )
    assert get_skew_join_keys(chart_df) == ["customer_id", "order_id", "product_id"]


def test_fact_build_uses_skew_joins_for_hot_keys(hot_shop, small_tasks):
    assert get_skew_join_keys(build_shop_sales(hot_shop)) == [
        "customer_id",
        "order_id",
        "product_id",
    ]


def test_category_prediction_uses_skew_join_for_common_word(hot_shop, small_tasks):
    products_df = hot_shop.items.selectExpr(
        "order_item_id AS product_id",
        "'gadget' AS product_name",
        "translate(STRING(order_item_id), '0123456789', 'abcdefghij') AS product_description",
        "STRING(quantity) AS product_category",
    )
    assert "word" in get_skew_join_keys(predict_categories(products_df))


def test_pagerank_iteration_does_not_shuffle_edges(spark, spread_out, monkeypatch):
    respond, plans = centrality._respond, []

    def respond_spy(*args) -> DataFrame:
        plans.append(get_final_plan(respond(*args)))
        return respond(*args)

    monkeypatch.setattr(centrality, "_respond", respond_spy)
    star_graph_df = spark.range(1, 30).selectExpr(
        "id AS o", "explode(array(0L, id)) AS p"
    )
    baskets = Baskets.of(star_graph_df, "o", "p")
    scores_df = centrality.basket_pagerank(
        baskets.ordinary_ties(), baskets.wide, edges_per_part=5
    )
    assert dict(collect_rows(scores_df))[0] == pytest.approx(
        (0.85 * 29 + 1) / (30 * 1.85)
    )
    for plan in plans:
        join_to_edge_scan = re.search(
            r"Join \[from_hub.*?InMemoryTableScan", plan, re.DOTALL
        )[0]
        assert "Exchange" not in join_to_edge_scan


def test_selective_product_filter_joins_orders_before_customers(spark, settings):
    shop = read_shop(spark, get_data_dir("sf0.01"))
    name_counts_df = (
        LiveStar.of(shop).lines("product_name").groupBy("product_name").count()
    )
    sales_filter = SalesFilter(
        product_name=name_counts_df.orderBy("count", "product_name").first()[0]
    )
    expected = collect_multiset(get_sales_lines(LiveStar.of(shop), sales_filter))
    settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    filtered_df = get_sales_lines(LiveStar.of(shop), sales_filter)
    assert "shop_orders" not in get_final_plan(filtered_df)
    assert collect_multiset(filtered_df) == expected


def test_selective_filter_is_pushed_down_to_fact_before_shuffle(spark, settings, store):
    refresh(read_shop(spark, get_data_dir("sf0.01")), store)
    settings({"spark.sql.autoBroadcastJoinThreshold": "3KB"})
    sales_filter = SalesFilter(
        customer_name="Dravenna Quolmirth", start_date=day("2023-11-15")
    )
    plan = get_final_plan(
        StoredStar.of(store.view().warehouse(sales_filter.start_date)).lines(
            where=sales_filter
        )
    )
    plan_above_scan, fact_scan = re.split(
        r"(FileScan parquet \[date.*total_amount.*)", plan
    )[:2]
    assert "BroadcastHashJoin [customer_id" in plan_above_scan.split("Exchange")[-1]
    assert "GreaterThanOrEqual(date,2023-11-15)" in fact_scan
    assert re.search(
        r"PartitionFilters: \[[^]]*month_start#\d+ >= 2023-11-01", fact_scan
    )


def test_csv_validation_does_not_shuffle_lines(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    lines_df = read_snapshot(spark, get_data_dir("sf0.1"), CSV_LINES)
    plan = get_final_plan(
        find_invalid_lines(lines_df, read_layouts(lines_df, SHOP_TABLES))
    )
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batch_write_uses_adaptive_execution(spark, store, stateful):
    """Joins in a micro-batch need adaptive query execution to split skewed partitions."""
    stream_df = watch_snapshot(spark, get_data_dir("sf0.001"), ORDER_UPDATES)
    plans = []

    def capture_plan(_, batch_df: DataFrame) -> None:
        plans.append(get_final_plan(batch_df.groupBy("order_id").count()))

    run_available_now(
        build_store_writer(
            stream_df.distinct() if stateful else stream_df,
            store,
            "probe",
            capture_plan,
            stateful,
        )
    )
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True]
