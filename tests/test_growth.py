"""Scalability tests: work must stay bounded or use more tasks as data volume grows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from dataclasses import replace
from itertools import permutations

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.brute_force import rank_all_recommendations, pagerank
from tests.support import (
    make_arrow_table,
    collect_multiset,
    day,
    get_final_plan,
    make_df,
    make_order_item,
    make_order,
    collect_rows,
    make_shop,
)
from tillhouse.models import recommendations
from tillhouse.operators import centrality, joins
from tillhouse.operators.baskets import Baskets
from tillhouse.plans import repairs
from tillhouse.quality.monitors import detect_anomalous_days
from tillhouse.schemas import ID, ORDER_ITEM, Table, schema
from tillhouse.sources.sql_script import read_script, write_script


def test_recommendations_prune_candidates_before_writing_scores(spark, monkeypatch):
    """Each customer bought two products that have 10 strong and 1,100 weak links in total."""
    pairs = [(-1, n) for n in range(10)] * 20 + [(-1, n) for n in range(10, 110)] * 2
    pairs += [(-2, n) for n in range(110, 1110)] * 2
    rows = [
        (0, order_id, product_id)
        for order_id, pair in enumerate(pairs)
        for product_id in pair
    ]
    rows += [
        (n, product_id * 1000 - n, product_id)
        for n in range(1, 201)
        for product_id in (-1, -2)
    ]
    write_parquet = DataFrameWriter.parquet
    row_counts = []

    def parquet_spy(writer, path: str) -> None:
        write_parquet(writer, path)
        row_counts.append(dataset(path.removeprefix("file:")).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    actual = collect_recommendations(spark, rows, limit=10)
    assert [row[2] for row in actual] == list(range(10)) * 200
    assert max(row_counts) <= len(rows)


def test_recommendations_are_exact_across_pages_and_for_high_volume_customers(
    spark, monkeypatch
):
    for name, value in {
        "_PAGE_LINKS": 3,
        "_LEAST_DEPTH": 2,
        "_MANY_PRODUCTS": 12,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    rng = random.Random(5)
    popularity = [1 / n for n in range(1, 121)]
    rows = [
        (customer_id, order_id, product_id)
        for order_id, customer_id in enumerate(rng.choices(range(300), k=900))
        for product_id in rng.choices(range(120), popularity, k=rng.randint(1, 6))
    ]
    rows.append((-1, -1, -1))
    assert collect_recommendations(spark, rows, limit=5) == [
        row for row in rank_all_recommendations(rows) if row[1] <= 5
    ]


def collect_recommendations(spark, rows: list[tuple], limit: int) -> list[tuple]:
    lines_df = spark.createDataFrame(
        rows, "customer_id long, order_id long, product_id long"
    )
    dated_df = lines_df.selectExpr("*", "DATE '2020-01-01' AS date")
    return sorted(
        collect_rows(recommendations.recommend(dated_df, day("2021-01-01"), limit))
    )


def test_distinct_item_count_scales_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    lines_df = spark.range(100 * num_partitions).selectExpr(
        "DATE '2020-01-01' AS date",
        "1L AS order_id",
        "id DIV 2 AS order_item_id",
        "1L line_count",
    )
    anomalies_df = detect_anomalous_days(lines_df, day("2020-01-01"))
    assert re.search(
        rf"hashpartitioning\(date.*order_item_id#\w+, {num_partitions}\)",
        get_final_plan(anomalies_df),
    )
    assert collect_rows(anomalies_df.select("distinct_items", "verdict")) == [
        (50 * num_partitions, "doubled")
    ]


def test_rewrite_finds_affected_files_without_path_column(spark, store, spread_out):
    table = Table("numbers", schema(id=ID))
    scanned_dtypes = []
    for start in (0, 10):
        store.append(table, spark.range(start, start + 2, numPartitions=1))
    unchanged_path, _ = store.view().paths(table)

    def find_matches(stored_df: DataFrame) -> DataFrame:
        scanned_dtypes.extend(dtype for _, dtype in stored_df.dtypes)
        return stored_df.join(spark.range(11, 15), "id")

    with store.load() as load:
        load.rewrite(table, find_matches, revise=lambda df: df.selectExpr("-id AS id"))
    assert set(scanned_dtypes) == {"bigint"}
    assert unchanged_path in store.view().paths(table)
    assert sorted(collect_rows(store.read(table))) == [(-11,), (-10,), (0,), (1,)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_repair_compares_only_rows_with_duplicate_keys(
    spark, store, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    valid_rows = [make_order_item(1, order_item_id=n) for n in range(100)]
    invalid_rows = [
        make_order_item(1),
        make_order_item(1, quantity=2),
        make_order_item(1, order_item_id=None),
    ]
    count_repeats = repairs.count_repeats
    compared_row_counts = []

    def count_repeats_spy(df: DataFrame, count: str) -> DataFrame:
        if df.columns == ORDER_ITEM.columns:
            compared_row_counts.append(df.count())
        return count_repeats(df, count)

    monkeypatch.setattr(repairs, "count_repeats", count_repeats_spy)
    repairs.repair_duplicate_keys(
        make_shop(spark, orders=[make_order(1)], items=valid_rows + invalid_rows), store
    )
    assert compared_row_counts == [3]
    assert collect_multiset(store.read(ORDER_ITEM)) == collect_multiset(
        make_df(spark, ORDER_ITEM, valid_rows)
    )
    reasons = collect_rows(
        store.read(repairs.QUARANTINE_TABLES[ORDER_ITEM]).select("reason")
    )
    assert sorted(reasons) == [("conflict",), ("copy",), ("incomplete",)]


def test_pagerank_iteration_limits_partial_sums_for_high_degree_nodes(
    spark, monkeypatch
):
    respond = centrality._respond
    max_partition_counts = []

    def respond_spy(state_df: DataFrame, edges_df: DataFrame, *args) -> DataFrame:
        partition_counts_df = (
            edges_df.select("id", F.spark_partition_id())
            .distinct()
            .groupBy("id")
            .count()
        )
        max_partition_counts.append(partition_counts_df.agg(F.max("count")).first()[0])
        return respond(state_df, edges_df, *args)

    monkeypatch.setattr(centrality, "_respond", respond_spy)
    orders = [range(60), range(10), range(5, 30)]
    rows = [
        (order_id, product_id)
        for order_id, items in enumerate(orders)
        for product_id in items
    ]
    baskets = Baskets.of(spark.createDataFrame(rows, "o long, p long"), "o", "p")
    scores_df = centrality.basket_pagerank(
        baskets.ordinary_ties(), baskets.wide, edges_per_part=400
    )
    edge_weights = Counter(pair for items in orders for pair in permutations(items, 2))
    assert dict(collect_rows(scores_df)) == pytest.approx(
        pagerank(edge_weights), rel=1e-6
    )
    assert max(max_partition_counts) <= 3


def test_write_script_streams_statements_without_buffering_all_rows(spark, tmp_path):
    (batch,) = make_arrow_table(ORDER_ITEM, [make_order_item(1)] * 5000).to_batches()
    script_dir = tmp_path / "script"

    def generate_batches(_):
        yield from [batch] * 10
        deadline = time.monotonic() + 20
        while not any(script_dir.rglob("table_name=order-item/*.txt")):
            if time.monotonic() > deadline:
                raise TimeoutError("The statements are being held in memory.")
            time.sleep(0.1)

    items_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, ORDER_ITEM.schema
    )
    write_script(replace(make_shop(spark), items=items_df), str(script_dir))
    statement_counts_df = (
        read_script(spark, str(script_dir)).groupBy("table_name").count()
    )
    assert dict(collect_rows(statement_counts_df)) == {
        "product": 1,
        "customer": 1,
        "order-item": 50_000,
    }


def test_pair_counting_shuffles_once_and_scales_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 6)
    num_orders = spark.sparkContext.defaultParallelism + 3
    lines_df = spark.range(num_orders).selectExpr(
        "id AS o", "explode(sequence(1L, 4L)) AS p"
    )
    pairs_df = Baskets.of(lines_df, "o", "p").recurring_pairs()
    shuffle_partitions = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_final_plan(pairs_df)
    )
    assert shuffle_partitions == [str(num_orders)]
    assert sorted(collect_rows(pairs_df)) == [
        (*pair, num_orders) for pair in permutations(range(1, 5), 2)
    ]
