"""Compare the generic operators with brute-force references, running across many partitions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import components, pagerank
from tests.support import collect_multiset, day, parse_timestamp, collect_rows
from tillhouse.operators import gaps, windows
from tillhouse.operators.baskets import BLOCK_ROWS, Baskets
from tillhouse.operators.centrality import basket_pagerank
from tillhouse.operators.changes import with_value_at_day_start
from tillhouse.operators.components import connected_components
from tillhouse.operators.repeats import replicate_with_index, replicate_rows


@pytest.fixture(params=["one task", "many tasks"])
def any_layout(request):
    if request.param == "many tasks":
        request.getfixturevalue("spread_out")


@pytest.mark.parametrize("by", [[], ["group"]])
def test_range_partitioned_window_matches_native_window(spark, any_layout, by):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            n,
            rng.randint(-9, 9),
            rng.choice(["x", None]),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(data, "group string, n int, value long, tag string")
    result_df = windows.range_partitioned_window(
        df,
        by,
        [F.desc("n")],
        position=windows.row_position(),
        running=windows.running_sum(F.col("value")),
        whole=windows.group_sum(F.col("value")),
        before=windows.previous_value(F.col("tag")),
        after=windows.next_value(F.col("tag")),
    )
    ordered_window = Window.partitionBy(*by).orderBy(F.desc("n"))
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(Window.partitionBy(*by)),
        F.lag("tag").over(ordered_window),
        F.lead("tag").over(ordered_window),
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_summary_window_is_independent_of_partitioning(spark, any_layout):
    result_df = windows.summary_window(
        spark.range(1, 41, numPartitions=5),
        [F.desc("id")],
        position=windows.row_position(),
        whole=windows.group_sum(F.col("id")),
    )
    assert sorted(collect_rows(result_df)) == [(n, 41 - n, 820) for n in range(1, 41)]


def test_replicate_with_index_spans_multiple_chunks(spark):
    indexed_df = replicate_with_index(spark.range(250_001, 250_002), "id")
    assert sorted(collect_rows(indexed_df)) == [(n,) for n in range(1, 250_002)]


def test_fill_missing_months_uses_month_end_dates(spark):
    totals_df = spark.createDataFrame(
        [
            ("a", day("2019-11-30"), 5),
            ("a", day("2020-03-31"), 7),
            ("b", day("2020-01-31"), 1),
        ],
        "series string, month_end date, value long",
    )
    filled = sorted(collect_rows(gaps.fill_missing_months(totals_df, ["series"])))
    assert [(series, str(month_end), value) for series, month_end, value in filled] == [
        ("a", "2019-11-30", 5),
        ("a", "2019-12-31", 0),
        ("a", "2020-01-31", 0),
        ("a", "2020-02-29", 0),
        ("a", "2020-03-31", 7),
        ("b", "2020-01-31", 1),
    ]


def test_as_of_join_matches_brute_force(spark, any_layout):
    rng = random.Random(5)
    start = parse_timestamp("2020-01-10")
    keys = [1] * 200 + [2] * 9 + [3, None]
    change_log = [
        (
            key,
            start + dt.timedelta(hours=12 * rng.randrange(240)),
            update_id,
            rng.randrange(100),
        )
        for update_id, key in enumerate(keys)
    ]
    day_starts = [start + dt.timedelta(days=offset) for offset in range(-3, 160)]
    expected = Counter()
    for key in (1, 2, 3, 4, None):
        for day_start in day_starts:
            prior_changes = [
                row[1:]
                for row in change_log
                if key and row[0] == key and row[1] <= day_start
            ]
            expected[
                key, day_start.date(), max(prior_changes)[-1] if prior_changes else None
            ] += 1

    df = spark.createDataFrame([row[:2] for row in expected], "key long, date date")
    changes_df = spark.createDataFrame(
        change_log, "key long, changed_at timestamp_ntz, update_id int, v int"
    )
    assert (
        collect_multiset(with_value_at_day_start(df, changes_df, "key", "v"))
        == expected
    )


def test_replicate_rows_spans_multiple_chunks(spark):
    counts = {1: 1, 2: 3, 3: 100_000, 4: 250_001}
    df = spark.createDataFrame(list(counts.items()), "id int, copies long")
    assert (
        dict(collect_rows(replicate_rows(df, "copies").groupBy("id").count())) == counts
    )


def test_connected_components_handles_chains_hubs_and_random_edges(spark, any_layout):
    rng = random.Random(2)
    chain_edges = [(n, n + 1) for n in range(3000)]
    hub_edges = [(-(2**63), n) for n in range(10_000, 12_000)]
    random_edges = [
        (rng.randrange(20_000, 22_000), rng.randrange(20_000, 22_000))
        for _ in range(900)
    ]
    edges = (
        chain_edges
        + hub_edges
        + random_edges
        + chain_edges[:10]
        + [(2**63 - 1, 2**63 - 1)]
    )
    labels = collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    expected = components(edges)
    assert len(labels) == len(expected)
    assert all(expected[node] == expected[label] for node, label in labels)
    assert len({label for _, label in labels}) == len(set(expected.values()))


@pytest.fixture(scope="module")
def sample_baskets() -> list[set[int]]:
    """Return small baskets with a hot item, plus overlapping wide, duplicate and isolated ones."""
    rng = random.Random(3)
    small_baskets = [
        {*rng.sample(range(14), rng.randint(1, 5)), rng.choice([0, 20])}
        for _ in range(120)
    ]
    return small_baskets + [
        set(range(30)),
        set(range(10, 36)),
        set(range(10, 36)),
        {90, 91},
        {99},
    ]


@pytest.fixture(params=[BLOCK_ROWS, 5], ids=["all ordinary", "many wide"])
def index(spark, request):
    """Return a factory that builds a basket index, adding duplicate rows to its input."""

    def build_index(baskets: list[set[int]]) -> Baskets:
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ]
        items_df = spark.createDataFrame(
            rows + rows[:50] + rows[-1:] * 9, "o long, p long"
        )
        return Baskets.of(items_df, "o", "p", block_rows=request.param)

    return build_index


def test_pair_and_partner_counts_match_brute_force(index, spread_out, sample_baskets):
    baskets = index(sample_baskets)
    assert baskets.count() == len(sample_baskets)
    pair_counts = Counter(
        pair for items in sample_baskets for pair in permutations(items, 2)
    )
    for min_support in (2, 4):
        expected = sorted(
            (*pair, count)
            for pair, count in pair_counts.items()
            if count >= min_support
        )
        assert sorted(collect_rows(baskets.recurring_pairs(min_support))) == expected
    assert dict(collect_rows(baskets.partner_counts())) == Counter(
        item for item, _ in pair_counts
    )


def test_frequent_itemsets_match_brute_force(index, any_layout, sample_baskets):
    counts = Counter(
        subset
        for items in sample_baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )
    actual = collect_rows(index(sample_baskets).frequent_sets(at_least=4, largest=4))
    assert sorted(actual) == sorted(
        (list(s), count) for s, count in counts.items() if count >= 4
    )
    assert {len(items) for items, _ in actual} == {2, 3, 4}


def test_pagerank_matches_direct_solution(index, sample_baskets):
    baskets = sample_baskets + [{200 + n, 201 + n} for n in range(6)]
    edge_weights = Counter(pair for items in baskets for pair in permutations(items, 2))
    basket_index = index(baskets)
    scores = dict(
        collect_rows(basket_pagerank(basket_index.ordinary_ties(), basket_index.wide))
    )
    assert scores == pytest.approx(pagerank(edge_weights), rel=1e-6)


def test_wide_basket_avoids_self_join(spark):
    """A self-join would produce four billion pairs, too many for the test to finish in time."""
    basket_size = 65_000
    wide_basket_df = spark.range(basket_size).select(
        F.lit(0).cast("long").alias("o"), F.col("id").alias("p")
    )
    small_basket_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (1, -1)], wide_basket_df.schema
    )
    baskets = Baskets.of(wide_basket_df.union(small_basket_df), "o", "p")
    assert len(collect_rows(baskets.recurring_pairs())) == 6
    assert len(collect_rows(baskets.frequent_sets(at_least=2, largest=4))) == 4
    assert Counter(n for _, n in collect_rows(baskets.partner_counts())) == {
        basket_size - 1: basket_size - 3,
        basket_size: 3,
        3: 1,
    }
    scores_df = basket_pagerank(baskets.ordinary_ties(), baskets.wide)
    assert scores_df.agg(F.sum("score")).first()[0] == pytest.approx(1)
