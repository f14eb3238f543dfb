from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_no_python_or_cartesian,
    collect_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_final_plan, collect_rows
from tillhouse.llm import mixing
from tillhouse.llm.mixing import Mixture, mix, rake, vocabulary_topic
from tillhouse.llm.queries import raked_sample


def compute_sampling_rates(
    spark, token_counts: dict[tuple, int], mixture: Mixture
) -> dict[tuple, float]:
    rows = [(list(cell), int(count)) for cell, count in token_counts.items()]
    cells = spark.createDataFrame(rows, "cell array<string>, tokens long")
    return {tuple(cell): rate for cell, rate in collect_rows(rake(cells, mixture))}


def test_query_matches_source_language_and_topic_marginals(spark):
    result = raked_sample(spark, get_data_dir("sf0.1"))
    assert_no_python_or_cartesian(result)
    docs = result.toPandas().fillna({"topic": -1})
    budget = docs.n_tokens.sum() / 2
    for column in ("source", "lang", "topic"):
        available_tokens = docs.groupby(column).n_tokens.sum()
        targets = available_tokens**0.5
        for _ in range(50):
            targets = np.minimum(targets * budget / targets.sum(), available_tokens)
        expected_tokens = (docs.n_tokens * docs.probability).groupby(docs[column]).sum()
        sampled_tokens = (docs.n_tokens * docs.sampled).groupby(docs[column]).sum()
        assert np.allclose(expected_tokens, targets, rtol=0, atol=1e-4 * budget)
        assert np.allclose(sampled_tokens, targets, rtol=0, atol=0.04 * budget)
    assert len(docs) == 10_000 and docs.probability.between(0, 1).all()


def test_rates_match_iterative_proportional_fitting(spark, spread_out):
    token_counts = np.random.default_rng(1).integers(50, 500, (3, 2, 2))
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.7, 0.3]), np.array([0.4, 0.6])]
    fitted = token_counts.astype(float)
    for axis in [0, 1, 2] * 200:
        fitted_view = np.moveaxis(fitted, axis, -1)
        fitted_view *= (
            0.1 * token_counts.sum() * shares[axis] / fitted_view.sum(axis=(0, 1))
        )
    targets = {name: dict(zip("012", share)) for name, share in zip("xyz", shares)}
    cells = {tuple(map(str, index)): index for index in np.ndindex(token_counts.shape)}
    mixture = Mixture(targets, budget=0.1, tolerance=1e-9)
    rates = compute_sampling_rates(
        spark, {cell: token_counts[index] for cell, index in cells.items()}, mixture
    )
    assert rates == pytest.approx(
        {cell: fitted[index] / token_counts[index] for cell, index in cells.items()}
    )


def test_distributed_raking_matches_single_task_rates(spark, spread_out, monkeypatch):
    cells = itertools.product(["rare", "a", "b", None], ["en", None])
    token_counts = dict(zip(cells, [2, 1, 400, 90, 250, 300, 70, 20]))
    mixture = Mixture({"source": 0.5, "lang": 0.5})
    single_task_rates = compute_sampling_rates(spark, token_counts, mixture)
    assert single_task_rates["rare", "en"] == pytest.approx(1, abs=mixture.tolerance)
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", len(token_counts) - 1)
    monkeypatch.delattr(mixing, "_scale_in_one_task")
    assert compute_sampling_rates(spark, token_counts, mixture) == pytest.approx(
        single_task_rates
    )


def test_skew_join_splits_dominant_language_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        }
    )
    fitted = spark.range(60_000, numPartitions=8).selectExpr(
        "array(STRING(id), IF(id % 3 = 0, 'en', STRING(id % 1000))) AS cell",
        "id + 1 AS tokens",
        "array(1D, 1D) AS targets",
        "0.5D AS rate",
    )
    plan = get_final_plan(mixing._scale_by_join(fitted, margin=1))
    assert "skew=true" in plan and "Window" not in plan


def test_rare_source_is_fully_sampled_and_unlisted_sources_are_excluded(spark):
    token_counts = {
        ("rare",): 10,
        ("a",): 400,
        ("b",): 490,
        ("unlisted",): 50,
        (None,): 50,
    }
    mixture = Mixture({"source": {"rare": 1, "a": 1, "b": 1, "absent": 1}})
    assert compute_sampling_rates(spark, token_counts, mixture) == pytest.approx(
        {("rare",): 1, ("a",): 245 / 400, ("b",): 0.5, ("unlisted",): 0, (None,): 0}
    )


def test_warns_on_conflicting_marginals(spark):
    mixture = Mixture(
        {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}, max_sweeps=8
    )
    with pytest.warns(UserWarning, match="off by 80"):
        rates = compute_sampling_rates(
            spark, {("a", "en"): 100, ("b", "de"): 100}, mixture
        )
    assert rates == pytest.approx({("a", "en"): 0.1, ("b", "de"): 0.9})


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(
        spark,
        [(n, random_text(n, 5), "en", "hot" if n % 4 else "cold") for n in range(200)],
    )
    mixture = Mixture({"source": 0}, budget=0.4)
    baseline = collect_by_id(mix(docs, mixture), "sampled")
    assert baseline == collect_by_id(mix(docs.repartition(7), mixture), "sampled")
    assert baseline != collect_by_id(mix(docs, mixture, seed=1), "sampled")


def test_handles_edge_case_rows(spark):
    values = itertools.product(
        [1, None], [None, "", "two words"], ["en", None], ["web", None]
    )
    rows = [*values, (2, random_text(2, 100_000), "en", "web")] * 2
    docs = with_clashing_columns(make_corpus(spark, rows)).withColumn(
        "topic", vocabulary_topic("text")
    )
    result = mix(docs, Mixture({"source": 1, "lang": 1, "topic": 1}))
    assert sorted(result.columns) == sorted(docs.columns)
    actual = Counter(
        collect_rows(
            result.select("n_tokens", F.round("probability", 6), "cell", "rate")
        )
    )
    assert actual == {
        (0, 0.0, "other", "other"): 32,
        (2, 0.5, "other", "other"): 16,
        (100_000, 0.5, "other", "other"): 2,
    }


def test_handles_empty_input(spark):
    assert mix(make_corpus(spark, []), Mixture({"source": 0.5})).isEmpty()
