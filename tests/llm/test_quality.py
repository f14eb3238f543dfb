from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_no_python_or_cartesian,
    collect_by_id,
    make_corpus,
    read_exported_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, make_df, collect_rows
from tillhouse.llm.corpus import DOCUMENTS, LABELS
from tillhouse.llm.quality import (
    LikelihoodRatio,
    score_quality,
    sample_trusted_documents,
)
from tillhouse.llm.queries import quality_verdicts
from tillhouse.sources.snapshots import read_snapshot

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = LikelihoodRatio([0.0])


def compute_expected_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_query_matches_reference_metrics(spark):
    result = quality_verdicts(spark, get_data_dir("sf0.01"))
    texts = read_exported_texts(spark, "sf0.01")
    assert collect_by_id(result, *BASE_COLUMNS) == {
        n: compute_expected_metrics(text) for n, text in texts.items()
    }
    assert result.filter("kept != (NOT base_failed AND score >= -0.2)").isEmpty()
    assert_no_python_or_cartesian(result)


def test_predictions_match_labels_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        read_snapshot(spark, data_dir, table) for table in (DOCUMENTS, LABELS)
    )
    docs = docs.repartition(8)
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    model = LikelihoodRatio.fit(
        sample_trusted_documents(docs, labels.filter(~is_held_out)), docs
    )
    scored_df = score_quality(docs.join(labels.filter(is_held_out), "doc_id"), model)
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(INT(kept))"))
    )
    pass_rates = dict(collect_rows(pass_rates_df))
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = make_corpus(spark, {1: "a b"})
    raw = make_corpus(spark, {1: "a b", 2: "a !"})
    model = LikelihoodRatio.fit(trusted, raw, buckets=1000, prior=1)

    def log_ratio(trusted_count: int, raw_count: int) -> float:
        return math.log((trusted_count + 1) / (raw_count * 3 / 6 + 1))

    assert dict(
        collect_rows(raw.select("doc_id", model.score("text")))
    ) == pytest.approx(
        {
            n: (log_ratio(1, 2) + 2 * log_ratio(trusted_count, 1)) / 3
            for n, trusted_count in [(1, 1), (2, 0)]
        },
        abs=1e-5,
    )


def test_fit_ignores_cross_document_bigrams_and_blank_texts(spark):
    raw = make_corpus(spark, {1: "a", 2: "b", 3: None, 4: " ", 5: ""})
    model = LikelihoodRatio.fit(
        make_corpus(spark, {1: "a"}), raw.coalesce(1), buckets=1000, prior=1
    )
    nonzero_ratios = sorted(ratio for ratio in model.log_ratios if ratio)
    assert nonzero_ratios == pytest.approx(
        [math.log(1 / 1.5), math.log(2 / 1.5)], abs=1e-5
    )


def test_quality_thresholds_are_inclusive(spark):
    repeated_phrase = f"{random_text(1, 5)} {random_text(1, 5)} "
    texts = {
        1: random_text(2, 9),
        2: random_text(2, 10),
        3: repeated_phrase + random_text(3, 39),
        4: repeated_phrase + random_text(3, 40),
    }
    docs = make_corpus(spark, texts)
    model = LikelihoodRatio([-0.25])
    assert collect_rows(
        score_quality(docs, model, -0.25).filter("kept").select("doc_id")
    ) == [(2,), (4,)]
    assert score_quality(docs, model, -0.24).filter("kept").isEmpty()


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n\t\n", "a\xa0b 😀\x0bé\r\na\xa0b 😀\x0bé\r\n"]
    texts += ["a " * 100_000, random_text(1, 100_000)]
    texts += [
        "".join(rng.choices(["a ", "b\n", "<|> ", "\n"], k=60)) for _ in range(30)
    ]
    rows = [
        (None if n % 2 else 1, text, None, None) for n, text in enumerate(texts)
    ] * 2
    scored_df = score_quality(
        with_clashing_columns(make_corpus(spark, rows)), NEUTRAL_MODEL
    )
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    actual = collect_rows(
        scored_df.select(*BASE_COLUMNS, "kept", F.col("score").isNull())
    )
    expected_metrics = (compute_expected_metrics(text) for _, text, _, _ in rows)
    assert actual == [
        (*metrics, not metrics[-1], metrics[0] == 0) for metrics in expected_metrics
    ]


def test_model_is_neutral_without_trusted_documents(spark):
    empty_df = make_corpus(spark, [])
    assert set(
        LikelihoodRatio.fit(empty_df, make_corpus(spark, {1: "a b"})).log_ratios
    ) == {0}
    assert score_quality(empty_df, LikelihoodRatio.fit(empty_df, empty_df)).isEmpty()


def test_trusted_sample_excludes_low_quality_and_harmful_documents_and_respects_limit(
    spark,
):
    docs = make_corpus(spark, {n: "text" for n in range(300)})
    edge_case_labels = [
        (0, 1, None),
        (0, 1, None),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (None, 1, 0),
    ]
    assert list(
        collect_by_id(
            sample_trusted_documents(docs, make_df(spark, LABELS, edge_case_labels))
        )
    ) == [0]
    labels = make_df(spark, LABELS, [(n, 1, 0) for n in range(300)])
    assert sample_trusted_documents(docs, labels, limit=40).count() == 40
