from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    read_exported_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    make_permutations,
    prune_pairs,
    compute_signature,
)
from tillhouse.llm.queries import near_duplicate_classes


def brute_force_clusters(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    degrees = dict.fromkeys(texts, 0)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: (min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts}


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_brute_force_clustering(spark):
    actual = collect_by_id(near_duplicate_classes(spark, get_data_dir("sf0.01")))
    assert actual == brute_force_clusters(read_exported_texts(spark, "sf0.01"))
    assert sum(degree > 0 for _, degree in actual.values()) > 100


@pytest.mark.parametrize("block_texts", [7, 512])
def test_dense_and_transitive_clusters_are_exact_for_any_block_size(
    spark, settings, spread_out, block_texts
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    words = random_text(2, 700).split()
    texts = [
        apply_random_edits(random_text(1, 150), rng.randrange(4), rng)
        for _ in range(120)
    ]
    texts += [" ".join(words[start : start + 150]) for start in range(0, 500, 10)]
    texts += [random_text(3, 40) + " " + random_text(100 + n, 30) for n in range(40)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -20))
    result = cluster_near_duplicates(make_corpus(spark, texts), block_texts=block_texts)
    assert collect_by_id(result) == brute_force_clusters(texts)


def test_similarity_threshold_is_inclusive(spark):
    first = random_text(1, 104).split()
    second = random_text(2, 104).split()
    texts = dict(enumerate(map(" ".join, [first, first[:84], second, second[:83]])))
    actual = collect_by_id(cluster_near_duplicates(make_corpus(spark, texts)))
    assert actual == {0: (0, 1), 1: (0, 1), 2: (2, 0), 3: (3, 0)}


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 150_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "two words",
        5: "Two\tWORDS",
        6: "two words more",
    }
    texts |= {7: long_text, 8: long_text + " end", 2**63 - 1: "z"}
    rows = [*texts.items(), (4, "two words"), (6, "a lesser text"), (None, long_text)]
    assert collect_by_id(
        cluster_near_duplicates(with_clashing_columns(make_corpus(spark, rows)))
    ) == brute_force_clusters(texts)


def test_handles_empty_input(spark):
    assert collect_by_id(cluster_near_duplicates(make_corpus(spark, []))) == {}


def test_minimum_hash_matches_agree_with_posterior():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)
    for n_compared, min_matches in config.checkpoints():
        for n_matches in (min_matches - 1, min_matches):
            density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
            posterior = density[grid >= config.threshold].sum() / density.sum()
            assert (posterior >= config.tolerance) == (n_matches == min_matches)


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1000), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    multipliers = make_permutations(config.hashes)
    n_exclusive = (100 - shared) // 2
    unions = rng.integers(0, 2**64, (1000, 100), np.uint64)
    shingle_sets = [
        subset
        for union in unions
        for subset in (union[: shared + n_exclusive], union[n_exclusive:])
    ]
    packed = b"".join(
        compute_signature(shingles, multipliers) for shingles in shingle_sets
    )
    signatures = np.frombuffer(packed, SIGNATURE_TYPE).reshape(2000, -1)
    left, _ = prune_pairs(
        signatures, *np.arange(2000).reshape(-1, 2).T, config.checkpoints()
    )
    assert len(left) == surviving
