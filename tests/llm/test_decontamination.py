from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    assert_no_python_or_cartesian,
    collect_by_id,
    make_corpus,
    read_exported_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, make_df, collect_rows
from tillhouse.llm.corpus import BENCHMARK, get_document_texts
from tillhouse.llm.decontamination import (
    PositionalIndex,
    SearchConfig,
    detect_contamination,
)
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.sources.snapshots import read_snapshot

EXACT_MATCH_COLUMNS = ["n_words", "n_hit", "contaminated", "item_ids"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan(texts: dict[int, str], items: list[tuple]) -> dict[int, tuple]:
    ngram_index, result = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(hit_positions),
            bool(hit_positions),
            sorted(matched_item_ids - {None}),
        )
    return result


def test_query_matches_brute_force_scan(spark):
    data_dir = get_data_dir("sf0.01")
    items = collect_rows(read_snapshot(spark, data_dir, BENCHMARK))
    expected = scan(read_exported_texts(spark, "sf0.01"), items)
    result = benchmark_contamination(spark, data_dir)

    def hash_ids(ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    assert any(n_hit for _, n_hit, _, _ in expected.values())
    assert collect_by_id(result.drop("n_near_items")) == {
        doc_id: (n_words, n_hit, len(ids), hash_ids(ids), contaminated)
        for doc_id, (n_words, n_hit, contaminated, ids) in expected.items()
    }
    assert_no_python_or_cartesian(result)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(slop=0, lists=1), SearchConfig(slop=5, lists=4)],
)
def test_finds_exact_matches_with_small_vocabulary(spark, spread_out, search):
    rng = random.Random(1)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(200))) for n in range(40)}
    items = [
        (n, texts[n][2 * n :][:size])
        for n, size in enumerate([1, 5, 17, 19, 21, 60] * 3)
    ]
    result = detect_contamination(
        make_corpus(spark, texts), make_df(spark, BENCHMARK, items), search
    )
    assert collect_by_id(result, *EXACT_MATCH_COLUMNS) == scan(texts, items)


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    texts = {
        1: f"So: {item.upper()}!",
        2: item.replace("five", "five and"),
        3: item.replace("four five", "five four"),
        4: item.replace("five", "five and so on"),
        5: item.replace("five", "fife"),
    }
    docs = get_document_texts(make_corpus(spark, texts))
    items = make_df(spark, BENCHMARK, [(7, item)])
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    assert index.postings.count() == sum(len(tokenize(text)) for text in texts.values())
    assert collect_by_id(index.search(docs, items)) == {
        1: (7, 1, 10, True),
        2: (7, 0, 10, False),
        3: (7, -1, 10, False),
    }
    assert collect_by_id(
        detect_contamination(docs, items), "item_ids", "near_item_ids"
    ) == {
        1: ([7], []),
        **dict.fromkeys([2, 3], ([], [7])),
        **dict.fromkeys([4, 5], ([], [])),
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    items = [
        (1, None),
        (2, "?!"),
        (10, "Été chaud"),
        (9, "chaud"),
        (9, "chaud"),
        (None, "no id"),
    ]
    items.append((3, long_text[-200:]))
    texts = {
        1: None,
        2: "",
        3: "ÉTÉ CHAUD",
        4: "Été_CHAUD",
        5: "no id",
        6: long_text,
        7: "été",
    }
    docs = make_corpus(spark, [*texts.items(), (4, texts[4]), (None, "chaud")])
    result = detect_contamination(
        *map(with_clashing_columns, (docs, make_df(spark, BENCHMARK, items)))
    )
    assert collect_by_id(result, *EXACT_MATCH_COLUMNS) == scan(texts, items)


def test_handles_empty_corpus_or_benchmark(spark):
    assert detect_contamination(
        make_corpus(spark, []), make_df(spark, BENCHMARK, [(1, "a")])
    ).isEmpty()
    result = detect_contamination(
        make_corpus(spark, {1: "a b"}), make_df(spark, BENCHMARK, [])
    )
    assert collect_by_id(result) == {1: (2, 0, False, [], [])}
