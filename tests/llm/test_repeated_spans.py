from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    read_exported_texts,
    random_text,
    with_clashing_columns,
)
from tests.support import get_data_dir
from tillhouse.llm.anchors import iter_anchored_runs
from tillhouse.llm.queries import repeated_span_removal
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter

REPEATED_CHUNKS = st.tuples(
    st.sampled_from([b"\x00", b"\xff", b"a", b"ab", b"a\x00b"]), st.integers(1, 150)
)
REPETITIVE_BYTES = st.lists(REPEATED_CHUNKS, max_size=6).map(
    lambda parts: b"".join(p * n for p, n in parts)
)


def brute_force_remove_spans(
    texts: dict[int, str], window: int = 100
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                removal_mask[pos : pos + window] = b"\x01" * window
            seen.add(data[pos : pos + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", removal_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return result


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@trials(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([40, 10_000]))
def test_buckets_respect_size_limit_and_form_suffix_array(
    repeated_part, max_bucket_size
):
    text = repeated_part + b"b" + repeated_part
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), max_bucket_size))
    assert all(0 < len(bucket) <= max_bucket_size for bucket in buckets)
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@trials(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(), max_size=4),
    st.sampled_from([(1, 1), (9, 3), (30, 10)]),
)
def test_duplicate_windows_have_same_anchor_and_different_runs(texts, lengths):
    window, anchor_bytes = lengths
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    anchors, positions = {}, []
    for runs in iter_anchored_runs(data, offsets, window, anchor_bytes):
        for row, start, end, anchor in zip(*runs):
            windows = {texts[row][pos : pos + window] for pos in range(start, end)}
            assert len(windows) == end - start
            assert all(
                anchors.setdefault(content, anchor) == anchor for content in windows
            )
            positions += [(row, pos) for pos in range(start, end)]
    window_counts = [len(text) - window + 1 for text in texts]
    assert positions == [
        (row, pos) for row, count in enumerate(window_counts) for pos in range(count)
    ]


def test_query_matches_brute_force(spark):
    assert collect_by_id(repeated_span_removal(spark, get_data_dir("sf0.01"))) == {
        doc_id: (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in brute_force_remove_spans(
            read_exported_texts(spark, "sf0.01")
        ).items()
    }


@pytest.mark.parametrize(
    ("window", "segments_per_anchor"), [(100, 2), (100, 4096), (7, 3), (1, 9)]
)
def test_skewed_anchors_do_not_affect_results(
    spark, settings, spread_out, window, segments_per_anchor
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(window)
    passages = [
        random_text(n, 40)[:length]
        for n, length in enumerate([60, 90, 99, 100, 101, 230])
    ]
    texts = {
        n: "".join(
            rng.choice(passages) + random_text(rng.randrange(10, 40), 2)
            for _ in range(3)
        )
        for n in rng.sample(range(-100, 100), 90)
    }
    result_df = remove_repeated_spans(
        make_corpus(spark, texts), window, segments_per_anchor
    )
    assert collect_by_id(result_df) == brute_force_remove_spans(texts, window)


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    text_a = random_text(1, 30)[:100]
    text_b = random_text(2, 30)[:100]
    texts = {
        1: "a" * 150,
        2: text_a[:50],
        3: text_a[50:],
        4: text_a,
        5: text_b,
        6: text_a + text_b + "!",
    }
    assert collect_by_id(
        remove_repeated_spans(make_corpus(spark, texts)), "removed"
    ) == {
        **dict.fromkeys([2, 3, 4, 5], ([],)),
        1: ([{"start": 1, "end": 150}],),
        6: ([{"start": 0, "end": 200}],),
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(3, 100_000)
    texts = {
        1: None,
        2: "",
        3: "short",
        4: "short",
        5: long_text + long_text[999:9999],
        6: "é" * 51,
        7: long_text,
    }
    texts |= {8: "\x00" * 300, 9: "ab" * 70_000}
    rows = [*texts.items(), (7, long_text), (3, "lesser"), (None, long_text)]
    result_df = remove_repeated_spans(with_clashing_columns(make_corpus(spark, rows)))
    assert collect_by_id(result_df) == brute_force_remove_spans(texts)


def test_handles_empty_corpus(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).isEmpty()
