"""Byte-level exact substring deduplication across a corpus.

In a suffix array, suffixes that begin with the same window of bytes are adjacent, and all but the
earliest are duplicates (Lee et al., "Deduplicating Training Data Makes Language Models Better",
2022). A single array over a whole corpus would be many times its size, so it is built in parts:

1. Group suffixes by the anchor of their first window. Only anchors are shuffled, and an anchor that
   occurs once has no duplicates.
2. Extract the remaining runs as text segments and deduplicate them, keeping the earliest. Segments
   of a skewed anchor are split again using longer anchors, so that every group is small.
3. Sort the suffixes of complete groups, bucket by bucket, to find each window's first occurrence.
4. Remove every other window of a shared anchor from its document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.anchors import iter_anchored_runs
from tillhouse.llm.batches import (
    Batches,
    mark_group_starts,
    map_batches,
    columns_to_numpy,
    get_binary_buffers,
    concat_ranges,
    rebatch_by_group,
)
from tillhouse.llm.corpus import broadcast_if_small, get_document_texts
from tillhouse.llm.expressions import encode_utf8
from tillhouse.llm.suffix_array import SuffixSorter, substrings
from tillhouse.operators.joins import materialize_with_stats, repartition_for_fanout
from tillhouse.operators.unions import union_all
from tillhouse.workspace import Workspace

SEGMENTS_PER_ANCHOR = 4096

_RUNS_SCHEMA = "doc_id long, start long, end long"
_SEGMENTS_SCHEMA = "anchor long, doc_id long, start long, data binary"


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, segments_per_anchor: int = SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; the
    occurrences may overlap. Substrings are matched against the original input and never cross
    documents. The result has ``doc_id``, ``n_bytes``, the ``removed`` spans as byte offsets from
    ``start`` to ``end`` (exclusive), and the ``kept`` bytes. A span can end inside a multi-byte
    character, so decode ``kept`` with ``make_valid_utf8``.

    Null text is treated as empty, and text shorter than the window is unchanged. Ids are handled by
    ``deduplicate_by_key``, and other columns are ignored. ``segments_per_anchor`` limits the group
    size and does not affect the result.
    """
    if window < 1:
        raise ValueError("The window must have at least one byte.")
    texts = get_document_texts(docs).select("doc_id", encode_utf8("text").alias("data"))
    # Shorter anchors give longer runs and fewer rows. The last length distinguishes all windows.
    anchor_lengths = sorted({max(window // 3, 1), window - window // 6, window})
    with Workspace(docs.sparkSession) as workspace:
        shared_edges = workspace.store(
            _group_edges_by_document(
                _find_shared_runs(texts, window, anchor_lengths[0], workspace)
            )
        )
        segments = map_batches(
            texts.join(shared_edges, "doc_id"),
            _segment_shared_runs,
            _SEGMENTS_SCHEMA,
            window,
            anchor_lengths[0],
        )
        groups = _split_oversized_groups(
            segments, window, anchor_lengths[1:], segments_per_anchor, workspace
        )
        sorted_segments = repartition_for_fanout(groups, "anchor").sortWithinPartitions(
            "anchor"
        )
        first_occurrences = _group_edges_by_document(
            map_batches(sorted_segments, _find_first_occurrences, _RUNS_SCHEMA, window)
        )
        # First occurrences lie within the shared runs, so the combined edges bound the duplicates.
        edges = F.flatten(F.collect_list("edges")).alias("edges")
        duplicate_edges = materialize_with_stats(
            shared_edges.union(workspace.store(first_occurrences))
            .groupBy("doc_id")
            .agg(edges)
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_batches(
        texts.join(duplicate_edges, "doc_id", "left"), _remove_spans, schema, window
    )


def _find_shared_runs(
    texts: DataFrame, window: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return runs whose anchor occurs more than once. Recomputing runs is cheaper than storing."""
    runs = map_batches(
        texts, _find_runs, f"anchor long, {_RUNS_SCHEMA}", window, anchor_bytes
    )
    shared_anchors = workspace.store(
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return runs.join(broadcast_if_small(shared_anchors), "anchor", "left_semi")


def _group_edges_by_document(runs: DataFrame) -> DataFrame:
    edges = F.flatten(F.collect_list(F.array("start", "end")))
    return runs.groupBy("doc_id").agg(F.sort_array(edges).alias("edges"))


def _split_oversized_groups(
    segments: DataFrame,
    window: int,
    anchor_lengths: list[int],
    max_segments: int,
    workspace: Workspace,
) -> DataFrame:
    """Deduplicate segments and split groups larger than ``max_segments`` using longer anchors."""
    groups = []
    for anchor_bytes in anchor_lengths:
        distinct_segments = workspace.store(_deduplicate_segments(segments))
        group_sizes = distinct_segments.groupBy("anchor").count()
        skewed_anchors = workspace.store(
            group_sizes.filter(F.col("count") > max_segments).select("anchor")
        )
        if skewed_anchors.isEmpty():
            return union_all([*groups, distinct_segments])
        skewed_anchors = broadcast_if_small(skewed_anchors)
        groups.append(distinct_segments.join(skewed_anchors, "anchor", "left_anti"))
        skewed_segments = distinct_segments.join(skewed_anchors, "anchor", "left_semi")
        segments = map_batches(
            skewed_segments,
            _split_into_segments,
            _SEGMENTS_SCHEMA,
            window,
            anchor_bytes,
        )
    return union_all([*groups, _deduplicate_segments(segments)])


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_location = F.min(F.struct("doc_id", "start")).alias("place")
    return (
        segments.groupBy("anchor", "data")
        .agg(first_location)
        .select("anchor", "place.*", "data")
    )


def _edges_to_spans(edges: pa.ListScalar, window: int) -> list[tuple[int, int]]:
    """Pair sorted ``edges`` into ranges of window starts and return their merged byte spans."""
    if not edges.is_valid:
        return []
    starts, ends = np.sort(edges.values.to_numpy()).reshape(-1, 2).T
    non_empty = starts < ends
    starts = starts[non_empty]
    ends = ends[non_empty] + window - 1
    gaps = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][gaps])
    ends = np.append(ends[:-1][gaps], ends[-1:])
    return list(zip(starts.tolist(), ends.tolist()))


def _find_runs(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for runs in iter_anchored_runs(
            *get_binary_buffers(batch["data"]), window, anchor_bytes
        ):
            yield pa.record_batch(
                [runs.anchor, doc_ids[runs.row], runs.start, runs.end],
                ["anchor", "doc_id", "start", "end"],
            )


def _segment_shared_runs(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    """Extract the document regions covered by shared runs and split them into segments."""
    for batch in batches:
        texts = (data.as_py() for data in batch["data"])
        regions = [
            {"doc_id": doc_id, "start": start, "data": data[start : end + window - 1]}
            for doc_id, data, edges in zip(
                batch["doc_id"].to_pylist(), texts, batch["edges"]
            )
            for start, end in _edges_to_spans(edges, 1)
        ]
        yield from _split_into_segments(
            [pa.RecordBatch.from_pylist(regions)], window, anchor_bytes
        )


def _split_into_segments(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    """Split document regions into one segment per run, containing all bytes of its windows."""
    for batch in batches:
        doc_ids, starts = columns_to_numpy(batch, "doc_id", "start")
        data, offsets = get_binary_buffers(batch["data"])
        # Copy the bytes, because PyArrow never releases a memoryview that it has converted.
        text = data.tobytes()
        for runs in iter_anchored_runs(data, offsets, window, anchor_bytes):
            slice_starts, slice_ends = (
                offsets[runs.row] + runs.start,
                offsets[runs.row] + runs.end + window - 1,
            )
            segments = [
                text[start:end]
                for start, end in zip(slice_starts.tolist(), slice_ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "anchor": runs.anchor,
                    "doc_id": doc_ids[runs.row],
                    "start": starts[runs.row] + runs.start,
                    "data": pa.array(segments, pa.binary()),
                }
            )


def _find_first_occurrences(batches: Batches, window: int) -> Batches:
    """Yield runs of first-occurrence windows, using a suffix array over complete anchor groups."""
    for segments in rebatch_by_group(batches, ["anchor"]):
        text, offsets = get_binary_buffers(segments["data"])
        window_counts = np.diff(offsets) - window + 1
        suffixes, is_group_start = _group_equal_windows(
            text, concat_ranges(offsets[:-1], window_counts), window
        )
        byte_to_row = np.repeat(np.arange(len(window_counts)), np.diff(offsets))
        doc_ids, starts = columns_to_numpy(segments, "doc_id", "start")
        offset_deltas = starts - offsets[:-1]
        locations = (
            doc_ids[byte_to_row[suffixes]],
            offset_deltas[byte_to_row[suffixes]] + suffixes,
        )
        first_positions = np.sort(
            suffixes[_mark_group_minimums(is_group_start, *locations)]
        )
        run_indices = np.flatnonzero(
            mark_group_starts(
                first_positions - np.arange(len(first_positions)),
                byte_to_row[first_positions],
            )
        )
        rows = byte_to_row[first_positions[run_indices]]
        run_lengths = np.diff(run_indices, append=len(first_positions))
        run_starts = offset_deltas[rows] + first_positions[run_indices]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": run_starts,
                "end": run_starts + run_lengths,
            }
        )


def _group_equal_windows(
    text: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in suffix order and a mask of where the first ``window`` bytes change."""
    windows = substrings(text, window)
    suffixes = []
    start_masks = []
    for bucket in SuffixSorter(text).buckets(positions):
        is_group_start = mark_group_starts(windows[bucket])
        is_group_start[0] = (
            not suffixes or windows[bucket[0]] != windows[suffixes[-1][-1]]
        )
        suffixes.append(bucket)
        start_masks.append(is_group_start)
    return np.concatenate(suffixes), np.concatenate(start_masks)


def _mark_group_minimums(is_group_start: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the row with the lexicographically smallest keys in each group."""
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_minimum = np.ones(len(is_group_start), bool)
    for key in keys:
        candidates = np.where(is_minimum, key, np.iinfo(np.int64).max)
        is_minimum &= key == np.minimum.reduceat(candidates, starts)[group_ids]
    return is_minimum


def _remove_spans(batches: Batches, window: int) -> Batches:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed_spans, kept_bytes = [], [], []
        for data, edges in zip(batch["data"], batch["edges"]):
            data, spans = data.as_py(), _edges_to_spans(edges, window)
            boundaries = [0, *(edge for span in spans for edge in span), len(data)]
            sizes.append(len(data))
            removed_spans.append(spans)
            kept_bytes.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(sizes),
                pa.array(removed_spans, span_type),
                pa.array(kept_bytes),
            ],
            ["doc_id", "n_bytes", "removed", "kept"],
        )
