"""Group sliding text windows into runs to find duplicates without shuffling every window.

A window's anchor is the minimum hash over its fixed-length substrings (Schleimer et al.,
"Winnowing", 2003). Identical windows have the same anchor. A run is a sequence of consecutive
windows whose anchor comes from the same text position, so it contains no duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import mark_group_starts

_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs as parallel arrays; each covers windows starting in ``[start, end)`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[WindowRuns]:
    """Yield bounded batches of runs for the texts in ``data``, delimited by ``offsets``."""
    # Windows that cross a text boundary form separate runs, which are dropped.
    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([offsets, start_limits]))
    for batch_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_bytes - 1],
            anchor_bytes,
        )
        anchors = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
        is_run_start = mark_group_starts(anchors)
        is_run_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        first, last = np.searchsorted(
            boundaries, [batch_start, batch_start + len(anchors)]
        )
        is_run_start[boundaries[first:last] - batch_start] = True
        starts = np.flatnonzero(is_run_start) + batch_start
        ends = np.append(starts[1:], batch_start + len(anchors))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        runs = WindowRuns(
            rows, starts - offsets[rows], ends - offsets[rows], anchors[is_run_start]
        )
        in_bounds = starts < start_limits[rows]
        yield WindowRuns(*(column[in_bounds] for column in runs))


def _doubling_steps(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts that grow ``span`` to ``target_span`` by merging pairs of spans."""
    while span < target_span:
        step = min(span, target_span - span)
        yield step
        span += step


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    word_size = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    for step in _doubling_steps(word_size, length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values
