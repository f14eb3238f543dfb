"""Blockwise suffix sorting with a difference cover, for text held in memory by a single task.

A small sample of suffixes is ranked first. For any two positions, there is a common shift, smaller
than the cover's period, that moves both to sampled positions. Suffixes that match for one period
can therefore be ordered with two rank lookups, however long their common prefix is (Kärkkäinen,
"Fast BWT in small space by blockwise suffix sorting", 2007). Only one bucket of suffixes is
materialized and sorted at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.batches import mark_group_starts

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 1 << 17

_COVER_MASK = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_COVER_MASK) - 1
_SHIFTED_COVER_MASK = _COVER_MASK[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# _COVER_SHIFTS[a, b] is the smallest shift that moves both residues into the cover.
_COVER_SHIFTS = (_SHIFTED_COVER_MASK[:, None] & _SHIFTED_COVER_MASK[None, :]).argmax(
    axis=2
)


def substrings(text: np.ndarray, length: int) -> np.ndarray:
    """Return a view of the ``length`` bytes at each position, as comparable NumPy strings."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


class SuffixSorter:
    """Sorts the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        num_periods = len(text) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD, np.uint8)
        padded[: len(text)] = text
        self._prefixes = substrings(padded, PERIOD)
        self._sample_ranks = self._rank_sample(
            np.flatnonzero(np.tile(_COVER_MASK, num_periods))
        )
        self._random = np.random.default_rng(0)

    def buckets(
        self, positions: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield ``positions`` in ascending suffix order, in buckets of at most ``max_size``."""
        pending = [positions]
        while pending:
            bucket = pending.pop()
            if len(bucket) <= max_size:
                yield self._sorted(bucket)
                continue
            sample = self._sorted(
                self._random.choice(bucket, min(len(bucket), 31), replace=False)
            )
            splitter = sample[len(sample) // 2 :][:1]
            chunks = np.array_split(bucket, len(bucket) // max_size + 1)
            is_lower = np.concatenate(
                [self._precedes(chunk, splitter) for chunk in chunks]
            )
            pending += [bucket[~is_lower], bucket[is_lower]]

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling, which stays in the sample as it is periodic."""
        order = np.argsort(self._prefixes[sample], kind="stable")
        is_group_start = mark_group_starts(self._prefixes[sample[order]])
        ranks = np.empty(len(sample), np.int64)
        step = len(DIFFERENCE_COVER)
        while True:
            ranks[order] = np.cumsum(is_group_start)
            if is_group_start.all():
                return ranks
            # Pad past the end with decreasing ranks, so that the shorter suffix sorts first.
            next_ranks = np.concatenate([ranks, -np.arange(step)])[step:]
            order = np.lexsort((next_ranks, ranks))
            is_group_start = mark_group_starts(ranks[order], next_ranks[order])
            step *= 2

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break all ties with a vectorized quicksort."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        positions = positions[order]
        is_group_start = mark_group_starts(prefixes[order])
        indices = np.arange(len(positions))
        while (
            is_tied := ~(is_group_start & np.append(is_group_start[1:], True))
        ).any():
            indices = indices[is_tied]
            is_group_start = is_group_start[is_tied]
            group_ids = np.cumsum(is_group_start) - 1
            starts = np.flatnonzero(is_group_start)
            tied_positions = positions[indices]
            pivots = tied_positions[
                self._random.integers(starts, np.append(starts[1:], len(group_ids)))
            ][group_ids]
            pivot_side = np.where(
                tied_positions == pivots, 1, 2 * self._wins_tie(pivots, tied_positions)
            )
            order = np.argsort(3 * group_ids + pivot_side, kind="stable")
            positions[indices], is_group_start = tied_positions[
                order
            ], mark_group_starts(group_ids, pivot_side[order])
        return positions

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_prefixes = self._prefixes[left]
        right_prefixes = self._prefixes[right]
        precedes = left_prefixes < right_prefixes
        is_tied = left_prefixes == right_prefixes
        precedes[is_tied] = self._wins_tie(left[is_tied], right)
        return precedes

    def _wins_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` sorts before ``right`` when the first ``PERIOD`` bytes match."""
        shifts = _COVER_SHIFTS[left % PERIOD, right % PERIOD]
        return self._rank(left + shifts) < self._rank(right + shifts)

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        period, residue = np.divmod(sample_positions, PERIOD)
        return self._sample_ranks[
            period * len(DIFFERENCE_COVER) + _COVER_INDEX[residue]
        ]
