"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

# Signatures store the low 16 bits of each minimum. Collisions can retain a pair but never prune it.
SIGNATURE_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for the Jaccard join.

    Texts are near-duplicates if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. Pairs that match in any of ``bands`` bands of ``band_size`` MinHash values
    are candidates. Their values are then compared ``step`` at a time, and a pair is pruned once
    the posterior probability that it reaches the threshold is below ``tolerance``.

    With the defaults, the false negative rate is at most 9e-6 for a pair exactly at the threshold,
    and 2e-8 at a similarity of 0.85. A lower threshold needs smaller bands.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    def checkpoints(self) -> list[tuple[int, int]]:
        """Return (values compared, minimum matches required) for each pruning checkpoint."""
        ends = [*range(self.step, self.hashes, self.step), self.hashes]
        return [
            (n_compared, self._fewest_agreements(n_compared)) for n_compared in ends
        ]

    def _fewest_agreements(self, n_compared: int) -> int:
        # Under a uniform prior, P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m).
        n, t = n_compared + 1, self.threshold
        posteriors = accumulate(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n)
        )
        return min(
            sum(posterior < self.tolerance for posterior in posteriors), n_compared
        )


def tokenize(text: str) -> list[str]:
    """Lowercase the text and split it on whitespace."""
    return text.lower().split()


def hash_shingles(words: list[str], width: int) -> np.ndarray:
    """Hash each ``width``-word shingle to 64 bits. Shorter or empty input yields one shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    width = min(width, len(words))
    shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes ^ word_hashes[offset : offset + len(shingle_hashes)]
        ) * _HASH_MULTIPLIER
    return shingle_hashes


def make_permutations(count: int) -> np.ndarray:
    """Return a column vector of fixed odd multipliers, each permuting the 32-bit integers."""
    multipliers = [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(count)]
    return np.array(multipliers, np.uint32)[:, None]


def compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature from the minimum shingle hash under each permutation."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        minima = np.minimum(
            minima,
            (multipliers * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
        )
    return minima.astype(SIGNATURE_TYPE).tobytes()


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Bands with equal values get equal hashes."""
    band_hashes = np.zeros((bands, len(signatures)), np.uint64)
    for values in signatures.reshape(len(signatures), bands, -1).T:
        band_hashes = (band_hashes ^ values) * _HASH_MULTIPLIER
    return band_hashes


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    checkpoints: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass every checkpoint. Pruned pairs skip later checks."""
    match_counts = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in checkpoints:
        chunk = signatures[:, start:end]
        match_counts += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
        start = end
    return left, right
