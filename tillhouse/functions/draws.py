"""Deterministic pseudorandom values.

``rand(seed)`` depends on partitioning, so it can vary across clusters and task retries. These
values depend only on a hash of the seed, a label and the row's key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.constants import text_array

_FRACTION_BITS = 52


class RowRandom:
    """Uniform random values seeded per row by ``key_cols``; different labels are independent."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._row = F.xxhash64(F.lit(seed).cast("long"), *key_cols)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return self._below(label, high - low + 1) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return F.get(text_array(options), self._below(label, len(options)).cast("int"))

    def fraction(self, label: str) -> Column:
        """Return a random double in the open interval (0, 1)."""
        top_bits = F.shiftrightunsigned(self._bits(label), 64 - _FRACTION_BITS)
        return (top_bits + 0.5) / float(1 << _FRACTION_BITS)

    def _below(self, label: str, bound: int) -> Column:
        return F.pmod(self._bits(label), F.lit(bound))

    def _bits(self, label: str) -> Column:
        return F.xxhash64(self._row, F.lit(label))
