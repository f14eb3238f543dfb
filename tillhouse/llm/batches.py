"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Each UDF holds several copies of its batch, which strains executor memory at the 64 MB default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4MB"


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, *args
) -> DataFrame:
    """Run ``mapInArrow`` with extra arguments, pickling this package by value for the executors."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return df.mapInArrow(lambda batches: func(batches, *args), schema)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. They must be numeric and contain no nulls."""
    return [batch[name].to_numpy() for name in names]


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's data buffer and the offsets that delimit its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mark_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row where any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``keys``."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_group_starts(*columns_to_numpy(batch, *keys))
        )[-1]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending
