"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split. Groups are ordered by their smallest
document id, and each shard is a contiguous range of groups. The minimum feasible capacity is found
by binary search, where each iteration fills the shards greedily.

An iteration needs only a few group boundaries, so they are not all collected to the driver. The
search uses a coarse summary in which unknown boundaries may lie anywhere, giving a lower bound on
the capacity. The summary is refined around the split points until they all fall on real boundaries,
at which point they are optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.corpus import DOCUMENTS, deduplicate_by_key
from tillhouse.llm.expressions import encode_utf8
from tillhouse.operators.joins import materialize_with_stats, prepare_skew_join
from tillhouse.operators.windows import (
    previous_value,
    row_position,
    running_sum,
    range_partitioned_window,
)
from tillhouse.workspace import Workspace

# These limit each refinement to collecting a few thousand summary rows per shard.
_FIRST_CELLS_PER_SHARD = 256
_SPLIT_BITS = 6
_NUM_NEIGHBOURS = 4


def assign_shards(
    docs: DataFrame, num_shards: int = 16, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` and any ``extra_columns`` for every row.

    ``size`` is the text's length in UTF-8 bytes plus 1 for a separator. Shards and the slots within
    each shard are numbered from 0. Among the split points that achieve the minimum capacity, the
    most balanced are chosen.

    Null text is treated as empty. Duplicate rows each get a slot, and rows with a null id sort
    first. Some shards stay empty if there are too few groups, or a few groups hold most of the
    bytes. Only ``doc_id`` and ``text`` are read, and no text is shuffled.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_sizes = docs.select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
        # A hash collision is harmless: it only keeps two different texts in the same shard.
        F.xxhash64(encode_utf8("text")).alias("_text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_offsets = materialize_with_stats(
            _with_global_offsets(workspace.store(doc_sizes))
        )
    split_points = typed_literal(
        _find_optimal_split_points(doc_offsets, num_shards), "array<bigint>"
    )
    assignments = doc_offsets.withColumn(
        "shard",
        F.size(F.filter(split_points, lambda offset: offset <= F.col("_start"))),
    )
    shard_starts = assignments.groupBy("shard").agg(F.min("_position").alias("_first"))
    slot = (F.col("_position") - F.col("_first")).alias("slot")
    return assignments.join(F.broadcast(shard_starts), "shard").select(
        "doc_id", "size", "shard", slot, *extra_columns
    )


def shard_documents(docs: DataFrame, num_shards: int = 16) -> DataFrame:
    """Conform to ``DOCUMENTS``, deduplicate by id, and add ``size``, ``shard`` and ``slot``."""
    docs = deduplicate_by_key(DOCUMENTS.conform(docs))
    return docs.join(assign_shards(docs, num_shards), "doc_id")


def write_shards(sharded_docs: DataFrame, location: str) -> None:
    """Write a new Parquet folder per shard. Files read in name order give rows in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(location)


def _with_global_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add each row's global position and byte offset, and flag the first row of each group."""
    first_ids = doc_sizes.groupBy("_text").agg(F.min("doc_id").alias("_first_id"))
    return range_partitioned_window(
        doc_sizes.join(prepare_skew_join(first_ids, "_text"), "_text"),
        by=[],
        order=["_first_id", "_text", "doc_id"],
        _position=row_position(),
        _end=running_sum(F.col("size")),
        _text_before=previous_value(F.col("_text")),
    ).select(
        *doc_sizes.drop("_text").columns,
        "_position",
        (F.col("_end") - F.col("size")).alias("_start"),
        (~F.col("_text").eqNullSafe(F.col("_text_before"))).alias("_opens"),
    )


class _BoundaryCell(NamedTuple):
    """Summary of the group boundaries within one aligned range of ``2 ** bits`` bytes."""

    first: int
    last: int
    boundaries: int
    bits: int


class _BoundaryIndex:
    """Approximate driver-side index of valid split offsets, refined on demand."""

    def __init__(self, doc_offsets: DataFrame, num_shards: int):
        self._starts = doc_offsets.filter("_opens").select("_start")
        self.total = doc_offsets.agg(F.sum("size")).first()[0] or 0
        bits = (self.total // (num_shards * _FIRST_CELLS_PER_SHARD)).bit_length()
        self._cells = sorted(
            [
                *_summarize_boundaries(self._starts, bits),
                _BoundaryCell(self.total, self.total, 1, -1),
            ]
        )
        self.guessed: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after ``offset``.

        If they are unknown, treat ``offset`` as a boundary and record its cell in ``guessed``.
        """
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._cells, offset, key=lambda cell: cell.first) - 1
        cell = self._cells[index]
        if offset > cell.last:
            return cell.last, self._cells[index + 1].first
        if cell.first < offset < cell.last:
            if cell.boundaries == 2:
                return cell.first, cell.last
            self.guessed.add(index)
        return offset, offset

    def refine(self) -> None:
        """Subdivide the widest guessed cells, and their neighbours since split points will move."""
        bits = max(self._cells[index].bits for index in self.guessed)
        neighbourhoods = (
            self._cells[max(index - _NUM_NEIGHBOURS, 0) : index + _NUM_NEIGHBOURS + 1]
            for index in self.guessed
        )
        cells_to_split = {
            cell for cells in neighbourhoods for cell in cells if cell.bits == bits
        }
        cell_ids = ", ".join(str(cell.first >> bits) for cell in cells_to_split)
        selected_starts = self._starts.filter(
            f"shiftright(_start, {bits}) IN ({cell_ids})"
        )
        refined_cells = _summarize_boundaries(
            selected_starts, max(bits - _SPLIT_BITS, 0)
        )
        self._cells = sorted(
            set(self._cells).difference(cells_to_split).union(refined_cells)
        )


def _summarize_boundaries(starts: DataFrame, bits: int) -> list[_BoundaryCell]:
    cells = starts.groupBy(F.shiftright("_start", bits))
    rows = cells.agg(F.min("_start"), F.max("_start"), F.count("*")).collect()
    return [
        _BoundaryCell(first, last, num_boundaries, bits)
        for _, first, last, num_boundaries in rows
    ]


def _find_optimal_split_points(doc_offsets: DataFrame, num_shards: int) -> list[int]:
    """Return the start offset of every shard after the first."""
    boundaries = _BoundaryIndex(doc_offsets, num_shards)
    while True:
        capacity = _find_min_capacity(boundaries, num_shards)
        boundaries.guessed.clear()
        split_points = _find_balanced_split_points(boundaries, num_shards, capacity)
        if not boundaries.guessed:
            return split_points
        boundaries.refine()


def _find_min_capacity(boundaries: _BoundaryIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.around(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total + 1), True, key=is_feasible)


def _find_balanced_split_points(
    boundaries: _BoundaryIndex, num_shards: int, capacity: int
) -> list[int]:
    """Choose split points targeting equal sizes; greedy packing would underfill the last shard."""
    # min_starts[n] is the smallest offset from which n shards can hold the remaining bytes.
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.around(min_starts[-1] - capacity)[1])
    split_points, start = [], 0
    for remaining_shards in range(num_shards, 1, -1):
        target = start + max((boundaries.total - start) // remaining_shards, 1)
        lower, upper = boundaries.around(target)
        nearest = lower if start < lower and target - lower <= upper - target else upper
        start = min(
            max(nearest, min_starts[remaining_shards - 1]),
            boundaries.around(start + capacity)[0],
        )
        split_points.append(start)
    return split_points
