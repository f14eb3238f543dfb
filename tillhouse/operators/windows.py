"""Window calculations that scale to groups of any size.

A Spark window sends each group to one task. ``range_partitioned_window`` instead range-partitions
the rows, computes results within each range, and adjusts them using summaries of the other ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast, materialize_with_stats
from tillhouse.session import materialize

_GROUP, _RANGE, _ROW = "_group", "_range", "_row"


@dataclass(frozen=True)
class WindowCalculation:
    """A window function decomposed into three steps."""

    summarize: Column
    """Aggregates a group's rows within one range."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes each range's carry value from the ordered range summaries."""
    finish: Callable[[Column, WindowSpec], Column]
    """Combines the carry value with the range's ordered rows to produce the result."""


def running_sum(value: Column) -> WindowCalculation:
    """Compute the cumulative sum of ``value`` within each group, including the current row."""

    def sum_preceding_ranges(subtotal: Column, range_window: WindowSpec) -> Column:
        preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(subtotal).over(preceding), F.lit(0))

    def add_local_sum(offset: Column, row_window: WindowSpec) -> Column:
        return offset + F.sum(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return WindowCalculation(F.sum(value), sum_preceding_ranges, add_local_sum)


def row_position() -> WindowCalculation:
    """Compute the 1-based row number within each group as a 64-bit integer.

    Row ids are already consecutive within a range, so they only need an offset.
    """
    return WindowCalculation(
        F.struct(F.count("*").alias("rows"), F.max(_ROW).alias("last_row")),
        lambda summary, range_window: F.sum(summary["rows"]).over(range_window)
        - summary["last_row"],
        lambda offset, row_window: F.col(_ROW) + offset,
    )


def group_sum(value: Column) -> WindowCalculation:
    """Compute the sum of ``value`` over the whole group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowCalculation(
        F.sum(value),
        lambda subtotal, range_window: F.sum(subtotal).over(
            range_window.rowsBetween(*full_frame)
        ),
        lambda group_total, row_window: group_total,
    )


def previous_value(value: Column) -> WindowCalculation:
    """Get ``value`` from the previous row (lag); null on the group's first row."""
    return WindowCalculation(
        F.max_by(value, _ROW),
        lambda last_value, range_window: F.lag(last_value).over(range_window),
        lambda carry, row_window: F.nvl2(
            F.lag(_ROW).over(row_window), F.lag(value).over(row_window), carry
        ),
    )


def next_value(value: Column) -> WindowCalculation:
    """Get ``value`` from the next row (lead); null on the group's last row."""
    return WindowCalculation(
        F.min_by(value, _ROW),
        lambda first_value, range_window: F.lead(first_value).over(range_window),
        lambda carry, row_window: F.nvl2(
            F.lead(_ROW).over(row_window), F.lead(value).over(row_window), carry
        ),
    )


def range_partitioned_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per calculation, grouped on ``by`` (global if empty) and sorted by ``order``.

    Rows that tie on ``order`` stay in one range, so it should be nearly unique within a group.
    The ranges are materialised because their boundaries are sampled and must stay fixed.
    """
    partitioned = materialize(
        _add_range_row_ids(df.repartitionByRange(*by, *order), by, order)
    )
    return _apply_calculations(partitioned, bool(by), calculations)


def summary_window(
    df: DataFrame, order: Sequence[Column | str], **calculations: WindowCalculation
) -> DataFrame:
    """Apply a global ``range_partitioned_window`` to an aggregated, typically small, DataFrame.

    ``order`` must be unique. Input whose measured size is within the broadcast threshold is
    processed as a single partition, which avoids the range shuffle.
    """
    df = materialize_with_stats(df)
    if not fits_broadcast(df):
        return range_partitioned_window(df, [], order, **calculations)
    return _apply_calculations(
        _add_range_row_ids(df.coalesce(1), [], order), False, calculations
    )


def _add_range_row_ids(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return df.sortWithinPartitions(*by, *order).withColumns(
        {
            _GROUP: F.struct(*by) if by else F.lit(0),
            _RANGE: F.spark_partition_id(),
            _ROW: F.monotonically_increasing_id(),
        }
    )


def _apply_calculations(
    df: DataFrame, is_grouped: bool, calculations: dict[str, WindowCalculation]
) -> DataFrame:
    named_calcs = calculations.items()
    range_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    row_window = Window.partitionBy(_GROUP, _RANGE).orderBy(_ROW)
    carry_df = (
        df.groupBy(_GROUP, _RANGE)
        .agg(*(calc.summarize.alias(f"_{name}") for name, calc in named_calcs))
        .withColumns(
            {
                f"_{name}": calc.carry(F.col(f"_{name}"), range_window)
                for name, calc in named_calcs
            }
        )
    )
    # A global window has just one summary per shuffle partition, so it is safe to broadcast.
    return df.join(
        carry_df if is_grouped else F.broadcast(carry_df), [_GROUP, _RANGE]
    ).select(
        *df.drop(_GROUP, _RANGE, _ROW).columns,
        *(
            calc.finish(F.col(f"_{name}"), row_window).alias(name)
            for name, calc in named_calcs
        ),
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies limits of up to 1000 in each task before the shuffle, so a skewed group shuffles
    at most that many rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
