"""Operators for change data capture (CDC) logs with out-of-order and duplicate records.

A log has ``changed_at`` and ``update_id``; timestamp ties are resolved by the highest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import ceil_to_date
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.operators.windows import (
    next_value,
    previous_value,
    row_position,
    range_partitioned_window,
)


def latest_changes(change_log: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key, ignoring rows with a null key column.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the
    shuffle and streaming DataFrames are supported.
    """
    value_cols = [name for name in change_log.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct("changed_at", "update_id"))
    return (
        change_log.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(latest.alias("row"))
        .select(*keys, "row.*")
    )


def build_scd2_history(
    change_log: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version of ``tracked_cols``.

    Adds a 1-based ``version``, ``valid_from`` and ``valid_to``. ``valid_to`` is exclusive, and null
    for the current version.
    """
    changes = change_log.select(key, "changed_at", "update_id", *tracked_cols)
    states = latest_changes(changes, key, "changed_at").select(
        key,
        F.col("changed_at").alias("valid_from"),
        F.struct(*tracked_cols).alias("state"),
    )
    with_previous = range_partitioned_window(
        states, [key], ["valid_from"], before=previous_value(F.col("state"))
    )
    version_starts = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    ).drop("before")
    return range_partitioned_window(
        version_starts,
        [key],
        ["valid_from"],
        version=row_position(),
        valid_to=next_value(F.col("valid_from")),
    ).select(key, "version", "state.*", "valid_from", "valid_to")


def with_value_at_day_start(
    df: DataFrame, change_log: DataFrame, key: str, value_col: str
) -> DataFrame:
    """As-of join: add the log's ``value_col`` in effect at 00:00 on each row's ``date``.

    Each key has at most one period per month, and the value is looked up by index within the
    matching period. Frequently changing keys therefore add little to the cost of the join.
    """
    date = F.col("date")
    valid_from = F.col("_from")
    valid_to = F.col("_until")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (date >= valid_from)
        & (valid_to.isNull() | (date < valid_to))
    )
    day_index = F.least(F.datediff(date, valid_from), F.array_size("_daily_values") - 1)
    joined = df.join(
        _monthly_periods(change_log, key, value_col), join_condition, "left"
    )
    return joined.select(
        *df.columns, F.get("_daily_values", day_index).alias(value_col)
    )


def _monthly_periods(change_log: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build one validity period per key and month with changes, ending where the next one starts.

    ``_daily_values`` has one entry per day up to the month's last change, which then remains in
    effect. The log is first deduplicated to one change per key and day, so the number of days
    bounds the size of each window partition.
    """
    dated_changes = change_log.select(
        key,
        value_col,
        "changed_at",
        "update_id",
        ceil_to_date(F.col("changed_at")).alias("day"),
    )
    day = F.col("day")
    next_change = F.col("next_change")
    run_length = F.when(
        next_change <= F.last_day(day), F.datediff(next_change, day)
    ).otherwise(1)
    value_run = F.struct(
        day, F.array_repeat(F.col(value_col), run_length).alias("values")
    )
    periods = (
        latest_changes(dated_changes, key, "day")
        .withColumn(
            "next_change", F.lead(day).over(Window.partitionBy(key).orderBy(day))
        )
        .groupBy(F.col(key).alias("_key"), F.last_day(day).alias("_month"))
        .agg(
            F.min(day).alias("_from"),
            F.max_by(next_change, day).alias("_until"),
            F.flatten(F.sort_array(F.collect_list(value_run))["values"]).alias(
                "_daily_values"
            ),
        )
    )
    return prepare_skew_join(periods, "_key")
