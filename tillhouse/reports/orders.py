"""Order value, fulfilment time and backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.missing import is_missing_marker
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import status_key
from tillhouse.operators.changes import latest_changes
from tillhouse.operators.gaps import fill_missing_days
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.operators.repeats import count_repeats
from tillhouse.operators.unions import union_labelled
from tillhouse.operators.windows import group_sum, running_sum, range_partitioned_window
from tillhouse.plans.sales import sum_amounts, month_end

OPEN_STATUSES = ("pending", "shipped")


def order_values(lines: DataFrame) -> DataFrame:
    """Return the monthly order count and the mean, exact median and exact p90 order value.

    Spark's exact percentile holds a whole month's values in memory. Instead, percentiles are
    derived from running counts over the sorted distinct values, which are distributed across tasks.
    """
    value = F.col("value")
    order_count = F.col("orders")
    order_totals = sum_amounts(lines, "order_id", "date")
    values = order_totals.select(month_end(), F.col("total_amount").alias("value"))
    ranked = range_partitioned_window(
        count_repeats(values, "orders"),
        ["month_end"],
        [value],
        up_to=running_sum(order_count),
        in_month=group_sum(order_count),
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("in_month") * percent, value))

    return ranked.groupBy("month_end").agg(
        F.sum(order_count).alias("order_count"),
        safe_divide(F.sum(value * order_count), F.sum(order_count)).alias("mean_value"),
        percentile(50).alias("median_value"),
        percentile(90).alias("p90_value"),
    )


def fulfilment_times(order_updates: DataFrame) -> DataFrame:
    """Return fulfilment funnel counts and mean durations by the month each order became pending.

    A stage only counts if it occurs at or after the previous one, so skipped stages end the funnel.
    """
    pending_by_order = _filter_status_changes("pending", order_updates).groupBy(
        "order_id"
    )
    pending = pending_by_order.agg(F.min("changed_at").alias("reached")).withColumns(
        {"date": F.col("reached").cast("date"), "since": F.col("reached")}
    )
    shipped = _join_next_stage(
        pending, _filter_status_changes("shipped", order_updates)
    )
    delivered = _join_next_stage(
        shipped, _filter_status_changes("delivered", order_updates)
    )
    stages = {"pending": pending, "shipped": shipped, "delivered": delivered}
    duration = seconds_between(F.col("since"), F.col("reached"))

    def count_orders(stage: str) -> Column:
        return F.count_if(F.col("stage") == stage)

    def mean_hours(stage: str) -> Column:
        return safe_divide(
            F.sum(F.when(F.col("stage") == stage, duration)), count_orders(stage) * 3600
        )

    return (
        union_labelled("stage", stages)
        .groupBy(month_end())
        .agg(
            count_orders("pending").alias("order_count"),
            count_orders("shipped").alias("shipped_count"),
            count_orders("delivered").alias("delivered_count"),
            mean_hours("shipped").alias("mean_hours_to_ship"),
            mean_hours("delivered").alias("mean_hours_to_deliver"),
        )
    )


def _filter_status_changes(status: str, order_updates: DataFrame) -> DataFrame:
    condition = (status_key(F.col("order_status")) == status) & F.col(
        "order_id"
    ).isNotNull()
    return order_updates.filter(condition).select("order_id", "changed_at")


def _join_next_stage(stage: DataFrame, changes: DataFrame) -> DataFrame:
    """Return orders that advanced, with the previous (``since``) and new (``reached``) stage times.

    Uses an inner join, because an outer join could not split the changes of a skewed ``order_id``.
    """
    previous = stage.select("order_id", "date", F.col("reached").alias("since"))
    transitions = changes.join(
        prepare_skew_join(previous, "order_id"), "order_id"
    ).filter("changed_at >= since")
    return transitions.groupBy(*previous.columns).agg(
        F.min("changed_at").alias("reached")
    )


def status_backlog(order_updates: DataFrame) -> DataFrame:
    """Count orders in each of the ``OPEN_STATUSES`` at the end of every day in the change log.

    To avoid expanding orders to one row per open day, each order contributes +1 on the day it
    enters a status and -1 on the day it leaves. The backlog is the running sum of these deltas.
    """
    changes = order_updates.filter(~is_missing_marker(F.col("order_status"))).select(
        "order_id",
        "changed_at",
        "update_id",
        F.col("changed_at").cast("date").alias("date"),
        status_key(F.col("order_status")).alias("status"),
    )
    order_window = Window.partitionBy("order_id").orderBy("date")
    transitions = latest_changes(changes, "order_id", "date").withColumn(
        "before", F.lag("status").over(order_window)
    )
    daily_deltas = (
        (
            F.count_if(F.col("status") == name) - F.count_if(F.col("before") == name)
        ).alias(name)
        for name in OPEN_STATUSES
    )
    running_window = Window.orderBy("date")
    return fill_missing_days(transitions.groupBy("date").agg(*daily_deltas)).select(
        "date",
        *(
            F.sum(name).over(running_window).alias(f"{name}_orders")
            for name in OPEN_STATUSES
        ),
    )
