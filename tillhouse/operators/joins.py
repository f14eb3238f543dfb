"""Prepare join inputs so that Spark picks a plan suited to their actual size and skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import scratch_location

# Target number of rows per task in ``repartition_for_aggregation``.
ROWS_PER_TASK = 1_000_000


def materialize_with_stats(
    df: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Write a potentially small DataFrame to shared scratch storage as Parquet and read it back.

    Spark estimates the result of a filter, join or aggregation to be as large as its input, and
    corrects that only after shuffling the other side too. A stored table has a known size: it is
    broadcast if within ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffled as usual.
    The files are read with ``read_session``, which defaults to the DataFrame's own session.
    """
    location = scratch_location(df.sparkSession, "rows")
    df.write.parquet(location)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(location)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def prepare_skew_join(df: DataFrame, *keys: str) -> DataFrame:
    """Enable skew join handling on ``keys`` for a DataFrame just grouped or joined by them.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. If one side is already partitioned by the key, Spark skips that shuffle
    and sends all of the other side's rows for a key to one task. Wrapping the keys in an identity
    expression hides the partitioning from the planner. This is free if the side is broadcast.
    """
    return df.withColumns({key: F.expr(f"greatest(`{key}`, `{key}`)") for key in keys})


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that fans out rows.

    AQE coalesces partitions based on input size, which would leave such a step with too few tasks.
    It does not override an explicit partition count.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_aggregation(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a high-cardinality aggregation over ``row_count`` rows.

    Such an aggregation holds nearly all of a task's rows in memory, while AQE sizes tasks by
    compressed bytes. Scaling partitions with the row count adds tasks instead of enlarging them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def filter_to_key_range(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``history`` to the range between the minimum and maximum ``key`` in ``batch``.

    This keeps every row that a join of the two could match. Ids mostly increase over time, so the
    filter lets the scan skip most of a long history.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
