"""Convert between duplicate rows and distinct rows with a count column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ARRAY_LENGTH = 100_000


def count_repeats(rows: DataFrame, count: str) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in the ``count`` column."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count))


def count_where(condition: Column, count: str) -> Column:
    """Return an aggregate that counts rows matching ``condition``, weighted by ``count``."""
    return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0))


def replicate_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each row ``count`` times and drop that column. Counts must be positive.

    Rows are exploded in chunks, so a large count does not need an equally large array in memory.
    """
    chunk_ends = F.sequence(F.col(count), F.lit(1), F.lit(-_MAX_ARRAY_LENGTH))
    chunk_size = F.least(F.col(count), F.lit(_MAX_ARRAY_LENGTH)).cast("int")
    return (
        rows.withColumn(count, F.explode(chunk_ends))
        .withColumn(count, F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count)
    )


def replicate_with_index(rows: DataFrame, count: str) -> DataFrame:
    """Replicate rows like ``replicate_rows``, replacing ``count`` with a 1-based copy index."""
    chunk_ends = F.sequence(F.col(count), F.lit(1), F.lit(-_MAX_ARRAY_LENGTH))
    indices = F.sequence(
        F.greatest(F.col(count) - (_MAX_ARRAY_LENGTH - 1), F.lit(1)), F.col(count)
    )
    return rows.withColumn(count, F.explode(chunk_ends)).withColumn(
        count, F.explode(indices)
    )
