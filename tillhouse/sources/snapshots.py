"""Parquet exports of the shop, with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Shop, ShopTable, Table
from tillhouse.session import apply_defaults, run_concurrently


def snapshot_file(table: Table) -> str:
    """Return the table's file or directory name within an export."""
    return (
        f"{table.snapshot_name if isinstance(table, ShopTable) else table.name}.parquet"
    )


def read_snapshot(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema."""
    reader = apply_defaults(spark).read.schema(table.schema)
    return reader.parquet(f"{folder}/{snapshot_file(table)}")


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the four operational tables from an export."""
    return Shop.open(lambda table: read_snapshot(spark, folder, table))


def write_shop(shop: Shop, folder: str) -> None:
    """Export the four operational tables to ``folder``, which must not already contain them."""
    run_concurrently(
        shop.orders.sparkSession,
        (
            partial(table.conform(df).write.parquet, f"{folder}/{snapshot_file(table)}")
            for table, df in shop.tables().items()
        ),
    )


def watch_files(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``location``, using the table's declared schema."""
    reader = apply_defaults(spark).readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def watch_snapshot(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an exported table as a file stream.

    The path is a glob pattern because Spark cannot stream a single file from a literal path.
    """
    return watch_files(
        spark, f"{folder}/{{{snapshot_file(table)}}}", table, files_per_batch
    )
