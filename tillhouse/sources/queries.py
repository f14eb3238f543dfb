"""Format conversion jobs that run on the shop's Parquet export in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import whole_cents
from tillhouse.functions.text import capitalize, one_line
from tillhouse.plans.dimensions import order_lines
from tillhouse.schemas import CSV_LINES, ORDER, PRODUCT
from tillhouse.session import scratch_location, run_concurrently
from tillhouse.sources.csv_records import infer_column_types
from tillhouse.sources.sample_shop import generate_shop
from tillhouse.sources.snapshots import read_shop, read_snapshot, write_shop
from tillhouse.sources.sql_script import read_script, write_script


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each incoming CSV file to help detect schema drift."""
    return infer_column_types(read_snapshot(spark, folder, CSV_LINES))


def insert_script_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four operational tables as a SQL script, and return its statements."""
    location = scratch_location(spark, "script")
    write_script(read_shop(spark, folder), location)
    return read_script(spark, location)


def generate_sample_shop(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Write a synthetic shop dataset sized to match the source, and return its order lines."""
    source = read_shop(spark, folder)
    row_counts = run_concurrently(
        spark, [source.customers.count, source.products.count, source.orders.count]
    )
    location = scratch_location(spark, "sample-shop")
    write_shop(generate_shop(spark, *row_counts, seed=seed), location)
    sample = read_shop(spark, location)
    return order_lines(sample.orders, sample.items)


def tidy_product_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product catalogue with capitalised names and prices in whole cents."""
    return read_snapshot(spark, folder, PRODUCT).select(
        "product_id",
        capitalize(F.col("product_name")).alias("product_name"),
        whole_cents(F.col("product_price")).alias("product_price"),
    )


def one_line_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Format each order's shipping and billing addresses as single lines for exports and labels."""
    return read_snapshot(spark, folder, ORDER).select(
        "order_id",
        one_line(F.col("shipping_address")).alias("shipping_address"),
        one_line(F.col("billing_address")).alias("billing_address"),
    )
