"""Run the streaming jobs over all available files in the Parquet export in ``folder``.

Each function starts from an empty scratch store and returns the table that its job maintains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.ingest import LOAD_LOG
from tillhouse.schemas import ORDER_DIM, PRODUCT_DIM, SALES_FACT, Table
from tillhouse.sources.store import TableStore
from tillhouse.streaming.jobs import StreamJobs
from tillhouse.streaming.sales import DASHBOARD_TOTALS
from tillhouse.streaming.sink import run_available_now
from tillhouse.streaming.statuses import STATUS_COUNTS, UNSHIPPED_ALERTS


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    job: Callable[[StreamJobs], DataStreamWriter],
    table: Table,
) -> DataFrame:
    store = TableStore.scratch(spark)
    run_available_now(job(StreamJobs(folder, store)))
    return store.read(table)


def stream_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Append sales to the fact table as order items arrive."""
    return _run_stream_to_completion(spark, folder, StreamJobs.sales_fact, SALES_FACT)


def stream_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update the totals per day, category and brand as order items arrive."""
    return _run_stream_to_completion(
        spark, folder, StreamJobs.dashboard_totals, DASHBOARD_TOTALS
    )


def stream_order_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Join the order and item streams, and append the order lines to the order dimension."""
    return _run_stream_to_completion(spark, folder, StreamJobs.order_dim, ORDER_DIM)


def stream_product_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and delete products as catalogue changes arrive."""
    return _run_stream_to_completion(spark, folder, StreamJobs.product_dim, PRODUCT_DIM)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated status changes per hour, and how many of them arrived late."""
    return _run_stream_to_completion(
        spark, folder, StreamJobs.status_counts, STATUS_COUNTS
    )


def stream_unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raise alerts for orders that are not shipped within three days."""
    return _run_stream_to_completion(
        spark, folder, StreamJobs.unshipped_alerts, UNSHIPPED_ALERTS
    )


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once, and return the load log."""
    return _run_stream_to_completion(spark, folder, StreamJobs.csv_lines, LOAD_LOG)
