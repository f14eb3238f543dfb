"""Streaming jobs that process new files as they arrive in the Parquet export in ``folder``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.sources.snapshots import read_shop, watch_snapshot
from tillhouse.sources.store import TableStore
from tillhouse.streaming import catalogue, drops, sales, statuses


@dataclass(frozen=True)
class StreamJobs:
    """Factory for each job's stream writer. ``files_per_batch`` limits the micro-batch size."""

    folder: str
    store: TableStore
    files_per_batch: int = 10_000

    def sales_fact(self) -> DataStreamWriter:
        """Append sales from incoming order items to the fact table."""
        return sales.build_sales_fact_writer(
            self._shop_with_arriving_items(), self.store
        )

    def dashboard_totals(self) -> DataStreamWriter:
        """Aggregate incoming order items into the totals per day, category and brand."""
        return sales.build_dashboard_totals_writer(
            self._shop_with_arriving_items(), self.store
        )

    def order_dim(self) -> DataStreamWriter:
        """Join the order and item streams, and append the order lines to the order dimension."""
        orders = self._watch(schemas.ORDER)
        items = self._watch(schemas.ORDER_ITEM)
        return sales.build_order_dim_writer(orders, items, self.store)

    def product_dim(self) -> DataStreamWriter:
        """Apply incoming catalogue changes to the product dimension."""
        return catalogue.product_dim_writer(
            self._watch(schemas.PRODUCT_UPDATES), self.store
        )

    def status_counts(self) -> DataStreamWriter:
        """Count incoming status changes per hour."""
        return statuses.build_status_counts_writer(
            self._watch(schemas.ORDER_UPDATES), self.store
        )

    def unshipped_alerts(self) -> DataStreamWriter:
        """Maintain alerts for orders that are not shipped on time."""
        return statuses.build_unshipped_alerts_writer(
            self._watch(schemas.ORDER_UPDATES), self.store
        )

    def csv_lines(self) -> DataStreamWriter:
        """Ingest incoming CSV lines with no batch size limit, so no file is split across batches."""
        lines = watch_snapshot(self.store.spark, self.folder, schemas.CSV_LINES)
        return drops.csv_lines_writer(lines, self.store)

    def csv_drop(self) -> DataStreamWriter:
        """Ingest incoming CSV files. For this job, ``folder`` is the landing directory."""
        return drops.csv_drop_writer(self.folder, self.store, self.files_per_batch)

    def _watch(self, table: schemas.Table) -> DataFrame:
        return watch_snapshot(
            self.store.spark, self.folder, table, self.files_per_batch
        )

    def _shop_with_arriving_items(self) -> schemas.Shop:
        shop = read_shop(self.store.spark, self.folder)
        return replace(shop, items=self._watch(schemas.ORDER_ITEM))


JOBS = {
    job.__name__: job
    for job in (
        StreamJobs.sales_fact,
        StreamJobs.dashboard_totals,
        StreamJobs.order_dim,
        StreamJobs.product_dim,
        StreamJobs.status_counts,
        StreamJobs.unshipped_alerts,
        StreamJobs.csv_lines,
        StreamJobs.csv_drop,
    )
}
