"""Registries of the built-in queries and the tables that jobs append to, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import queries as dashboard
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.plans.ingest import LOAD_LOG, QUARANTINE
from tillhouse.plans.merges import MERGED_CUSTOMERS, MERGED_STATUSES
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.schemas import SHOP_TABLES, WAREHOUSE_TABLES
from tillhouse.sources import queries as sources
from tillhouse.streaming import queries as streaming
from tillhouse.streaming.sales import ARRIVED_ITEMS, ARRIVED_ORDERS, DASHBOARD_TOTALS
from tillhouse.streaming.statuses import (
    COUNTED_UPDATES,
    STATUS_COUNTS,
    UNSHIPPED_ALERTS,
)

# All public functions in the ``queries`` modules. Each takes a session and a Parquet export path.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in (sources, plans, quality, dashboard, reports, models, streaming)
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}

TABLES = {
    table.name: table
    for table in (
        *SHOP_TABLES,
        *WAREHOUSE_TABLES,
        LOAD_LOG,
        QUARANTINE,
        MERGED_CUSTOMERS,
        MERGED_STATUSES,
        ARRIVED_ITEMS,
        ARRIVED_ORDERS,
        DASHBOARD_TOTALS,
        COUNTED_UPDATES,
        STATUS_COUNTS,
        UNSHIPPED_ALERTS,
    )
}
