"""Merge the shop's change logs into the stored warehouse.

The store tracks the latest merged version of each key, so merges are idempotent and a log may
arrive in multiple batches, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import drop_incomplete_rows, is_missing_marker
from tillhouse.functions.money import total
from tillhouse.operators.changes import latest_changes, build_scd2_history
from tillhouse.operators.joins import materialize_with_stats, filter_to_key_range
from tillhouse.plans import dimensions
from tillhouse.plans.loads import STREAMED_SALES
from tillhouse.schemas import (
    COUNT,
    CUSTOMER,
    CUSTOMER_DIM,
    ID,
    TIMESTAMP,
    MONEY,
    ORDER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    TEXT,
    Table,
    schema,
)
from tillhouse.sources.store import LoadTransaction, TableStore

PRODUCT_HISTORY = Table(
    "product_dim_history",
    schema(
        product_id=ID,
        version=COUNT,
        product_name=TEXT,
        product_brand=TEXT,
        product_category=TEXT,
        product_price=MONEY,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)
_VERSION_COLUMNS = dict(changed_at=TIMESTAMP, update_id=ID)
MERGED_CUSTOMERS = Table(
    "merged_customer_updates", schema(customer_id=ID, **_VERSION_COLUMNS)
)
MERGED_STATUSES = Table("merged_order_updates", schema(order_id=ID, **_VERSION_COLUMNS))


class UnreproducibleSalesError(RuntimeError):
    """Some sales cannot be rebuilt from the stored dimensions, so restating would lose them."""

    def __init__(self) -> None:
        super().__init__(
            "sales_fact is ahead of its dimensions; refresh the warehouse first."
        )


def merge_customers(store: TableStore, updates: DataFrame) -> None:
    """Upsert each updated customer's latest record, replacing all its rows in ``customer_dim``.

    If the latest record is incomplete, the customer is deleted, as in a full reload.
    """
    with store.load() as load:
        _merge_customers(load, updates)


def _merge_customers(load: LoadTransaction, updates: DataFrame) -> DataFrame:
    """Upsert the customer updates and return the merged customer ids."""
    latest = _register_latest_changes(load, MERGED_CUSTOMERS, updates).select(
        *CUSTOMER.columns
    )
    load.upsert(
        CUSTOMER_DIM, latest.select("customer_id"), dimensions.customer_dim(latest)
    )
    return latest.select("customer_id")


def _register_latest_changes(
    load: LoadTransaction, version_table: Table, change_log: DataFrame
) -> DataFrame:
    """Mark each key's latest change as merged and return it, unless a newer one is already merged."""
    key = version_table.columns[0]
    version = F.struct(*_VERSION_COLUMNS)
    merged_versions = load.read(version_table).select(key, version.alias("merged"))
    candidates = latest_changes(change_log, key).join(merged_versions, key, "left")
    accepted = materialize_with_stats(
        candidates.filter(version >= F.coalesce("merged", version)).drop("merged")
    )
    load.upsert(version_table, accepted.select(key), accepted)
    return accepted


def restate_sales(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge customer updates and restate ``sales_fact`` in a single transaction.

    Only the updated customers' sales are rebuilt. Returns before and after line counts and amounts
    for customers whose sales changed. Raises ``UnreproducibleSalesError`` without committing if the
    fact has lines missing from ``order_dim``, as happens after streaming writes to the fact.
    """
    with store.load() as load:
        if load.notes.get(STREAMED_SALES):
            raise UnreproducibleSalesError
        warehouse = load.warehouse()
        updated_ids = _merge_customers(load, updates)
        before = materialize_with_stats(
            warehouse.sales_fact.join(updated_ids, "customer_id", "left_semi")
        )
        lines = materialize_with_stats(
            warehouse.order_dim.join(updated_ids, "customer_id", "left_semi")
        )
        reproducible_sales = dimensions.sales_fact(
            lines, warehouse.product_dim, warehouse.customer_dim
        )
        if not SALES_FACT.conform(before).exceptAll(reproducible_sales).isEmpty():
            raise UnreproducibleSalesError
        after = materialize_with_stats(
            dimensions.sales_fact(lines, warehouse.product_dim, load.read(CUSTOMER_DIM))
        )
        report = materialize_with_stats(_changed_customers(before, after))
        changed_ids = report.select("customer_id")
        load.upsert(
            SALES_FACT, changed_ids, after.join(changed_ids, "customer_id", "left_semi")
        )
    return report


def _changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    is_old = F.col("old")
    amount = F.col("total_amount")
    return (
        before.withColumn("old", F.lit(True))
        .unionByName(after.withColumn("old", F.lit(False)))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_old).alias("lines_before"),
            F.count_if(~is_old).alias("lines_after"),
            total(F.when(is_old, amount)).alias("amount_before"),
            total(F.when(~is_old, amount)).alias("amount_after"),
        )
        .filter(F.col("lines_before") != F.col("lines_after"))
    )


def merge_statuses(store: TableStore, updates: DataFrame) -> None:
    """Update each ``order_dim`` line to its order's latest logged status, without normalizing it."""
    valid_updates = updates.filter(~is_missing_marker(F.col("order_status"))).drop(
        "received_at"
    )
    with store.load() as load:
        _set_statuses(
            load, _register_latest_changes(load, MERGED_STATUSES, valid_updates)
        )


def _set_statuses(load: LoadTransaction, changes: DataFrame) -> None:
    latest = changes.select("order_id", F.col("order_status").alias("latest_status"))

    def find_stale_lines(lines: DataFrame) -> DataFrame:
        matched = filter_to_key_range(lines, latest, "order_id").join(
            latest, "order_id"
        )
        return matched.filter(F.col("order_status") != F.col("latest_status"))

    def apply_latest_status(lines: DataFrame) -> DataFrame:
        status = F.coalesce("latest_status", "order_status")
        return lines.join(latest, "order_id", "left").withColumn("order_status", status)

    load.rewrite(ORDER_DIM, find=find_stale_lines, revise=apply_latest_status)


def rebuild_product_history(store: TableStore, updates: DataFrame) -> None:
    """Rebuild the SCD Type 2 history of each product's name, brand, category and list price."""
    tracked_columns = [name for name in PRODUCT_DIM.columns if name != "product_id"]
    store.replace(
        PRODUCT_HISTORY,
        build_scd2_history(
            drop_incomplete_rows(updates), "product_id", tracked_columns
        ),
    )
