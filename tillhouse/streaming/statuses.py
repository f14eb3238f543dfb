"""Streaming monitors for the order status log, which has at-least-once, out-of-order delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import hour_start
from tillhouse.functions.missing import is_missing_marker
from tillhouse.functions.text import status_key
from tillhouse.operators.joins import materialize_with_stats, filter_to_key_range
from tillhouse.schemas import COUNT, ID, TIMESTAMP, TEXT, Table, schema
from tillhouse.sources.store import LoadTransaction, TableStore
from tillhouse.streaming.sink import increment_totals, build_store_writer

STATUS_COUNTS = Table(
    "status_counts",
    schema(hour_start=TIMESTAMP, status=TEXT, update_count=COUNT, late_count=COUNT),
    dated_by="hour_start",
)
COUNTED_UPDATES = Table("counted_updates", schema(update_id=ID))

_ORDER_PROGRESS_SCHEMA = schema(order_id=ID, pending_at=TIMESTAMP, moved_at=TIMESTAMP)
UNSHIPPED_ALERTS = Table(
    "unshipped_alerts", _ORDER_PROGRESS_SCHEMA, dated_by="pending_at"
)
AWAITED_ORDERS = Table("awaited_orders", _ORDER_PROGRESS_SCHEMA)


def build_status_counts_writer(
    updates_df: DataFrame, store: TableStore, late_after_hours: int = 1
) -> DataStreamWriter:
    """Build a writer that counts total and late updates per status and event-time hour.

    Duplicates can arrive arbitrarily late, so counted IDs never expire. They are stored in a table
    rather than in streaming state, and each batch is deduplicated map-side before the shuffle.
    """
    changed_at = F.col("changed_at")
    classified_df = updates_df.filter(~is_missing_marker(F.col("order_status"))).select(
        "update_id",
        hour_start(changed_at).alias("hour_start"),
        F.lower(F.trim("order_status")).alias("status"),
        (
            F.col("received_at") > changed_at + _make_hours_interval(late_after_hours)
        ).alias("late"),
    )
    group_keys = ["hour_start", "status"]

    def process_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        batch_df = materialize_with_stats(batch_df.distinct())
        counted_ids_df = filter_to_key_range(
            txn.read(COUNTED_UPDATES), batch_df, "update_id"
        )
        new_updates_df = batch_df.join(counted_ids_df, "update_id", "left_anti")
        counts_df = new_updates_df.groupBy(*group_keys).agg(
            F.count("*").alias("update_count"), F.count_if("late").alias("late_count")
        )
        txn.append(COUNTED_UPDATES, new_updates_df)
        increment_totals(txn, STATUS_COUNTS, group_keys, counts_df)

    return build_store_writer(
        classified_df,
        store,
        "status_counts",
        process_batch,
        own_tables=[COUNTED_UPDATES],
    )


def build_unshipped_alerts_writer(
    updates_df: DataFrame, store: TableStore, deadline_hours: int = 72
) -> DataStreamWriter:
    """Build a writer that maintains alerts for orders not shipped by the deadline after Pending.

    Stream time is the latest ``received_at`` seen. Orders that are not yet due are kept in a small
    table that every batch re-evaluates, so they can trigger an alert without receiving another
    update. A late-arriving update can retract an alert.
    """
    status = status_key(F.col("order_status"))

    def min_changed_at(*statuses: str) -> Column:
        return F.min(F.when(status.isin(*statuses), F.col("changed_at")))

    progress_df = updates_df.groupBy("order_id").agg(
        min_changed_at("pending").alias("pending_at"),
        min_changed_at("shipped", "delivered", "completed").alias("moved_at"),
        F.max("received_at").alias("received_at"),
    )
    deadline = F.col("pending_at") + _make_hours_interval(deadline_hours)
    is_at_risk = F.col("order_id").isNotNull() & F.coalesce(
        F.col("moved_at") > deadline, F.lit(True)
    )

    def process_batch(txn: LoadTransaction, changed_df: DataFrame) -> None:
        stream_time = _advance_stream_time(txn, changed_df)
        unchanged_df = txn.read(AWAITED_ORDERS).join(
            changed_df, "order_id", "left_anti"
        )
        candidates_df = unchanged_df.unionByName(changed_df.drop("received_at"))
        txn.replace(
            AWAITED_ORDERS, candidates_df.filter(is_at_risk & (deadline >= stream_time))
        )
        overdue_df = candidates_df.filter(is_at_risk & (deadline < stream_time))
        txn.upsert(UNSHIPPED_ALERTS, candidates_df.select("order_id"), overdue_df)

    return build_store_writer(
        progress_df, store, "unshipped_alerts", process_batch, stateful=True
    )


def _advance_stream_time(txn: LoadTransaction, changed_df: DataFrame) -> Column:
    metadata_key = "unshipped_alerts/clock"
    max_received_at = F.greatest(
        F.max("received_at"), F.lit(txn.notes.get(metadata_key)).cast(TIMESTAMP)
    )
    txn.notes[metadata_key] = changed_df.agg(max_received_at.cast("string")).first()[0]
    return F.lit(txn.notes[metadata_key]).cast(TIMESTAMP)


def _make_hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))
