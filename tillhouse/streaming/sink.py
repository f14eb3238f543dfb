"""Exactly-once delivery of micro-batches to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import materialize_with_stats
from tillhouse.plans.compaction import compact
from tillhouse.schemas import Table
from tillhouse.sources.store import LoadTransaction, TableStore
from tillhouse.workspace import short_lived_scratch

BATCHES_PER_COMPACTION = 50


def build_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[LoadTransaction, DataFrame], None],
    stateful: bool = False,
    own_tables: Sequence[Table] = (),
) -> DataStreamWriter:
    """Build a writer with one transaction per micro-batch. The caller sets a trigger and starts it.

    Spark can replay the last batch on restart. The batch ID is committed with the data, so a batch
    that was already committed is skipped. The checkpoint is also kept in the store, so the two
    stay in sync.

    Spark disables adaptive query execution for ``stateful`` streams. Their batches are therefore
    materialized and read in the store's own session, where joins can split skewed partitions.

    Scratch tables are deleted after each batch. ``own_tables`` lists the tables that only this job
    appends to; they are compacted periodically to limit the number of small files.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark), store.load() as txn:
            if batch_id > txn.notes.get(get_checkpoint_key(job_name), -1):
                txn.notes[get_checkpoint_key(job_name)] = batch_id
                process_batch(
                    txn,
                    (
                        materialize_with_stats(batch_df, store.spark)
                        if stateful
                        else batch_df
                    ),
                )
            else:
                # Stateful operators only commit their state once the batch has been consumed.
                batch_df.write.format("noop").mode("append").save()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in own_tables:
                compact(store, table)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option(
        "checkpointLocation", f"{store.root}/{get_checkpoint_key(job_name)}"
    )


def get_checkpoint_key(job_name: str) -> str:
    """Return the metadata key for the job's latest batch ID, also its checkpoint subdirectory."""
    return f"streams/{job_name}"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def increment_totals(
    txn: LoadTransaction, table: Table, group_keys: list[str], increments_df: DataFrame
) -> None:
    """Add a batch's subtotals to a stored table. All non-key columns must be additive."""
    increments_df = materialize_with_stats(table.conform(increments_df))
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in table.columns
        if col_name not in group_keys
    ]
    txn.rewrite(
        table,
        find=lambda existing_df: existing_df.join(
            increments_df, group_keys, "left_semi"
        ),
        revise=lambda existing_df: existing_df.unionByName(increments_df)
        .groupBy(*group_keys)
        .agg(*sum_exprs),
    )
