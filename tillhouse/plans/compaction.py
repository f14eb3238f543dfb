"""Compact the small files written by streams and daily runs, without changing the data."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.plans.sales import month_end
from tillhouse.schemas import SALES_FACT, Table
from tillhouse.sources.store import TableStore, StoreView

TARGET_FILE_BYTES = 128 << 20


def compact(
    store: TableStore, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact files until each partition has at most one file under half the target size.

    Larger files are not rewritten. Compaction runs in one transaction, so a failure leaves the
    table unchanged, and the checkpoints of daily runs and streams stay valid.
    """
    with store.load() as txn:
        # A compacted file is smaller than the sum of its inputs, so it may need another pass.
        while bins := _bin_pack_files(txn, table, target_bytes):
            binned_df = _repartition_by_bin(txn.take(table, chain(*bins)), bins)
            sorted_df = binned_df.sortWithinPartitions(
                table.dated_by or table.columns[0]
            )
            txn.adopt(
                table, txn.paths(table) + store.write_as_divided(table, sorted_df)
            )


def compact_fact(store: TableStore, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the fact table and return monthly control totals and before/after file counts."""
    before = _with_file_path(store.read(SALES_FACT)).groupBy(month_end())
    compact(store, SALES_FACT, target_bytes)
    after = _with_file_path(store.read(SALES_FACT)).groupBy(month_end())
    return (
        after.agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("total_amount").alias("total_amount"),
        )
        .join(before.agg(F.count_distinct("file").alias("files_before")), "month_end")
        .join(after.agg(F.count_distinct("file").alias("files_after")), "month_end")
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path") if df.inputFiles() else F.lit("")
    return df.withColumn("file", path)


def _repartition_by_bin(df: DataFrame, bins: list[list[str]]) -> DataFrame:
    """Repartition rows into one partition per bin of source files.

    Files are matched on parent directory and name, as Spark formats URI prefixes inconsistently.
    """
    assignments = [
        {"file": file, "bin": bin_id}
        for bin_id, files in enumerate(bins)
        for file in files
    ]
    bin_lookup = df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    keyed_df, bin_lookup = (
        side.withColumn("file", F.substring_index("file", "/", -2))
        for side in (_with_file_path(df), bin_lookup)
    )
    return keyed_df.join(bin_lookup, "file", "left").repartitionById(
        len(bins), F.col("bin").cast("int")
    )


def _bin_pack_files(
    view: StoreView, table: Table, target_bytes: int
) -> list[list[str]]:
    """Bin-pack each partition's small files into groups of two or more, up to ``target_bytes``."""
    if not view.paths(table):
        return []
    partition_expr = table.partitioning.expression if table.partitioning else "NULL"
    files = view.read(table).selectExpr(
        partition_expr, "_metadata.file_size", "_metadata.file_path"
    )
    small_files = files.filter(F.col("file_size") < target_bytes / 2).distinct()
    bins = defaultdict(list)
    remaining_bytes = defaultdict(int)
    # Safe to collect: one row per file, and never more than Spark already listed for the scan.
    for partition, size, file in sorted(
        small_files.collect(), key=lambda row: row[1:], reverse=True
    ):
        if size > remaining_bytes[partition]:
            bins[partition].append([])
            remaining_bytes[partition] = target_bytes
        bins[partition][-1].append(file)
        remaining_bytes[partition] -= size
    return [
        files
        for partition_bins in bins.values()
        for files in partition_bins
        if len(files) > 1
    ]
