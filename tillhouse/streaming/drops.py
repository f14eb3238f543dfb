"""Ingest each incoming CSV file into its operational table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.ingest import LOAD_LOG, append_valid_files
from tillhouse.schemas import SHOP_TABLES
from tillhouse.sources.csv_drop import arrived_paths, read_lines, watch_paths
from tillhouse.sources.store import LoadTransaction, TableStore
from tillhouse.streaming.sink import get_checkpoint_key, build_store_writer


def csv_lines_writer(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Ingest a stream of CSV lines. All lines of a file must arrive in the same micro-batch."""
    return build_store_writer(lines, store, "csv_lines", _load_and_log)


def csv_drop_writer(
    location: str, store: TableStore, files_per_batch: int = 10_000
) -> DataStreamWriter:
    """Ingest from a landing directory. Files must be moved in once complete, not written in place.

    The stream carries only file paths, at most ``files_per_batch`` per micro-batch. The files are
    then read in batch mode, because a streaming read cannot assign line numbers.
    """
    checkpoint_key = get_checkpoint_key("csv_drop")

    def ingest_batch(load: LoadTransaction, _: DataFrame) -> None:
        if paths := arrived_paths(
            store.spark, f"{store.root}/{checkpoint_key}", load.notes[checkpoint_key]
        ):
            _load_and_log(load, read_lines(store.spark, location, paths=paths))

    return build_store_writer(
        watch_paths(store.spark, location, files_per_batch),
        store,
        "csv_drop",
        ingest_batch,
    )


def _load_and_log(load: LoadTransaction, lines: DataFrame) -> None:
    load.append(LOAD_LOG, append_valid_files(load, lines, SHOP_TABLES))
