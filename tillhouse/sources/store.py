"""Parquet tables with atomic, multi-table loads.

Spark's built-in append and overwrite expose partial writes when a job fails, and cannot span
tables. Each load is instead staged in a new directory, ``<root>/<table>/load=<id>``, and becomes
visible only once a manifest lists it. Files are never overwritten or deleted, which also keeps
concurrent readers safe.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from posixpath import dirname
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import in_date_range
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.schemas import BY_MONTH, SALES_FACT, TEXT, Shop, Table, Warehouse
from tillhouse.session import apply_defaults, scratch_location, run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.manifests import Manifest, try_commit_manifest, latest_manifest

Transform = Callable[[DataFrame], DataFrame]

_LOAD_COLUMN = "load"
_MAX_PUBLISH_ATTEMPTS = 10
_publish_lock = threading.Lock()


class ConcurrentLoadError(RuntimeError):
    """Another job changed the same table while this load was running."""


class TableStore:
    """A set of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self._manifests = Folder(spark, f"{self.root}/manifests")
        # Load directories are immutable, so the file listing is cached per table version.
        self._last_scans: dict[Table, tuple[list[str], DataFrame]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, scratch_location(spark, "tables"))

    def view(self) -> StoreView:
        """Return a snapshot of all committed tables, isolated from later loads."""
        return StoreView(self, latest_manifest(self._manifests))

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows. The result is empty if it was never loaded."""
        return self.view().read(table)

    @contextmanager
    def load(self) -> Iterator[LoadTransaction]:
        """Open a multi-table transaction that commits atomically unless the block raises."""
        base = latest_manifest(self._manifests)
        staged = copy.deepcopy(base)
        yield LoadTransaction(self, staged)
        if staged != base:
            self._publish(base, staged)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table in its own transaction."""
        with self.load() as load:
            load.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df`` in its own transaction."""
        with self.load() as load:
            load.replace(table, df)

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and failed load directories, safe to delete while no job is running."""
        view = self.view()
        # An interrupted build records the directories it can resume from in the manifest notes.
        referenced = set(
            re.findall(
                rf"{_LOAD_COLUMN}=\w+", json.dumps([view.paths(table), view.notes])
            )
        )
        load_dirs = self._folder.names(f"{table.name}/{_LOAD_COLUMN}=*")
        return [
            f"{self.root}/{table.name}/{name}"
            for name in load_dirs
            if name not in referenced
        ]

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df``, matching columns by name, and return the new, uncommitted directories."""
        if table.partitioning:
            df = _rebalance(table.conform(df), F.expr(table.partitioning.expression))
        return self.write_as_divided(table, df)

    def write_as_divided(self, table: Table, df: DataFrame) -> list[str]:
        """Like ``write``, but skip rebalancing when ``df`` is already partitioned for output."""
        df = table.conform(df)
        load_dir = f"{_LOAD_COLUMN}={uuid.uuid4().hex}"
        location = f"{self.root}/{table.name}/{load_dir}"
        if not table.partitioning:
            self._writer(df).save(location)
            return [load_dir]
        partition_col = table.partitioning.column
        df = df.withColumn(partition_col, F.expr(table.partitioning.expression))
        sorted_df = df.sortWithinPartitions(partition_col, table.columns[0])
        self._writer(sorted_df).partitionBy(partition_col).save(location)
        partitions = self._folder.names(f"{table.name}/{load_dir}/{partition_col}=*")
        return [f"{load_dir}/{partition}" for partition in partitions]

    def scan(
        self, table: Table, paths: list[str], partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the given directories and files of a table.

        ``partition_filter`` is a predicate on the partition column, used for partition pruning.
        """
        if not paths:
            empty_df = self.spark.range(0).selectExpr(
                *(f"NULL AS `{name}`" for name in table.columns)
            )
            return table.conform(empty_df).limit(0)
        cached_paths, df = self._last_scans.get(table, ([], None))
        if cached_paths != paths:
            df = self._read_files(
                table, [f"{self.root}/{table.name}/{path}" for path in paths]
            )
            self._last_scans[table] = (list(paths), df)
        if partition_filter is not None:
            df = df.filter(partition_filter)
        return df.select(*table.columns) if table.partitioning else df

    def _read_files(self, table: Table, locations: list[str]) -> DataFrame:
        schema = StructType(list(table.schema))
        options = {"recursiveFileLookup": True}
        if table.partitioning:
            schema.add(_LOAD_COLUMN, TEXT).add(
                table.partitioning.column, table.partitioning.kind
            )
            options = {"basePath": f"{self.root}/{table.name}"}
        return self.spark.read.schema(schema).options(**options).parquet(*locations)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _publish(self, base: Manifest, staged: Manifest) -> None:
        with _publish_lock:
            for _ in range(_MAX_PUBLISH_ATTEMPTS):
                manifest = latest_manifest(self._manifests)
                manifest.number += 1
                _rebase_changes(base.tables, staged.tables, manifest.tables)
                _rebase_changes(base.notes, staged.notes, manifest.notes)
                if try_commit_manifest(self._manifests, manifest):
                    return
        raise ConcurrentLoadError(f"Could not publish a manifest under {self.root}.")


class StoreView:
    """A snapshot of the tables and job metadata (``notes``) in one manifest."""

    def __init__(self, store: TableStore, manifest: Manifest):
        self._store = store
        self._tables = manifest.tables
        self.notes = manifest.notes

    def has_any(self, tables: Iterable[Table]) -> bool:
        """Return whether any of the tables has ever been loaded, even with no rows."""
        return any(table.name in self._tables for table in tables)

    def paths(self, table: Table) -> list[str]:
        """Return the table's directories and files, relative to the table root."""
        return self._tables.get(table.name, [])

    def read(self, table: Table, partition_filter: Column | None = None) -> DataFrame:
        """Read a table, optionally pruning partitions. A table that was never loaded is empty."""
        return self._store.scan(table, self.paths(table), partition_filter)

    def read_days(
        self, table: Table, start: dt.date | None, end: dt.date | None
    ) -> DataFrame:
        """Read a dated table over an inclusive date range; ``None`` leaves that side unbounded."""
        month_filter = None
        if table.partitioning == BY_MONTH:
            month_filter = in_date_range(
                F.col(BY_MONTH.column), start and start.replace(day=1), end
            )
        return self.read(table, month_filter).filter(
            in_date_range(F.col(table.dated_by), start, end)
        )

    def shop(self) -> Shop:
        """Read the four operational tables."""
        return Shop.open(self.read)

    def warehouse(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> Warehouse:
        """Read the five warehouse tables, filtering the fact table to the given date range."""
        return replace(
            Warehouse.open(self.read), sales_fact=self.read_days(SALES_FACT, start, end)
        )


class LoadTransaction(StoreView):
    """A set of uncommitted changes. Reads within the transaction see its own writes."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows as read back from the new files."""
        new_paths = self._store.write(table, df)
        self.adopt(table, self.paths(table) + new_paths)
        return self._store.scan(table, new_paths)

    def append_if_any(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` only if it has rows, so an empty append cannot cause a write conflict."""
        new_paths = self._store.write(table, df)
        if not self._store.scan(table, new_paths).isEmpty():
            self.adopt(table, self.paths(table) + new_paths)

    def append_in_order(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write the files for all tables concurrently, then append them in the given order."""
        writes = (partial(self._store.write, table, df) for table, df in tables.items())
        for table, new_paths in zip(
            tables, run_concurrently(self._store.spark, writes)
        ):
            self.adopt(table, self.paths(table) + new_paths)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.adopt(table, self._store.write(table, df))

    def adopt(self, table: Table, paths: list[str]) -> None:
        """Set the table's paths to directories from ``TableStore.write``, or files within them."""
        self._tables[table.name] = paths

    def rewrite(self, table: Table, find: Transform, revise: Transform) -> None:
        """Rewrite the files with a row matched by ``find``, applying ``revise`` to all their rows.

        Other files are untouched (copy-on-write), so write cost scales with the size of the change.
        """
        affected_df = self.take(table, self._files_with(table, self.read(table), find))
        self.append(table, _cluster_by_date(table, revise(affected_df)))

    def upsert(self, table: Table, keys: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match ``keys`` on all of its columns, then insert ``df``."""
        keys, df = prepare_skew_join(keys, *keys.columns), table.conform(df)
        self.rewrite(
            table,
            find=lambda target_df: target_df.join(keys, keys.columns, "left_semi"),
            revise=lambda target_df: target_df.join(
                keys, keys.columns, "left_anti"
            ).unionByName(df),
        )

    def replace_days(
        self, table: Table, start: dt.date | None, end: dt.date | None, df: DataFrame
    ) -> DataFrame:
        """Overwrite a date range of a dated table with ``df``, and read that range back."""
        in_range = in_date_range(F.col(table.dated_by), start, end)
        files = self._files_with(
            table, self.read_days(table, start, end), lambda target_df: target_df
        )
        retained_df = self.take(table, files).filter(~in_range)
        return self.append(table, retained_df.unionByName(table.conform(df))).filter(
            in_range
        )

    def take(self, table: Table, files: Iterable[str]) -> DataFrame:
        """Remove files, given as full paths, from the table's manifest entry; return their rows."""
        removed_files = set(map(_relative_path, files))
        # A directory that loses files is replaced by an explicit list of its remaining files.
        affected_dirs = set(map(dirname, removed_files)).intersection(self.paths(table))
        table_files = map(
            _relative_path, self.read(table).inputFiles() if affected_dirs else []
        )
        dir_files = (file for file in table_files if dirname(file) in affected_dirs)
        excluded = affected_dirs | removed_files
        self.adopt(
            table,
            [path for path in (*self.paths(table), *dir_files) if path not in excluded],
        )
        return self._store.scan(table, sorted(removed_files))

    def _files_with(
        self, table: Table, target_df: DataFrame, find: Transform
    ) -> list[str]:
        """Return the files containing any row of ``target_df`` that ``find`` matches.

        A path is longer than most rows, so only its hash goes through the joins in ``find``. A hash
        collision would only cause an unchanged file to be rewritten.
        """
        if not self.paths(table):
            return []
        path = F.col("_metadata.file_path")
        matched_hashes = (
            find(target_df.withColumn("file", F.xxhash64(path)))
            .select("file")
            .distinct()
        )
        files = (
            target_df.select(path.alias("path"))
            .distinct()
            .withColumn("file", F.xxhash64("path"))
        )
        # Only file paths are collected, and never more than Spark has listed for the scan.
        return [
            row.path
            for row in files.join(matched_hashes, "file", "left_semi").collect()
        ]


def _cluster_by_date(table: Table, df: DataFrame) -> DataFrame:
    """Cluster rewritten rows by date. Skip partitioned tables, which are clustered on write."""
    if not table.dated_by or table.partitioning:
        return df
    return _rebalance(df, F.trunc(table.dated_by, "month")).sortWithinPartitions(
        table.dated_by
    )


def _rebalance(df: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``key``, splitting skewed partitions into evenly sized tasks."""
    return df.withColumn("_key", key).hint("rebalance", "_key")


def _relative_path(file: str) -> str:
    return file[file.rindex(f"/{_LOAD_COLUMN}=") + 1 :]


def _rebase_changes(base: dict, staged: dict, latest: dict) -> None:
    """Apply a load's changes to ``latest``, preserving concurrent changes to other entries."""
    for name, value in staged.items():
        if value != base.get(name):
            if latest.get(name) != base.get(name):
                raise ConcurrentLoadError(
                    f"Another job changed {name}; run this one again."
                )
            latest[name] = value
