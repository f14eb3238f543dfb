"""Scratch tables scoped to a single job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scratch_root, shared_folder, temporary_default
from tillhouse.sources.folders import Folder

# Without this setting, Spark keeps shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A temporary directory on shared storage, deleted when the ``with`` block exits.

    Storing a table here truncates its lineage, protects it from executor loss and gives Spark size
    statistics for join planning. Results needed after the block must be stored elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = shared_folder(spark)
        self._name = f"work-{uuid.uuid4().hex}"
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        Folder(self._spark, self._shared).remove(self._name)

    def location(self, name: str) -> str:
        """Return the path for ``name`` within the workspace."""
        return f"{self._shared}/{self._name}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files and read the result back."""
        table_name = uuid.uuid4().hex
        with temporary_default(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(self.location(table_name))
        materialized_df = self._spark.read.schema(df.schema).parquet(
            self.location(table_name)
        )
        self._tables[materialized_df] = table_name
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete a table returned by ``store`` early, such as a completed iteration's state."""
        Folder(self._spark, self._shared).remove(
            f"{self._name}/{self._tables.pop(materialized_df)}"
        )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created within the block."""
    with Workspace(spark) as workspace:
        token = scratch_root.set(workspace.location("scratch"))
        try:
            yield
        finally:
            scratch_root.reset(token)
