"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Defaults that the jobs are tuned for. Values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Split a skewed join key once it fills two tasks, even if a later step groups by that key.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the data, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Overrides for local mode, where data volumes are small and disk access is cheap.
LOCAL_SETTINGS = {
    # Use smaller partitions so that a skewed key is still spread across cores.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4MB",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16MB",
    # List the fact table's month partitions on the driver instead of launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

# Per-thread override for the scratch table directory. See ``workspace.short_lived_scratch``.
scratch_root: ContextVar[str | None] = ContextVar("scratch_root", default=None)

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Build the session for a command-line job. Master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    return apply_defaults(spark)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding values already set on the session."""
    if spark in _configured_sessions:
        return spark
    for key, value in (
        DEFAULT_SETTINGS | (LOCAL_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _configured_sessions.add(spark)
    return spark


@contextmanager
def temporary_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting. It then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = _temporary_folder()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    """Return whether tasks run in driver threads (``local`` mode, but not ``local-cluster``)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``scratch_root`` if set, otherwise under the shared directory."""
    return f"{scratch_root.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently. All jobs finish before the first error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
