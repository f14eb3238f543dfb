"""Read CSV files from a drop location, where each folder, at any depth, holds one delivery.

A folder directly under the location whose name is a plain integer uses that number as its id. Any
other folder, such as ``2024-01/7`` or ``007``, uses a hash of its full path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import materialize_with_stats
from tillhouse.schemas import CSV_LINES, ID
from tillhouse.session import apply_defaults
from tillhouse.sources.folders import Folder


def read_lines(
    spark: SparkSession, location: str, file_glob: str = "*", paths: Sequence[str] = ()
) -> DataFrame:
    """Read the files under ``location``, or at ``paths``, as one row per line, numbered from 1.

    Large files are read in splits. A line's number is its position in its split plus the line count
    of the file's earlier splits, so lines are never sorted or repartitioned by file. A zero-byte
    file yields one empty line, so it appears in the output and fails header validation.
    """
    text_df = _read_text_files(spark, location, file_glob, paths)
    path = F.col("_metadata.file_path")
    lines = materialize_with_stats(
        text_df.select(
            path.alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            _file_name(path).alias("file_name"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("path").orderBy("split")
    splits = materialize_with_stats(
        lines.groupBy("path", "file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_read_no"))
        .withColumn("folder_id", _folder_id(spark, location))
    )
    numbered_lines = lines.join(splits, ["path", "file_name", "split"]).withColumn(
        "line_no", F.col("read_no") + F.col("shift")
    )
    empty_files = _list_files(text_df, location).join(
        splits, ["folder_id", "file_name"], "left_anti"
    )
    placeholders = materialize_with_stats(empty_files).withColumns(
        {"line_no": F.lit(1), "line_text": F.lit("")}
    )
    return CSV_LINES.conform(numbered_lines).union(CSV_LINES.conform(placeholders))


def list_folders(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``folder_id`` and ``folder`` path of each delivery under ``location``."""
    return (
        _list_files(_read_text_files(spark, location), location)
        .select("folder_id", "folder")
        .distinct()
    )


def watch_paths(spark: SparkSession, location: str, files_per_batch: int) -> DataFrame:
    """Stream the paths of newly arrived files without reading their contents."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    reader = apply_defaults(spark).readStream.format("binaryFile").schema(file_schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.load(location).select("path")


def arrived_paths(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> list[str]:
    """Return the file paths in one micro-batch of ``watch_paths``.

    Paths come from the checkpoint's file source log, since zero-byte files have no row in the batch.
    """
    log_glob = f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries = spark.read.schema("path string, batchId long").json(log_glob)
    batch_paths = entries.filter(F.col("batchId") == batch_id).select(
        _decode_uri(F.col("path"))
    )
    return [path for (path,) in batch_paths.collect()]


def _read_text_files(
    spark: SparkSession, location: str, file_glob: str = "*", paths: Sequence[str] = ()
) -> DataFrame:
    reader = apply_defaults(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    return reader.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths] or location
    )


def _list_files(text_df: DataFrame, location: str) -> DataFrame:
    spark, path = text_df.sparkSession, F.col("path")
    files = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    return files.select(
        _folder_id(spark, location).alias("folder_id"),
        _parent(_plain_path(path)).alias("folder"),
        _file_name(path).alias("file_name"),
    )


def _folder_id(spark: SparkSession, location: str) -> Column:
    folder = _parent(_plain_path(F.col("path")))
    numeric_id = F.substring_index(folder, "/", -1).try_cast(ID)
    root = _plain_path(F.lit(Folder(spark, location).uri.rstrip("/")))
    is_numbered = folder == F.concat(root, F.lit("/"), numeric_id.cast("string"))
    return F.when(is_numbered, numeric_id).otherwise(F.xxhash64(folder))


def _file_name(uri: Column) -> Column:
    return _decode_uri(F.substring_index(uri, "/", -1))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, "/[^/]*$", "")


def _plain_path(uri: Column) -> Column:
    """Return the decoded path without the scheme and host, which Spark formats inconsistently."""
    return _decode_uri(F.regexp_replace(uri, "^[^/]*(//[^/]*)?", ""))


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
