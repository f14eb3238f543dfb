"""Export the operational tables as a SQL script of INSERT statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import insert_statement
from tillhouse.operators.unions import union_all
from tillhouse.schemas import Shop
from tillhouse.session import temporary_default

# Without this, Spark sorts each task's rows by output partition, even though they all share one.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_script(shop: Shop, location: str) -> None:
    """Write a single-line INSERT statement per row, as UTF-8 text in a new directory.

    Output is partitioned as ``step=<n>/table_name=<table>``. Running the files in path order loads
    products and customers before orders, and orders before their items. Files within a step can
    run in parallel.
    """
    statements = union_all(
        df.select(
            F.lit(step).alias("step"),
            F.lit(table.name).alias("table_name"),
            insert_statement(table).alias("statement"),
        )
        for step, (table, df) in enumerate(shop.tables().items(), start=1)
    )
    with temporary_default(
        statements.sparkSession, _MAX_FILE_WRITERS_CONF, str(len(shop.tables()))
    ):
        statements.write.partitionBy("step", "table_name").text(location, lineSep="\n")


def read_script(spark: SparkSession, location: str) -> DataFrame:
    """Read the statements of an exported script, each with its table name."""
    lines = spark.read.text(location, lineSep="\n")
    return lines.select(
        F.regexp_extract("_metadata.file_path", "table_name=([^/]+)/[^/]+$", 1).alias(
            "table_name"
        ),
        F.col("value").alias("statement"),
    )
