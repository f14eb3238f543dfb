"""The command line of the corpus operators: run one ready-made query and write it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query on a corpus export and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--source", required=True, help="a Parquet export of the corpus"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillhouse {args.name}")
    QUERIES[args.name](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
