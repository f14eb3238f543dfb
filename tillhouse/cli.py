"""Command-line interface with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.catalog import QUERIES, TABLES
from tillhouse.dashboard.filters import ALL, FILTER_COLUMNS
from tillhouse.plans.compaction import TARGET_FILE_BYTES
from tillhouse.plans.dimensions import DEFAULT_CALENDAR
from tillhouse.schemas import SHOP_TABLES, WAREHOUSE_TABLES
from tillhouse.session import build_session
from tillhouse.streaming.jobs import JOBS

_SHOP_HELP = "the shop: a Parquet export, a store filled by ingest, or a JDBC URL"
_WAREHOUSE_HELP = "the warehouse's store"
_parse_date = dt.date.fromisoformat


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print its results or write them under ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    results = args.run(spark or build_session(f"tillhouse {args.command}"), args)
    for name, df in (results or {}).items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **location_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option_name, help_text in location_help.items():
            subparser.add_argument(f"--{option_name}", required=True, help=help_text)
        _add_general_options(subparser)
        return subparser

    _add_input_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_query_commands(add_command)
    _add_export_commands(add_command)
    return parser


def _add_general_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("general options")
    group.add_argument(
        "--output", help="write results as Parquet under this new folder"
    )
    group.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    group.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    group.add_argument(
        "--connections", type=int, default=8, help="parallel JDBC connections"
    )


def _add_calendar_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calendar-start", type=_parse_date, default=DEFAULT_CALENDAR.start
    )
    parser.add_argument(
        "--calendar-end", type=_parse_date, default=DEFAULT_CALENDAR.end
    )


def _add_input_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    parser = add_command(
        "ingest", commands.ingest_csv, source="folders of CSV files", target="a store"
    )
    parser.add_argument("--table", choices=[table.name for table in SHOP_TABLES])

    add_command(
        "extract", commands.extract, source=_SHOP_HELP, target="the staging folder"
    )

    parser = add_command("generate", commands.generate, target="a new folder")
    for entity in ("customers", "products", "orders"):
        parser.add_argument(f"--{entity}", type=int, required=True)
    parser.add_argument("--seed", type=int, default=0)


def _add_warehouse_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    parser = add_command(
        "refresh", commands.refresh_warehouse, source=_SHOP_HELP, target=_WAREHOUSE_HELP
    )
    _add_calendar_options(parser)
    parser.add_argument(
        "--staged", action="store_true", help="the source is what extract wrote"
    )
    parser.add_argument("--run-id", help="such as the run date")
    parser.add_argument("--retries", type=int, default=3)
    parser.add_argument("--retry-delay", type=float, default=60, help="seconds")

    _add_calendar_options(
        add_command(
            "repair", commands.repair, source=_SHOP_HELP, target="another store"
        )
    )

    parser = add_command(
        "load", commands.load_table, source=_SHOP_HELP, target=_WAREHOUSE_HELP
    )
    parser.add_argument("table", choices=[table.name for table in WAREHOUSE_TABLES])
    _add_calendar_options(parser)

    parser = add_command(
        "daily", commands.daily, source=_SHOP_HELP, target=_WAREHOUSE_HELP
    )
    parser.add_argument(
        "--date", type=_parse_date, required=True, help="the last day to store"
    )
    parser.add_argument(
        "--redo-from", type=_parse_date, help="the first day to store again"
    )
    _add_calendar_options(parser)

    parser = add_command(
        "merge", commands.merge, source="a Parquet export", target=_WAREHOUSE_HELP
    )
    parser.add_argument("log", choices=commands.MERGES)

    parser = add_command(
        "stream", commands.stream, source="where the files arrive", target="a store"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--every", type=int, help="keep running, with this many seconds a batch"
    )

    add_command("fill-dates", commands.fill_dates, target=_WAREHOUSE_HELP)

    parser = add_command("compact", commands.compact, target="a store")
    parser.add_argument("tables", nargs="+", choices=TABLES)
    parser.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="target size"
    )


def _add_query_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    _add_calendar_options(
        add_command("check", commands.check_keys, source=_WAREHOUSE_HELP)
    )

    parser = add_command("check-days", commands.check_days, source=_SHOP_HELP)
    parser.add_argument(
        "--date", type=_parse_date, required=True, help="the last day that is due"
    )

    add_command("options", commands.list_options, source=_WAREHOUSE_HELP)

    parser = add_command("dashboard", commands.dashboard, source=_WAREHOUSE_HELP)
    for filter_name in FILTER_COLUMNS:
        parser.add_argument(
            f"--{filter_name.removesuffix('_name')}", dest=filter_name, default=ALL
        )
    parser.add_argument("--start-date", type=_parse_date)
    parser.add_argument("--end-date", type=_parse_date)

    parser = add_command("query", commands.query, source="a Parquet export")
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )


def _add_export_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_command(
        "export-parquet",
        commands.export_parquet,
        source=_SHOP_HELP,
        target="a new folder",
    )
    add_command(
        "export-sql", commands.export_sql, source=_SHOP_HELP, target="a new folder"
    )

    parser = add_command(
        "export-database", commands.export_database, source="its store", target="a URL"
    )
    parser.add_argument("tables", choices=["shop", "warehouse"])
