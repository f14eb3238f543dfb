"""Daily full refresh: build, validate and publish the star schema from the operational tables."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.functions.money import line_amount, total
from tillhouse.operators.unions import union_all
from tillhouse.plans import dimensions
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.extracts import Extracts
from tillhouse.plans.loads import DAILY_RUNS, STREAMED_SALES
from tillhouse.quality.keys import verify_fact
from tillhouse.schemas import (
    CUSTOMER_DIM,
    DATE_DIM,
    MONEY_TOTAL,
    ORDER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    WAREHOUSE_TABLES,
    Shop,
    Table,
    Warehouse,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.store import TableStore

logger = logging.getLogger(__name__)


class TaskFailedError(RuntimeError):
    """A table could not be built, even after retries. ``task`` is the table's name."""

    def __init__(self, task: str, attempts: int):
        super().__init__(f"Building {task} failed {attempts} time(s).")
        self.task = task


def refresh(
    source: Shop | Extracts,
    store: TableStore,
    calendar: Calendar = DEFAULT_CALENDAR,
    run_id: str | None = None,
    max_retries: int = 3,
    retry_delay_seconds: float = 0.0,
) -> dict[str, str]:
    """Rebuild all five warehouse tables, verify the fact's foreign keys and publish atomically.

    Readers see the previous warehouse until then. Passing the ``run_id`` of an interrupted run
    resumes it, reusing its completed tables. Returns ``kept`` or ``built`` for each table.
    """
    extracts = source if isinstance(source, Extracts) else Extracts.of(source)
    run = _RefreshRun(
        store, run_id or uuid.uuid4().hex, max_retries, retry_delay_seconds
    )
    customers, products, lines = run_concurrently(
        store.spark,
        [
            lambda: run.task(
                CUSTOMER_DIM, lambda: dimensions.customer_dim(extracts.customers)
            ),
            lambda: run.task(
                PRODUCT_DIM, lambda: dimensions.product_dim(extracts.products)
            ),
            lambda: run.task(
                ORDER_DIM, lambda: drop_incomplete_rows(extracts.order_lines)
            ),
        ],
    )
    dates = run.task(DATE_DIM, lambda: dimensions.date_dim(calendar, lines))
    fact = run.task(
        SALES_FACT, lambda: dimensions.sales_fact(lines, products, customers)
    )
    verify_fact(Warehouse(customers, products, lines, dates, fact))
    run.publish()
    return {
        table.name: "built" if table in run.built else "kept"
        for table in WAREHOUSE_TABLES
    }


@dataclass
class _RefreshRun:
    """A refresh run that checkpoints each completed table so that a new process can resume it."""

    store: TableStore
    run_id: str
    retries: int
    retry_delay_seconds: float
    folders: dict[Table, list[str]] = field(default_factory=dict)
    built: set[Table] = field(default_factory=set)

    def task(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Stage the table unless this run has already checkpointed it, and return the staged rows."""
        checkpoint = self.store.view().notes.get(_checkpoint_key(table))
        if not checkpoint or checkpoint["run_id"] != self.run_id:
            checkpoint = {"run_id": self.run_id, "folders": self._write(table, build)}
            with self.store.load() as load:
                load.notes[_checkpoint_key(table)] = checkpoint
            self.built.add(table)
            logger.info("Run %s built %s.", self.run_id, table.name)
        self.folders[table] = checkpoint["folders"]
        return self.store.scan(table, checkpoint["folders"])

    def publish(self) -> None:
        """Commit all staged tables atomically, clearing checkpoints and incremental load state."""
        with self.store.load() as load:
            load.notes.update({DAILY_RUNS: None, STREAMED_SALES: None})
            for table, folders in self.folders.items():
                load.adopt(table, folders)
                load.notes[_checkpoint_key(table)] = None

    def _write(self, table: Table, build: Callable[[], DataFrame]) -> list[str]:
        failures = 0
        while True:
            try:
                return self.store.write(table, build())
            except Exception as error:
                failures += 1
                if failures > self.retries:
                    raise TaskFailedError(table.name, failures) from error
                logger.warning(
                    "Building %s failed and will be retried: %s", table.name, error
                )
                time.sleep(self.retry_delay_seconds)


def _checkpoint_key(table: Table) -> str:
    return f"refresh/{table.name}"


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, plus the total amount for ``order_dim`` and ``sales_fact``."""
    amount_exprs = {ORDER_DIM: total(line_amount()), SALES_FACT: total("total_amount")}
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount_exprs.get(table, F.lit(None).cast(MONEY_TOTAL)).alias(
                "total_amount"
            ),
        )
        for table, df in warehouse.tables().items()
    )


def run_report(warehouse: Warehouse, actions: dict[str, str]) -> DataFrame:
    """Return the control totals with the action the run took for each table."""
    action_by_table = F.map_from_arrays(
        F.lit(list(actions)), F.lit(list(actions.values()))
    )
    return control_totals(warehouse).select(
        "table_name",
        action_by_table[F.col("table_name")].alias("action"),
        "row_count",
        "total_amount",
    )


def union_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Union all five tables, adding ``table_name`` and filling missing columns with null."""
    tables = warehouse.tables().items()
    labelled_dfs = (
        df.select(F.lit(table.name).alias("table_name"), "*") for table, df in tables
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
