"""Generate deliberately corrupted copies of an export. All injected values are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillhouse import schemas
from tillhouse.schemas import DATE, ID, INT, MONEY, TEXT, Table
from tillhouse.sources.snapshots import snapshot_file

EDGE_CASE_VALUES = {
    ID: [None, 0, -1, 2**63 - 1, -(2**63)],
    INT: [None, 0, -7, 50_000],
    MONEY: [None, Decimal(0), Decimal("-0.0001"), Decimal("987654321.0005")],
    DATE: [None, dt.date(2016, 2, 29), dt.date(2024, 1, 1), dt.date(2025, 6, 30)],
    TEXT: [
        None,
        "",
        "NA",
        "All",
        " ",
        'a "b", c\\',
        "two\nlines",
        "it's",
        "Zoë 😀",
        "～",
    ],
}
# Column to skew in each table: about a third of the rows get the first row's value.
SKEWED_COLUMNS = {
    schemas.CUSTOMER: "email",
    schemas.PRODUCT: "product_name",
    schemas.ORDER: "customer_id",
    schemas.ORDER_ITEM: "order_id",
    schemas.CUSTOMER_UPDATES: "customer_id",
    schemas.PRODUCT_UPDATES: "product_id",
    schemas.ORDER_UPDATES: "order_id",
}
_NON_NULL_COLUMNS = ("update_id", "changed_at", "received_at")


def write_corrupted_export(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Copy an export, injecting edge-case values, hot keys and duplicates, in random row order."""
    rng = random.Random(seed)
    for table in (*SKEWED_COLUMNS, schemas.CSV_LINES, schemas.DASHBOARD_FILTERS):
        rows = pq.read_table(source_dir / snapshot_file(table)).to_pylist()
        if table in SKEWED_COLUMNS:
            rows = _corrupt_rows(table, rows, rng)
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(table, rows), target_dir / snapshot_file(table))


def _corrupt_rows(table: Table, rows: list[dict], rng: random.Random) -> list[dict]:
    if "update_id" in table.columns:
        # Rows sharing an update_id must stay identical, so deduplicate now and re-add copies below.
        rows = list({row["update_id"]: row for row in rows}.values())
    hot_key = {SKEWED_COLUMNS[table]: rows[0][SKEWED_COLUMNS[table]]}
    fields = [field for field in table.schema if field.name not in _NON_NULL_COLUMNS]
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(hot_key)
        for field in fields:
            if rng.random() < 0.02:
                row[field.name] = rng.choice(EDGE_CASE_VALUES[field.dataType])
    return rows + rng.choices(rows, k=len(rows) // 20)
