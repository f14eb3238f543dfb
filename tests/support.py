"""Helpers for building small tables and for comparing results with SQL definitions."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import prepend_dependencies
from tillhouse.plans import dimensions
from tillhouse.schemas import CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, Shop, Table
from tillhouse.sources.store import TableStore

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def _connect_duckdb(folder: str):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_sql(folder: str, statement: str) -> list[tuple]:
    """Run SQL on a Parquet export in DuckDB. The library's definitions are available as tables."""
    return _connect_duckdb(folder).sql(prepend_dependencies(statement)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicate counts."""
    return Counter(collect_rows(df))


def collect_warehouse_tables(store: TableStore) -> dict[str, Counter]:
    return {
        table.name: collect_multiset(df)
        for table, df in store.view().warehouse().tables().items()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_files(df: DataFrame) -> int:
    """Return the number of files in the plan's first scan after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, types and rows match the SQL result, with a tolerance for doubles only."""
    expected = _connect_duckdb(folder).sql(statement)
    types = [str(dtype).lower() for dtype in expected.types]
    types = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types]
    assert df.dtypes == list(zip(expected.columns, types))
    if "double" not in types:
        actual_rows = collect_multiset(df)
        expected_rows = Counter(expected.fetchall())
        assert (
            list(actual_rows - expected_rows)[:5],
            list(expected_rows - actual_rows)[:5],
        ) == ([], [])
        return

    def get_sort_key(row: tuple) -> str:
        return str(
            [str(value) for value, dtype in zip(row, types) if dtype != "double"]
        )

    actual_rows = sorted(collect_rows(df), key=get_sort_key)
    expected_rows = sorted(expected.fetchall(), key=get_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), (left, right)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def make_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dictionaries or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# All names, addresses and contact details below are synthetic test data.
def make_customer(customer_id, **overrides) -> dict:
    values = (
        customer_id,
        "Ana",
        f"Buyer{customer_id}",
        f"ana{customer_id}@shop.example",
    )
    values += (f"555-{customer_id}", "1 Mill Lane", "Elmport", "QA", "00527")
    return dict(zip(CUSTOMER.columns, values)) | overrides


def make_product(product_id, **overrides) -> dict:
    values = (
        product_id,
        f"Gadget {product_id}",
        "A gadget.",
        "Audio",
        "Acme",
        Decimal(10),
        5,
    )
    return dict(zip(PRODUCT.columns, values)) | overrides


def make_order(order_id, customer_id=1, date="2022-01-01", **overrides) -> dict:
    values = (
        order_id,
        customer_id,
        date and day(date),
        "Shipped",
        "1 Mill Lane",
        "1 Mill Lane",
    )
    return dict(zip(ORDER.columns, values)) | overrides


def make_order_item(
    order_id, product_id=1, price="10", quantity=1, **overrides
) -> dict:
    values = (1, order_id, product_id, "Gadget", price and Decimal(price), quantity)
    return dict(zip(ORDER_ITEM.columns, values)) | overrides


def update(update_id: int, changed_at: str, row: dict) -> dict:
    return {"update_id": update_id, "changed_at": parse_timestamp(changed_at)} | row


def make_status_update(
    update_id, order_id, status, changed_at, received_at=None
) -> tuple:
    return (
        update_id,
        order_id,
        status,
        parse_timestamp(changed_at),
        parse_timestamp(received_at or changed_at),
    )


def make_shop(
    spark: SparkSession, *, products=None, customers=None, orders=(), items=()
) -> Shop:
    """Build a Shop from the given rows, defaulting to product 1 and customer 1."""
    return Shop(
        products=make_df(
            spark, PRODUCT, [make_product(1)] if products is None else products
        ),
        customers=make_df(
            spark, CUSTOMER, [make_customer(1)] if customers is None else customers
        ),
        orders=make_df(spark, ORDER, orders),
        items=make_df(spark, ORDER_ITEM, items),
    )


def build_shop_sales(shop: Shop) -> DataFrame:
    """Build the sales fact table directly from the operational tables."""
    return dimensions.sales_fact(
        dimensions.order_dim(shop.orders, shop.items),
        dimensions.product_dim(shop.products),
        dimensions.customer_dim(shop.customers),
    )
