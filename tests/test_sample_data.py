"""Tests for sample data generation and the SQL script export."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    collect_multiset,
    get_data_dir,
    make_order_item,
    make_order,
    collect_rows,
    make_shop,
    run_sql,
)
from tillhouse.functions.missing import drop_incomplete_rows
from tillhouse.schemas import SHOP_TABLES
from tillhouse.sources import queries, sample_shop
from tillhouse.sources.sample_shop import generate_shop
from tillhouse.sources.sql_script import write_script


def test_generated_shop_is_complete_consistent_and_uniformly_distributed(spark):
    shop = generate_shop(spark, customers=20, products=400, orders=8000, seed=5)
    for df, row_count in zip(shop.tables().values(), (400, 20, 8000, 8000)):
        assert sorted(row[0] for row in collect_rows(drop_incomplete_rows(df))) == list(
            range(1, row_count + 1)
        )

    catalogue = {row.product_id: row for row in shop.products.collect()}
    for product in catalogue.values():
        assert product.product_name.isalpha() and product.product_name.istitle()
        assert 100 <= product.product_price == round(product.product_price, 2) <= 2000
        assert 1 <= product.product_quantity <= 100
    assert (
        len({(row.product_category, row.product_brand) for row in catalogue.values()})
        == 16
    )

    lines = shop.orders.join(shop.items, "order_id").collect()
    for line in lines:
        product = catalogue[line.product_id]
        assert (line.product_name, line.product_price) == (
            product.product_name,
            product.product_price,
        )
        assert line.order_item_id == line.order_id
        assert "\n" not in line.shipping_address + line.billing_address
    assert {line.order_date.year for line in lines} == {2020, 2021, 2022, 2023}
    assert {line.customer_id for line in lines} == set(range(1, 21))
    status_quantity_counts = Counter(
        (line.order_status, line.quantity) for line in lines
    )
    assert status_quantity_counts.keys() == {
        (status, n) for status in sample_shop.STATUSES for n in range(1, 6)
    }
    assert all(320 < count < 480 for count in status_quantity_counts.values())


def test_generated_rows_depend_on_seed_not_parallelism(spark, settings):
    def generate_tables(seed: int) -> list:
        return [
            collect_multiset(df)
            for df in generate_shop(spark, 9, 9, 99, seed).tables().values()
        ]

    baseline = generate_tables(seed=1)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        assert generate_tables(seed=1) == baseline != generate_tables(seed=2)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_generating_orders_requires_customers_and_products(spark):
    with pytest.raises(ValueError, match="orders need"):
        generate_shop(spark, customers=0, products=1, orders=1)


def test_sample_order_count_matches_source(spark):
    data_dir = get_data_dir("sf0.001")
    [(order_count,)] = run_sql(data_dir, "SELECT count(*) FROM shop_orders")
    lines = collect_rows(queries.generate_sample_shop(spark, data_dir))
    assert sorted(line[0] for line in lines) == list(range(1, order_count + 1))


def literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, Decimal):
        integer_part, fractional_part = f"{value:f}".split(".")
        return f"{integer_part}.{fractional_part.rstrip('0') or '0'}"
    if isinstance(value, (str, dt.date)):
        escapes = str.maketrans({"\\": "\\\\", "'": "''", "\n": "\\n", "\r": "\\r"})
        return f"'{str(value).translate(escapes)}'"
    return str(value)


def test_script_has_one_insert_statement_per_row(spark):
    data_dir = get_data_dir("sf0.01")
    expected = Counter()
    for table in SHOP_TABLES:
        insert_prefix = f"INSERT INTO `{table.name}` (`{'`, `'.join(table.columns)}`)"
        for row in run_sql(data_dir, f"SELECT * FROM {table.snapshot_name}"):
            expected[
                table.name, f"{insert_prefix} VALUES ({', '.join(map(literal, row))});"
            ] += 1
    assert collect_multiset(queries.insert_script_export(spark, data_dir)) == expected


def test_script_files_sort_into_load_order(spark, tmp_path):
    write_script(
        make_shop(spark, orders=[make_order(1)], items=[make_order_item(1)]),
        str(tmp_path / "script"),
    )
    script = "".join(path.read_text() for path in sorted(tmp_path.rglob("*.txt")))
    tables = [statement.split("`")[1] for statement in script.splitlines()]
    assert tables == ["product", "customer", "order", "order-item"]
