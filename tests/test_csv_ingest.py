"""Tests for CSV ingestion from drop directories on disk. All file contents are synthetic."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_data_dir, collect_rows, run_sql
from tillhouse.definitions import get_definition_sql
from tillhouse.plans.ingest import (
    LOAD_LOG,
    ingest,
    ingest_drop,
    ingest_table,
    quarantine_invalid_lines,
)
from tillhouse.schemas import CUSTOMER, ORDER_ITEM, PRODUCT
from tillhouse.sources.csv_drop import list_folders, read_lines
from tillhouse.sources.csv_records import infer_column_types
from tillhouse.streaming.drops import csv_drop_writer
from tillhouse.streaming.sink import run_available_now


@pytest.fixture
def drop(tmp_path):
    """Return a helper that writes a file under the drop directory and returns that directory's path."""

    def write_file(name: str, text: str) -> str:
        path = Path(tmp_path, "drop", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(tmp_path / "drop")

    return write_file


def test_maps_columns_by_header_and_preserves_values(drop, store):
    drop_dir = drop(
        "1/customers.csv",
        '\ufeffzip_code,"address",customer_id\r\n00527," 1 ""A"", B\\",7\r\n\r\nNA\r\nNA\r\n',
    )
    assert collect_rows(ingest_table(store, "customer", drop_dir)) == [
        (1, "customer", "loaded", 3)
    ]
    loaded_rows = collect_rows(
        store.read(CUSTOMER).select("customer_id", "address", "zip_code", "city")
    )
    assert (
        sorted(loaded_rows, key=str)
        == [(7, ' 1 "A", B\\', "00527", None)] + [(None,) * 4] * 2
    )


def test_invalid_or_missing_file_does_not_block_other_files(spark, drop, store):
    drop("5/products.csv", "product_id\n1\n")
    drop("5/customers.csv", "customer_id\n")
    drop("5/orders.csv.bak", "order_id\n1\n")
    drop_dir = drop("5/order-items.csv", "order_id,quantity\n1,2\n2,many\n")
    assert sorted(collect_rows(ingest(store, read_lines(spark, drop_dir)))) == [
        (5, "customer", "loaded", 0),
        (5, "order", "missing", 0),
        (5, "order-item", "failed", 0),
        (5, "product", "loaded", 1),
    ]
    assert (store.read(PRODUCT).count(), store.read(ORDER_ITEM).count()) == (1, 0)


def test_quarantines_invalid_lines_with_first_failure_reason(spark, drop, store):
    records = '1\n"x,1,2\nx,1,2\n\n1,2021-02-30\norder_id\n"n/a",\n'
    drop("1/orders.csv", f"order_id,order_date\n{records}")
    for folder_id, header in enumerate(
        ["", "order_id,order_id", "Order_id", '"order_id'], start=2
    ):
        drop_dir = drop(f"{folder_id}/orders.csv", f"{header}\nnot checked\n")
    rejected_df = quarantine_invalid_lines(store, read_lines(spark, drop_dir))
    assert sorted(
        collect_rows(rejected_df.select("folder_id", "line_no", "reason"))
    ) == [
        (1, 3, "quoting"),
        (1, 4, "extra_fields"),
        (1, 6, "bad_value"),
        (1, 7, "bad_value"),
        *((folder_id, 1, "header") for folder_id in range(2, 6)),
    ]


def test_preserves_line_numbers_across_file_splits(spark, drop, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for folder_id in (1, 2):
        drop_dir = drop(
            f"{folder_id}/a b+c.csv", "".join(f"{n}\n" for n in range(1, 1001))
        )
    assert sorted(collect_rows(read_lines(spark, drop_dir))) == [
        (folder_id, "a b+c.csv", n, str(n))
        for folder_id in (1, 2)
        for n in range(1, 1001)
    ]


def test_type_inference_ignores_malformed_lines(spark, drop):
    drop_dir = drop("1/any.txt", "a,b,a,d\n007,1,2021-01-01\n-1,2.50,3,NA\nx,x,x,x,x\n")
    columns = sorted(collect_rows(infer_column_types(read_lines(spark, drop_dir))))
    assert [row[2:] for row in columns] == [
        (1, "a", "integer", 2),
        (2, "b", "number", 2),
        (3, "a", "text", 2),
        (4, "d", None, 0),
    ]


def test_ingest_from_disk_matches_sql_definitions(spark, drop, store):
    data_dir = get_data_dir("sf0.01")
    files = defaultdict(str)
    for folder_id, name, _, text in run_sql(
        data_dir, "SELECT * FROM csv_lines ORDER BY line_no"
    ):
        files[f"{folder_id}/{name}"] += f"{text}\n"
    (drop_dir,) = {drop(name, text) for name, text in files.items()}
    report_df = ingest(store, read_lines(spark, drop_dir))
    assert_matches_sql(report_df, data_dir, get_definition_sql("csv_folder_report"))
    assert_matches_sql(
        store.read(CUSTOMER), data_dir, get_definition_sql("loaded_csv_customers")
    )


def test_streaming_ingest_loads_each_file_once(drop, store):
    drop("1/products.csv", "product_id\n1\n")
    drop_dir = drop("1/notes [draft].txt", "ignored\n")
    run_available_now(csv_drop_writer(drop_dir, store))
    drop("2/products.csv", "product_id\nbad\n")
    drop("3/products.csv", "product_id\n3\n3\n")
    run_available_now(csv_drop_writer(drop_dir, store))
    assert sorted(collect_rows(store.read(LOAD_LOG))) == [
        (1, "product", "loaded", 1),
        (2, "product", "failed", 0),
        (3, "product", "loaded", 2),
    ]
    assert sorted(collect_rows(store.read(PRODUCT).select("product_id"))) == [
        (1,),
        (3,),
        (3,),
    ]


@pytest.mark.parametrize("watched", [False, True], ids=["batch", "stream"])
def test_identifies_files_by_full_path(spark, drop, store, watched):
    for folder in ("a/7", "7"):
        drop(f"{folder}/customers.csv", "first_name,last_name\nAnn,Lee\n")
    for folder in ("b é+/7", "007"):
        drop(f"{folder}/customers.csv", "last_name,first_name\nLee,Ann\nLee,Ann\n")
    drop_dir = drop("8/customers.csv", "")
    if watched:
        run_available_now(csv_drop_writer(drop_dir, store, files_per_batch=2))
    else:
        _, rejected_df = ingest_drop(store, drop_dir)
        assert collect_rows(rejected_df) == [(8, "customers.csv", 1, "header", "")]
    assert (
        collect_rows(store.read(CUSTOMER).select("first_name", "last_name"))
        == [("Ann", "Lee")] * 6
    )

    folders = collect_rows(list_folders(spark, drop_dir))
    folder_ids = {
        path.removeprefix(f"{drop_dir}/"): folder_id for folder_id, path in folders
    }
    load_log = {
        row[0]: row[2:]
        for row in collect_rows(store.read(LOAD_LOG))
        if row[1] == "customer"
    }
    assert load_log == {
        **dict.fromkeys([folder_ids["a/7"], 7], ("loaded", 1)),
        **dict.fromkeys([folder_ids["b é+/7"], folder_ids["007"]], ("loaded", 2)),
        8: ("failed", 0),
    }
    assert len(load_log) == 5


def test_streaming_ingest_handles_file_source_log_compaction(settings, drop, store):
    settings({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    for folder_id, text in enumerate(["product_id\n1\n", "", "product_id\n3\n"]):
        run_available_now(
            csv_drop_writer(drop(f"{folder_id}/products.csv", text), store)
        )
    statuses = sorted(collect_rows(store.read(LOAD_LOG).select("folder_id", "status")))
    assert statuses == [(0, "loaded"), (1, "failed"), (2, "loaded")]
