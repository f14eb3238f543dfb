"""End-to-end CLI tests, from CSV ingestion to the dashboard. All data is synthetic."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_data_dir,
    day,
    collect_rows,
)
from tillhouse.cli import main
from tillhouse.definitions import get_definition_sql
from tillhouse.schemas import CUSTOMER_DIM, DATE_DIM, PRODUCT, PRODUCT_DIM, SALES_FACT
from tillhouse.sources.store import TableStore

INPUT_CSV_FILES = {
    "customers.csv": """\
customer_id,first_name,last_name,email,phone_number,address,city,state,zip_code
1, mira,o'TOOLE,Mira@shop.example,555-01,1 Mill Lane,Elmport,QA,00527
2,Jon,Vale,jon@shop.example,555-02,2 Mill Lane,Elmport,QA,00528
""",
    "products.csv": """product_id,product_name,product_description,product_category,product_brand,\
product_price,product_quantity
7,Radio,"Small, loud",Audio,Acme,30,5
8,Lead,Two metres,Cables,Zed,4.5,9
""",
    "orders.csv": """order_id,customer_id,order_date,order_status,shipping_address,billing_address
1,1,2022-11-30,Shipped,Home,Home
2,1,2023-01-02,Pending,Home,Home
3,2,2022-12-05,Shipped,Home,Home
4,2,2022-12-06,Pending,Home,Home
""",
    "order-items.csv": """order_item_id,order_id,product_id,product_name,product_price,quantity
1,1,7,Radio,27.50,2
2,1,8,Lead,4.50,1
3,2,8,Lead,4.25,4
4,3,7,Radio,30,1
""",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command and returns its output DataFrames by name."""

    def run_command(*args) -> dict:
        output_dir = tmp_path / uuid.uuid4().hex
        main([*map(str, args), "--output", str(output_dir)], spark)
        return {
            path.name: spark.read.parquet(str(path)) for path in output_dir.glob("*")
        }

    return run_command


def test_csv_to_dashboard_end_to_end(run, tmp_path, store):
    (tmp_path / "delivery").mkdir()
    for name, text in INPUT_CSV_FILES.items():
        (tmp_path / "delivery" / name).write_text(text)
    ingest_results = run(
        "ingest", "--source", tmp_path / "delivery", "--target", store.root
    )
    assert collect_multiset(ingest_results["files"].select("status")) == {
        ("loaded",): 4
    }
    assert ingest_results["rejected"].isEmpty()

    refresh_results = run("refresh", "--source", store.root, "--target", store.root)
    assert ("sales_fact", "built", 4, Decimal("106.5")) in collect_rows(
        refresh_results["tables"]
    )
    assert ("order_dim", "date", 1, 1) in collect_rows(
        run("check", "--source", store.root)["keys"]
    )
    options_results = run("options", "--source", store.root)
    assert ("full_name", 3, "Mira O'Toole") in collect_rows(options_results["options"])
    assert collect_rows(options_results["dates"]) == [
        (day("2022-11-30"), day("2023-01-02"))
    ]

    def collect_charts() -> dict:
        results = run("dashboard", "--source", store.root, "--customer", "Mira O'Toole")
        return {name: sorted(collect_rows(df)) for name, df in results.items()}

    assert collect_charts() == {
        "monthly": [
            (day("2022-11-30"), 59.5),
            (day("2022-12-31"), 0),
            (day("2023-01-31"), 17),
        ],
        "daily": [(day("2022-11-30"), 59.5), (day("2023-01-02"), 17)],
        "category_quarter": [(4, "Audio", 55), (4, "Cables", 4.5)],
        "brand": [("Acme", 1), ("Zed", 2)],
        "category": [("Audio", 1), ("Cables", 2)],
    }
    run("fill-dates", "--target", store.root)
    assert (1, "Cables", 17) in collect_charts()["category_quarter"]


def test_per_table_loads_match_full_refresh(run, store):
    data_dir = get_data_dir("sf0.001")
    for table in ("date_dim", "customer_dim", "product_dim", "order_dim", "sales_fact"):
        run("load", table, "--source", data_dir, "--target", store.root)
    assert_matches_sql(
        store.read(SALES_FACT), data_dir, get_definition_sql("sales_fact")
    )

    run("merge", "customers", "--source", data_dir, "--target", store.root)
    unused_df = run("compact", "date_dim", "customer_dim", "--target", store.root)[
        "unused"
    ]
    assert {name for name, _ in collect_rows(unused_df)} == {"date_dim", "customer_dim"}
    assert_matches_sql(store.read(DATE_DIM), data_dir, get_definition_sql("date_dim"))
    assert_matches_sql(
        store.read(CUSTOMER_DIM), data_dir, get_definition_sql("merged_customer_dim")
    )


def test_daily_maintenance_stream_and_query_commands(spark, run, tmp_path):
    data_dir = get_data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    run("daily", "--source", data_dir, "--target", store.root, "--date", "2023-12-31")
    assert_matches_sql(
        store.read(SALES_FACT), data_dir, get_definition_sql("sales_fact")
    )
    months_df = run("compact", "sales_fact", "--target", store.root)["months"]
    assert collect_multiset(months_df.select("files_before", "files_after")) == {
        (1, 1): 48
    }
    daily_checks_df = run("check-days", "--source", data_dir, "--date", "2024-01-07")[
        "days"
    ]
    assert not daily_checks_df.filter(
        "date > '2023-12-31' AND verdict = 'low'"
    ).isEmpty()
    repair_report_df = run(
        "repair", "--source", data_dir, "--target", tmp_path / "repaired"
    )["tables"]
    assert repair_report_df.count() == 5

    store = TableStore(spark, str(tmp_path / "streamed"))
    run("stream", "product_dim", "--source", data_dir, "--target", store.root)
    assert_matches_sql(
        store.read(PRODUCT_DIM), data_dir, get_definition_sql("latest_product_dim")
    )
    result_df = run("query", "date_bounds", "--source", data_dir)["date_bounds"]
    assert_matches_sql(result_df, data_dir, get_definition_sql("date_bounds"))


def test_prints_results_when_output_dir_is_omitted(spark, capsys):
    main(["query", "date_bounds", "--source", get_data_dir("sf0.001")], spark)
    assert "start_date" in capsys.readouterr().out


def test_dashboard_fails_when_warehouse_does_not_exist(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("dashboard", "--source", tmp_path / "nowhere")
