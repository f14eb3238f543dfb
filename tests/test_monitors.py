"""Tests for post-build data quality monitors, using small datasets with hand-computed results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tests.support import (
    collect_multiset,
    make_customer,
    get_data_dir,
    day,
    make_df,
    make_order_item,
    make_order,
    make_product,
    collect_rows,
    make_shop,
    update,
)
from tillhouse.catalog import QUERIES
from tillhouse.plans.sales import sales_lines
from tillhouse.quality import monitors
from tillhouse.schemas import PRODUCT, PRODUCT_UPDATES


def test_duplicate_keys_cause_join_fanout_in_fact_and_charts(spark):
    shop = make_shop(
        spark,
        products=[make_product(1)] * 2,
        customers=[make_customer(1)] * 3,
        orders=[make_order(1)],
        items=[make_order_item(1, price="10")],
    )
    report_df = monitors.measure_join_fanout(sales_lines(shop))
    assert collect_rows(report_df) == [(day("2022-01-31"), 1, 6, 36, 10, 60, 360)]


def test_detects_missing_duplicated_and_high_volume_days_despite_noise(spark):
    dates = [day("2022-01-01") + dt.timedelta(days=n) for n in range(83)]
    rng = random.Random(1)
    items_by_date = {date: range(rng.randint(14, 26)) for date in dates}
    items_by_date |= {
        dates[20]: range(99),
        dates[62]: range(60),
        dates[63]: [*range(14)] * 2,
    }
    items_by_date |= {
        dates[70]: [],
        dates[79]: [],
        dates[80]: [],
        dates[82]: range(500),
    }
    rows = [
        (date, 1, item_id, 1)
        for date, item_ids in items_by_date.items()
        for item_id in item_ids
    ]
    lines_df = spark.createDataFrame(
        rows, ["date", "order_id", "order_item_id", "line_count"]
    )
    report_df = monitors.detect_anomalous_days(lines_df, as_of=dates[80]).drop(
        "usual_lines"
    )
    assert sorted(collect_rows(report_df)) == [
        (dates[62], 60, 60, "high"),
        (dates[63], 28, 14, "doubled"),
        *((dates[n], 0, 0, "low") for n in (70, 79, 80)),
    ]


def test_drift_lists_products_that_differ_between_batch_and_streaming(spark):
    changed_product = make_product(2, product_brand="Zed", product_price=Decimal(11))
    catalogue = [
        make_product(1, product_quantity=0),
        changed_product,
        make_product(2),
        make_product(3),
        make_product(None),
    ]
    catalogue += [
        make_product(5, product_description="NA"),
        make_product(6),
        make_product(7),
        make_product(7),
    ]
    catalogue.append(make_product(8, product_quantity=None))
    change_log = [update(n, "2021-02-01", make_product(n)) for n in (1, 2, 4, 5, 7)]
    change_log.append(update(6, "2021-02-01", make_product(6, product_quantity=None)))
    change_log.append(update(9, "2021-01-01", make_product(1, product_name="Old")))
    differences_df = monitors.catalogue_differences(
        make_df(spark, PRODUCT, catalogue), make_df(spark, PRODUCT_UPDATES, change_log)
    )
    assert sorted(collect_rows(differences_df)) == [
        (2, "differs", "product_brand, product_price"),
        (3, "unlogged", None),
        (4, "delisted", None),
        (5, "incomplete_listing", None),
        (6, "incomplete_update", None),
        (7, "repeated", None),
    ]


def test_drift_matches_diff_of_batch_and_streaming_outputs(spark):
    data_dir = get_data_dir("sf0.01")
    batch_rows, stream_rows, drift_rows = (
        collect_multiset(QUERIES[name](spark, data_dir))
        for name in ("load_product_dim", "stream_product_dim_upsert", "catalogue_drift")
    )
    mismatched_ids = {
        row[0] for row in (batch_rows - stream_rows) + (stream_rows - batch_rows)
    }
    assert mismatched_ids and sorted(row[0] for row in drift_rows.elements()) == sorted(
        mismatched_ids
    )
