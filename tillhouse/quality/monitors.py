"""Post-build checks for data quality issues that foreign key validation cannot detect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range
from tillhouse.functions.missing import is_complete
from tillhouse.functions.money import total
from tillhouse.operators.changes import latest_changes
from tillhouse.operators.gaps import fill_missing_days
from tillhouse.operators.joins import (
    materialize_with_stats,
    repartition_for_aggregation,
)
from tillhouse.operators.unions import union_labelled
from tillhouse.plans.sales import month_end
from tillhouse.schemas import PRODUCT, PRODUCT_DIM


def measure_join_fanout(lines: DataFrame) -> DataFrame:
    """Measure how much duplicate product and customer ids inflate each month's sales.

    A duplicate id fans out an order line once in the fact, and again when the charts join the
    fact to its dimensions. ``lines`` must be weighted lines without catalogue columns.
    """
    fanout = F.col("line_count")
    return lines.groupBy(month_end()).agg(
        F.count("*").alias("sold_lines"),
        F.sum(fanout).alias("fact_lines"),
        F.sum(fanout * fanout).alias("charted_lines"),
        total("amount").alias("sold_amount"),
        total("total_amount").alias("fact_amount"),
        total(F.col("total_amount") * fanout).alias("charted_amount"),
    )


def detect_anomalous_days(
    lines: DataFrame,
    as_of: dt.date,
    weeks: int = 8,
    deviation_factor: float = 2.0,
    duplicate_ratio: float = 1.75,
) -> DataFrame:
    """Return days with anomalous volume up to ``as_of``, the last date expected to be loaded.

    A day is ``doubled`` if it has at least ``duplicate_ratio`` lines per distinct item, regardless
    of volume. Otherwise it is ``low`` or ``high`` if its line count differs by more than
    ``deviation_factor`` from the median for the same weekday over the preceding ``weeks``.
    Promotion days are also flagged as high.
    """
    item_key = ["order_id", "order_item_id"]
    distinct_items = F.count_distinct(*item_key).alias("distinct_items")
    lines_to_date = lines.filter(in_date_range(F.col("date"), None, as_of))
    lines_to_date = materialize_with_stats(
        lines_to_date.select("date", *item_key, "line_count")
    )
    by_date = repartition_for_aggregation(
        lines_to_date, lines_to_date.count(), "date", *item_key
    ).groupBy("date")
    daily = fill_missing_days(
        by_date.agg(F.sum("line_count").alias("line_count"), distinct_items),
        through=as_of,
    )
    lookback = (
        Window.partitionBy(F.weekday("date")).orderBy("date").rowsBetween(-weeks, -1)
    )
    line_count = F.col("line_count")
    baseline = F.col("usual_lines")
    median = F.when(
        F.count("*").over(lookback) == weeks,
        F.percentile(line_count, 0.5).over(lookback),
    )
    anomaly_type = (
        F.when(
            (line_count > 0)
            & (line_count >= F.col("distinct_items") * duplicate_ratio),
            "doubled",
        )
        .when(line_count > baseline * deviation_factor, "high")
        .when(line_count * deviation_factor < baseline, "low")
    )
    classified = daily.withColumn("usual_lines", median).withColumn(
        "verdict", anomaly_type
    )
    return classified.dropna(subset=["verdict"])


def catalogue_differences(products: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Return products whose ``product_dim`` rows differ between the daily build and the stream.

    The build uses the catalogue, while the stream uses each product's latest update. ``finding`` is
    ``unlogged`` or ``incomplete_update`` for products only in the build, and ``delisted`` or
    ``incomplete_listing`` for those only in the stream. For products in both, it is ``differs``,
    with the ``differing_columns``, or ``repeated`` if the catalogue only has duplicates of the row.
    """
    key, *compared_columns = PRODUCT_DIM.columns
    latest = latest_changes(product_updates, key).select(*PRODUCT.columns)
    combined = union_labelled(
        "side", {"listed": products.dropna(subset=[key]), "logged": latest}
    )
    is_valid = is_complete(PRODUCT.schema)

    def count_rows(side: str, condition: Column | bool = True) -> Column:
        return F.count_if((F.col("side") == side) & condition)

    def get_name_if_mismatched(name: str) -> Column:
        value = F.when(is_valid, F.col(name))
        return F.when(F.min(value) != F.max(value), name)

    batch_count = count_rows("listed", is_valid)
    stream_count = count_rows("logged", is_valid)
    mismatched_names = F.nullif(
        F.concat_ws(", ", *map(get_name_if_mismatched, compared_columns)), F.lit("")
    )
    differing_columns = F.when((batch_count > 0) & (stream_count > 0), mismatched_names)
    finding = (
        F.when(batch_count + stream_count == 0, None)
        .when(
            stream_count == 0,
            F.when(count_rows("logged") > 0, "incomplete_update").otherwise("unlogged"),
        )
        .when(
            batch_count == 0,
            F.when(count_rows("listed") > 0, "incomplete_listing").otherwise(
                "delisted"
            ),
        )
        .when(differing_columns.isNotNull(), "differs")
        .when(batch_count > 1, "repeated")
    )
    report = combined.groupBy(key).agg(
        finding.alias("finding"), differing_columns.alias("differing_columns")
    )
    return report.dropna(subset=["finding"])
