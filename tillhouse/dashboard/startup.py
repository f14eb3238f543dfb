"""Data loaded at dashboard startup: filter options, date bounds and distinct sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.dashboard.filters import ALL
from tillhouse.dashboard.star import ATTRIBUTES, Star
from tillhouse.functions.constants import text_array
from tillhouse.functions.dates import start_of_day
from tillhouse.functions.money import as_money
from tillhouse.operators.unions import union_labelled
from tillhouse.operators.windows import row_position, range_partitioned_window
from tillhouse.session import materialize

_PRODUCT_FILTER_COLUMNS = ("product_name", "product_category", "product_brand")
_OPTION_COLUMNS = (*_PRODUCT_FILTER_COLUMNS, "full_name")


def get_filter_options(star: Star) -> DataFrame:
    """Return the options for the four drop-downs: ``All``, then the sorted values that have sales.

    A single scan of the sales collects the IDs in use. Only those are looked up in the dimensions.
    """
    ids = star.lines().unpivot([], ["product_id", "customer_id"], "key", "id")
    distinct_ids = materialize(ids.distinct())

    def get_dimension_values(
        dim_df: DataFrame, join_key: str, *columns: str
    ) -> DataFrame:
        dim_ids = distinct_ids.filter(F.col("key") == join_key).select(
            F.col("id").alias(join_key)
        )
        return dim_df.join(dim_ids, join_key, "left_semi").unpivot(
            [], columns, "dimension", "value"
        )

    values_df = get_dimension_values(
        star.products, "product_id", *_PRODUCT_FILTER_COLUMNS
    ).unionByName(get_dimension_values(star.customers, "customer_id", "full_name"))
    all_option_df = distinct_ids.sparkSession.range(1, numPartitions=1).select(
        F.explode(text_array(_OPTION_COLUMNS)).alias("dimension"),
        F.lit(ALL).alias("value"),
    )
    options_df = union_labelled(
        "part", {"head": all_option_df, "rest": values_df.distinct()}
    )
    numbered_df = range_partitioned_window(
        options_df, ["dimension"], ["part", "value"], position=row_position()
    )
    return numbered_df.select("dimension", "position", "value")


def get_date_bounds(star: Star) -> DataFrame:
    """Return one row with the first and last sale dates; both are null if there are no sales."""
    return star.lines().agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )


def get_distinct_rows(star: Star) -> DataFrame:
    """Return the distinct sales rows, numbered in date order, with ``date`` as a timestamp."""
    distinct_df = (
        star.lines(*ATTRIBUTES)
        .select(
            *_OPTION_COLUMNS,
            F.col("date").alias("order_date"),
            "quarter",
            as_money(F.col("amount")).alias("total_amount"),
        )
        .distinct()
    )
    numbered_df = range_partitioned_window(
        distinct_df,
        [],
        ["order_date", *_OPTION_COLUMNS, "total_amount"],
        position=row_position(),
    )
    return numbered_df.select(
        *distinct_df.columns,
        start_of_day(F.col("order_date")).alias("date"),
        "position",
    )
