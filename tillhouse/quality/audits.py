"""Audit the operational tables for rows that the warehouse would silently drop or fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import is_complete, is_missing_marker, text_columns
from tillhouse.functions.money import line_amount, total
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.operators.repeats import count_repeats, count_where
from tillhouse.operators.unions import union_labelled
from tillhouse.schemas import Shop


def missing_values(shop: Shop) -> DataFrame:
    """Count each column's nulls, missing-value markers, and rows dropped solely because of it."""
    tables = shop.tables().items()
    reports = {table.snapshot_name: _missing_values(df) for table, df in tables}
    return union_labelled("table_name", reports)


def _missing_values(df: DataFrame) -> DataFrame:
    """Profile one table, pre-aggregating its rows into a few pairs of null and marker bitmasks."""
    column_bits = {name: 1 << index for index, name in enumerate(df.columns)}

    def build_bitmask(conditions: dict[str, Column]) -> Column:
        return sum(
            F.when(condition, column_bits[name]).otherwise(0)
            for name, condition in conditions.items()
        )

    masks = df.select(
        build_bitmask({name: F.isnull(name) for name in df.columns}).alias("nulls"),
        build_bitmask(
            {name: is_missing_marker(F.col(name)) for name in text_columns(df.schema)}
        ).alias("markers"),
    )
    pattern_counts = count_repeats(masks, "rows")
    # Add a zero-count pattern so that an empty table's columns still appear in the report.
    pattern_counts = pattern_counts.union(df.sparkSession.sql("SELECT 0, 0, 0L"))
    column_bit_map = F.map_from_arrays(
        F.lit(list(column_bits)), F.lit(list(column_bits.values()))
    )
    null_mask = F.col("nulls")
    marker_mask = F.col("markers")
    bit = F.col("bit")
    return (
        pattern_counts.select(
            "*", F.explode(column_bit_map).alias("column_name", "bit")
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_where(null_mask.bitwiseAND(bit) > 0, "rows").alias("null_count"),
            count_where(marker_mask.bitwiseAND(bit) > 0, "rows").alias("marker_count"),
            count_where(null_mask + marker_mask == bit, "rows").alias(
                "sole_cause_count"
            ),
        )
    )


def find_duplicate_ids(shop: Shop) -> DataFrame:
    """Return each duplicate id with its total, distinct and complete row counts."""
    tables = shop.tables().items()
    reports = {
        table.snapshot_name: _find_duplicate_ids(df, table.key) for table, df in tables
    }
    return union_labelled("table_name", reports)


def _find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Audit one table, counting ids first so that full rows are compared only for duplicate ids."""
    duplicate_ids = count_repeats(df.select(key), "rows").filter(F.col("rows") > 1)
    variants = count_repeats(
        df.join(prepare_skew_join(duplicate_ids, key), key, "left_semi"), "copies"
    )
    complete_count = F.when(is_complete(df.schema), F.col("copies")).otherwise(0)
    return variants.groupBy(F.col(key).alias("id")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(complete_count).alias("complete_rows"),
    )


def find_orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no complete items; ``item_rows`` counts their incomplete items."""
    item_stats = items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.bool_or(is_complete(items.schema)).alias("usable"),
    )
    return (
        orders.join(prepare_skew_join(item_stats, "order_id"), "order_id", "left")
        .filter(~F.col("usable").eqNullSafe(True))
        .select("order_id", "customer_id", "order_date", "order_status", "item_rows")
        .fillna(0, ["item_rows"])
    )


def item_outcomes(shop: Shop) -> DataFrame:
    """Return each order item once, with an ``outcome``: ``kept`` or its first drop reason."""

    def flag_usable_ids(df: DataFrame, entity: str) -> DataFrame:
        """Flag whether each id has a complete row. After a left join, null means an unknown id."""
        is_usable = F.bool_or(is_complete(df.schema)).alias(f"{entity}_usable")
        return prepare_skew_join(
            df.groupBy(f"{entity}_id").agg(is_usable), f"{entity}_id"
        )

    is_complete_row = F.col("complete")
    orders = (
        shop.orders.withColumn("complete", is_complete(shop.orders.schema))
        .join(flag_usable_ids(shop.customers, "customer"), "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.bool_or(is_complete_row).alias("order_usable"),
            F.bool_or(F.when(is_complete_row, F.col("customer_usable"))).alias(
                "customer_usable"
            ),
        )
    )
    outcome = F.when(~is_complete_row, "incomplete_item")
    for entity in ("order", "product", "customer"):
        is_usable = F.col(f"{entity}_usable")
        outcome = outcome.when(is_usable.isNull(), f"unknown_{entity}")
        outcome = outcome.when(~is_usable, f"incomplete_{entity}")
    return (
        shop.items.withColumn("complete", is_complete(shop.items.schema))
        .join(flag_usable_ids(shop.products, "product"), "product_id", "left")
        .join(prepare_skew_join(orders, "order_id"), "order_id", "left")
        .select(*shop.items.columns, outcome.otherwise("kept").alias("outcome"))
    )


def summarize_item_outcomes(shop: Shop) -> DataFrame:
    """Return the order item count and total amount for each outcome."""
    measures = F.count("*").alias("item_count"), total(line_amount()).alias(
        "total_amount"
    )
    return item_outcomes(shop).groupBy("outcome").agg(*measures)
