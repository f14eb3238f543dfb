"""Foreign key checks, run before a fact is published because Parquet cannot enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.repeats import count_repeats, count_where
from tillhouse.operators.unions import union_all, union_labelled
from tillhouse.plans.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.schemas import Warehouse
from tillhouse.session import materialize

# The fact's three foreign keys, each as a BIGINT so that one aggregation can count them all.
_NUMERIC_KEY_EXPRS = {
    "date": "BIGINT(unix_date(date))",
    "customer_id": "customer_id",
    "product_id": "product_id",
}


class OrphanedSalesError(RuntimeError):
    """The sales fact refers to a date, customer or product that has no dimension row."""


def orphan_counts(df: DataFrame, warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Count the orphaned rows and distinct orphaned values per foreign key, ignoring nulls.

    The foreign keys are unioned with the keys of all three dimensions and counted in a single
    aggregation, so that hot keys on either side are partially aggregated before the shuffle.
    """
    dimensions = zip(
        _NUMERIC_KEY_EXPRS.values(),
        (dates, warehouse.customer_dim, warehouse.product_dim),
    )
    dimension_keys = (
        dimension.selectExpr(f"{index} AS key", f"{key_expr} AS value", "true AS known")
        for index, (key_expr, dimension) in enumerate(dimensions)
    )
    key_exprs = ", ".join(_NUMERIC_KEY_EXPRS.values())
    foreign_keys = df.selectExpr(
        f"posexplode(array({key_exprs})) AS (key, value)", "false AS known"
    )
    orphans = (
        union_all([foreign_keys, *dimension_keys])
        .groupBy("key", "value")
        .agg(F.count("*").alias("rows"), F.bool_or("known").alias("known"))
        .filter("value IS NOT NULL AND NOT known")
    )
    key_stats = (
        F.struct(
            F.lit(key).alias("key_name"),
            count_where(F.col("key") == index, "rows").alias("orphan_count"),
            F.count_if(F.col("key") == index).alias("orphan_values"),
        )
        for index, key in enumerate(_NUMERIC_KEY_EXPRS)
    )
    return orphans.agg(F.array(*key_stats).alias("keys")).select(F.inline("keys"))


def verify_fact(warehouse: Warehouse) -> None:
    """Raise ``OrphanedSalesError`` if any foreign key in the fact has no dimension row."""
    _raise_on_orphans(
        orphan_counts(warehouse.sales_fact, warehouse, warehouse.date_dim)
    )


def key_report(
    warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return orphan counts for the order dimension and the fact; raise if the fact has orphans.

    Orphans in the order dimension are expected: they are the dates that had to be added to the
    calendar, and the lines excluded from the fact.
    """
    lines = warehouse.order_dim.withColumnRenamed("order_date", "date")
    counts_by_table = {
        "order_dim": orphan_counts(lines, warehouse, calendar.rows(lines.sparkSession)),
        "sales_fact": orphan_counts(
            warehouse.sales_fact, warehouse, warehouse.date_dim
        ),
    }
    report = materialize(union_labelled("table_name", counts_by_table))
    _raise_on_orphans(report.filter(F.col("table_name") == "sales_fact"))
    return report


def _raise_on_orphans(counts: DataFrame) -> None:
    """Raise if any key has orphans. ``counts`` is safe to collect: three rows, one per key."""
    violations = [row for row in counts.collect() if row.orphan_count]
    if violations:
        details = ", ".join(
            f"{row.orphan_count} with an unknown {row.key_name}" for row in violations
        )
        raise OrphanedSalesError(f"sales_fact has orphaned rows: {details}.")


def calendar_coverage(order_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Count the matching date dimension rows and the order lines for each order date."""
    line_counts = count_repeats(order_dim.select("order_date"), "line_count")
    match_counts = count_repeats(
        date_dim.select(F.col("date").alias("order_date")), "match_count"
    )
    coverage = line_counts.join(match_counts, "order_date", "left").fillna(
        0, ["match_count"]
    )
    return coverage.select("order_date", "match_count", "line_count")
