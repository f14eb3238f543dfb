"""Sales trends by category. Windows run over daily or monthly aggregates, never over lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.gaps import fill_missing_days, fill_missing_months
from tillhouse.plans.sales import sum_amounts, month_end
from tillhouse.session import materialize

_CATEGORY = "product_category"


def month_growth(lines: DataFrame) -> DataFrame:
    """Return monthly sales with month-over-month and year-over-year ratios."""
    monthly_window = Window.partitionBy(_CATEGORY).orderBy("month_end")
    amount = F.col("total_amount")
    return fill_missing_months(
        sum_amounts(lines, _CATEGORY, month_end()), [_CATEGORY]
    ).withColumns(
        {
            "month_ratio": safe_divide(amount, F.lag(amount, 1).over(monthly_window)),
            "year_ratio": safe_divide(amount, F.lag(amount, 12).over(monthly_window)),
        }
    )


def rolling_totals(lines: DataFrame) -> DataFrame:
    """Return daily sales with trailing 7-day, trailing 28-day and year-to-date totals."""
    daily_window = Window.partitionBy(_CATEGORY).orderBy("date")
    ytd_window = Window.partitionBy(_CATEGORY, F.year("date")).orderBy("date")
    amount = F.sum("total_amount")
    return fill_missing_days(
        sum_amounts(lines, _CATEGORY, "date"), [_CATEGORY]
    ).withColumns(
        {
            "amount_7d": amount.over(daily_window.rowsBetween(-6, 0)),
            "amount_28d": amount.over(daily_window.rowsBetween(-27, 0)),
            "amount_ytd": amount.over(
                ytd_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def year_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year sales change into three effects that sum to it exactly.

    For products that sold units in both years, ``volume_effect`` is the change in units at the
    prior year's mean price and ``price_effect`` is the remainder. Changes for all other products
    make up ``range_effect``.
    """
    yearly_sales = lines.groupBy(
        F.year("date").alias("sold_in"), _CATEGORY, "product_id"
    ).agg(
        F.sum("total_amount").alias("amount"),
        F.sum(F.col("quantity") * F.col("line_count")).alias("units"),
    )
    year, sale_year = F.col("year"), F.col("sold_in")
    yoy_sales = (
        yearly_sales.withColumn("year", F.explode(F.array(sale_year, sale_year + 1)))
        .groupBy(year, _CATEGORY, "product_id")
        .agg(
            total(F.when(sale_year < year, F.col("amount"))).alias("before"),
            total(F.when(sale_year == year, F.col("amount"))).alias("after"),
            F.sum(F.when(sale_year < year, F.col("units"))).alias("units_before"),
            F.sum(F.when(sale_year == year, F.col("units"))).alias("units"),
        )
    )
    sold_both_years = F.expr("units_before > 0 AND units > 0")
    change = F.expr("after - before")
    volume_effect = F.expr(
        "(before * 10000 * (units - units_before) DIV units_before) * 0.0001"
    )
    bridge = yoy_sales.groupBy(year, _CATEGORY).agg(
        total("before").alias("previous_amount"),
        total(F.when(sold_both_years, volume_effect)).alias("volume_effect"),
        total(F.when(sold_both_years, change - volume_effect)).alias("price_effect"),
        total(F.when(sold_both_years, 0).otherwise(change)).alias("range_effect"),
        total("after").alias("total_amount"),
    )
    # Drop the first year, which has no prior year, and the extra final year added by the explode.
    bridge = materialize(bridge)
    min_year, max_year = bridge.agg(F.min(year), F.max(year)).first()
    return bridge.filter((year > F.lit(min_year)) & (year < F.lit(max_year)))
