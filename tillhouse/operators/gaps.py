"""Zero-fill missing days or months between the first and last row of a time series.

The input has one row per series and period, so the number of periods bounds each window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_number


def fill_missing_days(
    totals: DataFrame, by: Sequence[str] = (), through: dt.date | None = None
) -> DataFrame:
    """Add a row for each missing ``date`` in each series, with all measures set to 0.

    If ``through`` is given, series that end earlier are extended through that date.
    """
    return _fill_missing_periods(totals, by, "date", F.unix_date, F.date_add, through)


def fill_missing_months(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a row for each missing ``month_end`` in each series, with all measures set to 0."""

    def shift_month_end(month_end: Column, months: Column) -> Column:
        return F.last_day(F.add_months(month_end, months))

    return _fill_missing_periods(totals, by, "month_end", month_number, shift_month_end)


def _fill_missing_periods(
    totals: DataFrame,
    by: Sequence[str],
    period_col: str,
    to_ordinal: Callable[[Column], Column],
    add_periods: Callable[[Column, Column], Column],
    through: dt.date | None = None,
) -> DataFrame:
    """Explode each row into itself and the missing periods after it, scanning the input once."""
    current_period = F.col(period_col)
    offset = F.col("_step")
    next_period = F.lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    last_span = F.lit(1)
    if through is not None:
        last_span = F.greatest(
            to_ordinal(date_literal(through)) - to_ordinal(current_period) + 1,
            last_span,
        )
    measures = [name for name in totals.columns if name not in (*by, period_col)]
    return (
        totals.withColumn(
            "_span",
            F.coalesce(to_ordinal(next_period) - to_ordinal(current_period), last_span),
        )
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .select(
            *by,
            add_periods(current_period, offset).alias(period_col),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
