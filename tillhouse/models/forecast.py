"""Daily sales forecasts per category.

The model is multiplicative, with four components: linear trend, monthly seasonality, weekday
seasonality, and sale days that recur on the same date. Historical and forecast dates form one series
per category, and each component is fitted with a window function. Window partition size is bounded
by the date range, regardless of the number of sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import safe_divide
from tillhouse.operators.gaps import fill_missing_days
from tillhouse.plans.sales import sum_amounts

_CATEGORY = "product_category"
# Smoothing: pseudo-count of average days that shrinks seasonal factors toward 1 on sparse data.
_PRIOR_DAYS = 5
# The trend is damped unless the history is much longer than this.
_TREND_DAYS = 60


def forecast_sales(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Forecast daily sales from ``start`` to ``end``, training only on lines before ``start``.

    For evaluation, ``actual`` holds the day's observed sales so far, and ``baseline`` the daily mean
    over the period of the same length immediately before ``start``.
    """
    date = F.col("date")
    horizon_days = (end - start).days + 1
    is_training = date < date_literal(start)
    daily_sales = sum_amounts(
        lines.filter(date <= date_literal(end)), _CATEGORY, "date"
    )
    series = fill_missing_days(daily_sales, [_CATEGORY], through=end).withColumn(
        "sales", F.when(is_training, F.col("total_amount").cast("double"))
    )
    category_window = Window.partitionBy(_CATEGORY)
    in_baseline_period = is_training & (
        date >= date_literal(start - dt.timedelta(days=horizon_days))
    )
    baseline_total = F.sum(
        F.when(in_baseline_period, F.col("total_amount")).otherwise(0)
    ).over(category_window)
    series = series.withColumns(
        {
            "level": F.avg("sales").over(category_window),
            "baseline": baseline_total.cast("double") / horizon_days,
        }
    ).filter(F.col("level").isNotNull())
    return (
        _fit(series)
        .filter(~is_training)
        .select(
            _CATEGORY,
            date,
            F.col("fit").alias("forecast"),
            F.col("total_amount").alias("actual"),
            "baseline",
        )
    )


def _fit(series: DataFrame) -> DataFrame:
    """Fit the model, deseasonalizing first so that a late seasonal peak does not bias the trend."""
    month, fit = F.month("date"), F.col("fit")
    return (
        series.withColumn("fit", F.col("level"))
        .withColumn("adjusted", safe_divide(F.col("sales"), _seasonal_factor(month)))
        .withColumn("fit", _linear_trend(F.col("adjusted")))
        .withColumn("fit", fit * _seasonal_factor(month))
        .withColumn("fit", fit * _seasonal_factor(F.weekday("date")))
        .withColumn("fit", fit * _sale_day_factor())
    )


def _linear_trend(sales: Column) -> Column:
    category_window = Window.partitionBy(_CATEGORY)
    day = F.unix_date("date")
    observed_day = F.when(sales.isNotNull(), day)
    regularized_variance = (
        F.var_pop(observed_day).over(category_window) + _TREND_DAYS**2
    )
    slope = (
        F.covar_pop(sales, observed_day).over(category_window) / regularized_variance
    )
    trend = F.avg(sales).over(category_window) + slope * (
        day - F.avg(observed_day).over(category_window)
    )
    return F.greatest(trend, F.lit(0.0))


def _seasonal_factor(season: Column) -> Column:
    """Return the smoothed ratio of actual sales to the current fit for each season."""
    season_window = Window.partitionBy(_CATEGORY, season)
    prior = F.abs("level") * _PRIOR_DAYS
    actual_total = F.sum("sales").over(season_window) + prior
    fitted_total = (
        F.sum(F.when(F.col("sales").isNotNull(), F.col("fit"))).over(season_window)
        + prior
    )
    return F.greatest(
        F.coalesce(safe_divide(actual_total, fitted_total), F.lit(1.0)), F.lit(0.0)
    )


def _sale_day_factor() -> Column:
    """Return each calendar date's minimum uplift across two or more years, floored at 1."""
    calendar_day_window = Window.partitionBy(
        _CATEGORY, F.month("date"), F.dayofmonth("date")
    )
    uplift = safe_divide(F.col("sales"), F.col("fit"))
    recurring_uplift = F.when(
        F.count(uplift).over(calendar_day_window) >= 2,
        F.min(uplift).over(calendar_day_window),
    )
    return F.greatest(recurring_uplift, F.lit(1.0))
