"""Entry points that train and run the models on a Parquet export of the shop in ``folder``.

The default dates hold out the end of 2023, so that predictions can be evaluated against actuals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import forecast_sales
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.plans.sales import sales_lines
from tillhouse.schemas import PRODUCT
from tillhouse.sources.snapshots import read_shop, read_snapshot

MID_YEAR = dt.date(2023, 7, 1)
LAST_QUARTER = dt.date(2023, 10, 1)
YEAR_END = dt.date(2023, 12, 31)


def category_sales_forecast(
    spark: SparkSession,
    folder: str,
    start: dt.date = LAST_QUARTER,
    end: dt.date = YEAR_END,
) -> DataFrame:
    """Forecast each category's daily sales for a quarter from its trend and seasonality."""
    return forecast_sales(
        sales_lines(read_shop(spark, folder), "product_category"), start, end
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(sales_lines(read_shop(spark, folder)))


def product_recommendations(
    spark: SparkSession, folder: str, before: dt.date = MID_YEAR
) -> DataFrame:
    """Return the top ten product recommendations for each customer."""
    return recommend(sales_lines(read_shop(spark, folder)), before)


def repeat_purchase_scores(
    spark: SparkSession, folder: str, start: dt.date = MID_YEAR, end: dt.date = YEAR_END
) -> DataFrame:
    """Predict each existing customer's probability of a repeat purchase within six months."""
    return predict_repeat_purchases(sales_lines(read_shop(spark, folder)), start, end)


def product_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict product categories from text, to impute missing labels and flag suspect ones."""
    return predict_categories(read_snapshot(spark, folder, PRODUCT))
