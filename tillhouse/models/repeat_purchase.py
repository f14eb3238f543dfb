"""Repeat purchase propensity model for existing customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, in_date_range
from tillhouse.session import materialize

_YEAR = dt.timedelta(days=365)
# Time constants, in days, for the exponentially decayed order count features.
_DECAY_DAYS = (60, 240)


def predict_repeat_purchases(
    lines: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Predict the ``probability`` of a purchase by ``end`` for each customer seen before ``start``.

    Trains a logistic regression on the same period of an earlier year, which has the same
    seasonality and labels known by ``start``. ``bought_again`` is the observed outcome so far.
    """
    orders = materialize(lines.select("customer_id", "order_id", "date").distinct())
    training_offset = _YEAR * ((end - start) // _YEAR + 1)
    training_data = materialize(
        _build_customer_features(orders, start - training_offset, end - training_offset)
    )
    customers = _build_customer_features(orders, start, end)
    total_count, positive_count = training_data.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < total_count:
        labelled = training_data.withColumn(
            "label", F.col("bought_again").cast("double")
        )
        model = LogisticRegression(regParam=0.005, tol=1e-4, maxIter=50).fit(labelled)
        customers = model.transform(customers)
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes in the training data, fall back to the smoothed base rate.
        probability = F.lit((positive_count + 1) / (total_count + 2))
    return customers.select(
        "customer_id", probability.alias("probability"), "bought_again"
    )


def _build_customer_features(
    orders: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Build ``features`` from orders before ``start``, and the label from ``start`` to ``end``."""
    days_ago = F.datediff(date_literal(start), "date")
    order_age = F.when(days_ago > 0, days_ago)
    features = [F.min(order_age), F.max(order_age), F.count(order_age)]
    features += [F.sum(F.exp(-order_age / decay_days)) for decay_days in _DECAY_DAYS]
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(order_age).alias("earlier_orders"),
            F.array(*map(F.log1p, features)).alias("features"),
            F.bool_or(in_date_range(F.col("date"), start, end)).alias("bought_again"),
        )
        .filter(F.col("earlier_orders") > 0)
        .select(
            "customer_id", array_to_vector("features").alias("features"), "bought_again"
        )
    )
