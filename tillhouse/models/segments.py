"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import purchase_summaries
from tillhouse.session import materialize


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means and return their RFM metrics and ``segment``.

    Order count and spend are log-transformed so that a few large accounts do not form their own
    clusters. All three features are standardized to have equal weight.
    """
    summaries = materialize(purchase_summaries(lines))
    last_purchase_day = F.unix_date("last_date")
    features = [
        -last_purchase_day,
        F.log("order_count"),
        F.log1p(F.greatest("total_amount", F.lit(0))),
    ]
    reference_day, means, stddevs = summaries.agg(
        F.max(last_purchase_day),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    scaled_features = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    customers = summaries.select(
        "customer_id",
        (F.lit(reference_day).cast("int") - last_purchase_day).alias("recency_days"),
        "order_count",
        "total_amount",
        array_to_vector(F.array(*scaled_features)).alias("features"),
    )
    if not any(stddevs):
        return customers.drop("features").withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01
    )
    return kmeans.fit(customers).transform(customers).drop("features")
