"""Customer value (RFM) and monthly cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.operators.repeats import count_repeats
from tillhouse.operators.windows import group_sum, running_sum, range_partitioned_window
from tillhouse.plans.sales import sum_amounts, month_end
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import materialize


def purchase_summaries(lines: DataFrame) -> DataFrame:
    """Return each customer's first and last order date, order count and total amount."""
    return lines.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
    )


def rfm_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Return purchase summaries with recency, frequency and spend scores from 1 to ``levels``.

    Each score is based on the share of customers with a strictly lower value, so ties get the same
    score. Only distinct values are ranked, using a single sort for all three measures.
    """
    summaries = materialize(purchase_summaries(lines))
    measures = {
        "recency_score": F.unix_date("last_date").cast(MONEY_TOTAL),
        "frequency_score": F.col("order_count").cast(MONEY_TOTAL),
        "spend_score": F.col("total_amount"),
    }
    values = summaries.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    customer_count = F.col("holders")
    scores = range_partitioned_window(
        count_repeats(values, "holders"),
        ["measure"],
        ["value"],
        up_to=running_sum(customer_count),
        everyone=group_sum(customer_count),
    ).withColumn(
        "score", F.expr(f"CAST(1 + {levels:d} * (up_to - holders) DIV everyone AS INT)")
    )
    scores = materialize(scores.select("measure", "value", "score"))
    for index, (name, value) in enumerate(measures.items()):
        lookup = scores.filter(F.col("measure") == index).select(
            "value", F.col("score").alias(name)
        )
        summaries = (
            summaries.withColumn("value", value).join(lookup, "value").drop("value")
        )
    return summaries


def cohorts(lines: DataFrame) -> DataFrame:
    """Return monthly active customers and sales for each cohort, by month of first purchase."""
    monthly_sales = materialize(sum_amounts(lines, "customer_id", month_end()))
    first_months = monthly_sales.groupBy("customer_id").agg(
        F.min("month_end").alias("cohort_month_end")
    )
    cohort_age = month_number(F.col("month_end")) - month_number(
        F.col("cohort_month_end")
    )
    activity = (
        monthly_sales.join(first_months, "customer_id")
        .groupBy("cohort_month_end", cohort_age.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month_end"))
    return activity.select(
        "cohort_month_end",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "total_amount",
    )
