"""Allocate the key budget to the titles and requests that drive demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from poolsight.functions.days import month_start
from poolsight.functions.numbers import percent


def key_budget_allocation(activity: DataFrame) -> DataFrame:
    """Compute total customer-days, exclusive customer-days and key share per month and cause.

    A customer-day needs one key, split equally among its causes: each locked title viewed, plus all
    requests grouped under a null `content_id`. Rows are deduplicated first, so even the busiest
    customer-day has only one row per title.
    """
    # Each customer-day's shares sum to 1, so the monthly total is an integer.
    total_customer_days = (
        "round(sum(allocated_key_days) OVER (PARTITION BY month_start))"
    )
    return (
        activity.filter("customer_id IS NOT NULL")
        .select("customer_id", "date", "content_id")
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY customer_id, date) AS causes")
        .groupBy(month_start(), "content_id")
        .agg(
            expr("count(*) AS customer_days"),
            expr("count_if(causes = 1) AS sole_days"),
            expr("sum(1D / causes) AS allocated_key_days"),
        )
        .withColumn("budget_pct", percent("allocated_key_days", total_customer_days))
    )
