"""Customer key usage over time: usage frequency, key retention and monthly churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from poolsight.functions.days import build_calendar, month_start, fill_missing_days
from poolsight.functions.masks import BLOCK_DAYS, explode_block_days, explode_mask
from poolsight.functions.numbers import percent
from poolsight.settings import Period

RETENTION_DAYS = (1, 7, 30)


def rolling_activity_masks(masks: DataFrame, window_days: int) -> DataFrame:
    """Return one row per known customer and `date` with activity in the trailing `window_days`.

    `recent` is a bitmask of that window: its highest bit is the date itself, and each lower bit is
    one day earlier.
    """
    if not 1 <= window_days <= BLOCK_DAYS:
        raise ValueError(f"span must be 1 to {BLOCK_DAYS} days, not {window_days}")
    with_previous = (
        masks.filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id", "days", "posexplode(array(block, block + 1)) AS (age, block)"
        )
        .groupBy("customer_id", "block")
        .agg(
            expr("bit_or(IF(age = 0, days, 0L)) AS days"),
            expr("bit_or(IF(age = 1, days, 0L)) AS days_before"),
        )
    )
    last_64_days = "(days << (63 - slot)) | (days_before >>> 1 >>> slot)"
    recent_mask = f"({last_64_days}) >>> {BLOCK_DAYS - window_days} AS recent"
    return (
        explode_block_days(with_previous)
        .selectExpr("customer_id", "date", recent_mask)
        .filter("recent <> 0")
    )


def key_retention_demand(
    masks: DataFrame, period: Period, retention_days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return exact daily key counts if each use retains a key for N days, one column per N.

    The masks must start early enough to cover the lookback of the longest retention period.
    """
    window_days = max(retention_days)
    counts = [
        expr(f"count_if(recent >>> {window_days - days} <> 0) AS keys_{days}d")
        for days in retention_days
    ]
    return fill_missing_days(
        rolling_activity_masks(masks, window_days).groupBy("date").agg(*counts), period
    )


def subscriber_usage_frequency(masks: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return a histogram of subscribers by the number of days they needed a key, including 0."""
    usage = masks.groupBy("customer_id").agg(
        expr("sum(bit_count(days)) AS active_days")
    )
    histogram = (
        subscribers.join(usage, "customer_id", "left")
        .groupBy(expr("coalesce(active_days, 0) AS active_days"))
        .agg(expr("count(*) AS subscribers"))
    )
    total_subscribers = "sum(subscribers) OVER ()"
    return histogram.withColumns(
        {
            "pct": percent("subscribers", total_subscribers),
            "cumulative_pct": percent(
                "sum(subscribers) OVER (ORDER BY active_days)", total_subscribers
            ),
        }
    )


def monthly_customer_flow(masks: DataFrame, period: Period) -> DataFrame:
    """Count active, new, retained, returning and churned customers for each month of the period."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    monthly_counts = (
        explode_mask(masks.filter("customer_id IS NOT NULL"))
        .select("customer_id", month_start())
        .distinct()
        .withColumn("previous", lag("month_start").over(customer_window))
        .groupBy("month_start")
        .agg(
            expr("count(*) AS active_customers"),
            expr("count_if(previous IS NULL) AS new_customers"),
            expr(
                "count_if(previous = add_months(month_start, -1)) AS retained_customers"
            ),
        )
    )
    months = build_calendar(masks.sparkSession, period).select(month_start()).distinct()
    return (
        months.join(monthly_counts, "month_start", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "active_customers - new_customers - retained_customers AS returned_customers",
            "lag(active_customers, 1, 0) OVER (ORDER BY month_start) - retained_customers"
            " AS lost_customers",
        )
    )
