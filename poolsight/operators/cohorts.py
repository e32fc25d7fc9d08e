"""Cohort analysis of subscribers, grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from poolsight.functions.days import month_start
from poolsight.functions.masks import explode_mask
from poolsight.operators.activity import filter_entitling_subscriptions
from poolsight.settings import RULES, Period, Rules

_COHORT_KEYS = ["cohort_month", "month_start"]


def subscriber_cohort_demand(
    masks: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return buyers and key demand per cohort and month of the period, from the cohort month on.

    A customer's cohort is the month of their earliest entitling purchase, even if that precedes
    the period.
    """
    members = (
        filter_entitling_subscriptions(subscriptions, rules)
        .filter("subscribed_on IS NOT NULL")
        .selectExpr("customer_id", "trunc(subscribed_on, 'month') AS month")
        .groupBy("customer_id")
        .agg(
            expr("min(month) AS cohort_month"), expr("collect_set(month) AS bought_in")
        )
    )
    usage = _aggregate_cohort_usage(
        masks.join(members.select("customer_id", "cohort_month"), "customer_id")
    )
    return (
        _aggregate_cohort_purchases(members, period)
        .join(usage, _COHORT_KEYS, "left")
        .fillna(0)
    )


def _aggregate_cohort_purchases(members: DataFrame, period: Period) -> DataFrame:
    """Return each cohort's monthly buyer count and its size, which is the first month's count."""
    first_month, last_month = (
        f"DATE'{day.replace(day=1)}'" for day in (period.start, period.end)
    )
    return (
        members.select("cohort_month", explode("bought_in").alias("month"))
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(expr("map_from_entries(collect_list(struct(month, count))) AS buyers_in"))
        .filter(f"cohort_month <= {last_month}")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(int(months_between({first_month}, cohort_month)), 0), "
            f"int(months_between({last_month}, cohort_month)))) AS months_since",
        )
        .selectExpr("*", "add_months(cohort_month, months_since) AS month_start")
        .selectExpr(
            *_COHORT_KEYS,
            "months_since",
            "buyers_in[cohort_month] AS cohort_size",
            "try_element_at(buyers_in, month_start) AS buyers",
        )
    )


def _aggregate_cohort_usage(masks: DataFrame) -> DataFrame:
    """Return monthly key usage per cohort, counting users on their first active day each month."""
    return (
        explode_mask(masks)
        .select("customer_id", "cohort_month", "date", month_start())
        .selectExpr(
            "*", "min(date) OVER (PARTITION BY customer_id, month_start) AS first_use"
        )
        .groupBy(*_COHORT_KEYS, "date")
        .agg(expr("count(*) AS keys"), expr("count_if(date = first_use) AS first_uses"))
        .groupBy(*_COHORT_KEYS)
        .agg(
            expr("sum(first_uses) AS key_users"),
            expr("sum(keys) AS key_days"),
            expr("max(keys) AS peak_keys"),
        )
    )
