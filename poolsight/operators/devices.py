"""Demand assuming one key per device. Only the request log has device IDs; they match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from poolsight.functions.masks import aggregate_day_masks, explode_mask
from poolsight.operators.activity import (
    get_customer_requests,
    is_real_customer,
    filter_to_subscribers,
)
from poolsight.settings import RULES, SIZING, Period, Rules, Sizing


def build_device_masks(
    requests: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Build masks of the days on which each subscriber requested a key from each device."""
    masks = aggregate_day_masks(
        get_customer_requests(requests, period, rules), "customer_id", "device_id"
    )
    return filter_to_subscribers(masks, subscriptions, rules)


def compute_daily_device_demand(masks: DataFrame) -> DataFrame:
    """Count distinct devices and customers per day from the output of `build_device_masks`."""
    grouped_masks = masks.groupingSets(
        [["device_id", "block"], ["customer_id", "block"]],
        "device_id",
        "customer_id",
        "block",
    ).agg(expr("bit_or(days) AS days"))
    return (
        explode_mask(grouped_masks)
        .groupBy("date")
        .agg(
            expr("count(device_id) AS devices"), expr("count(customer_id) AS customers")
        )
    )


def flag_idle_devices(
    masks: DataFrame, period: Period, idle_threshold_days: int = 30
) -> DataFrame:
    """Return devices with a key, flagging those idle at least `idle_threshold_days` at period end."""
    idle_days = f"datediff(DATE'{period.end}', last_day) AS idle_days"
    first_day = expr("min(first_day) AS first_day")
    last_use = expr("min(use) AS use")
    return (
        masks.filter("device_id IS NOT NULL")
        .selectExpr("*", f"struct({idle_days}, customer_id, last_day) AS use")
        .groupBy("device_id", "block")
        .agg(first_day, last_use, expr("bit_or(days) AS days"))
        .groupBy("device_id")
        .agg(first_day, last_use, expr("sum(bit_count(days)) AS active_days"))
        .selectExpr(
            "device_id",
            "first_day",
            "use.last_day",
            "active_days",
            "use.customer_id AS last_customer_id",
            "use.idle_days",
            f"use.idle_days >= {idle_threshold_days} AS reclaim",
        )
    )


def build_load_day_masks(requests: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Build masks of request load dates per real customer and non-null device ID."""
    valid_requests = requests.filter(is_real_customer(rules)).filter(
        "device_id IS NOT NULL"
    )
    return aggregate_day_masks(
        valid_requests.withColumn("date", col("loaded_on")), "customer_id", "device_id"
    )


def find_unregistered_devices(masks: DataFrame, registry: DataFrame) -> DataFrame:
    """Return devices that have no key yet, with the date of their first request as `loaded_on`.

    Fails if a request predates its device's registration, which means files arrived out of order.
    """
    error_message = (
        "concat('a request of ', first_day, ' came after one of ', loaded_on)"
    )
    return (
        masks.groupBy("device_id")
        .agg(expr("min(first_day) AS first_day"))
        .join(registry, "device_id", "left")
        .filter(
            f"IF(first_day < loaded_on, raise_error({error_message}), loaded_on IS NULL)"
        )
        .selectExpr("device_id", "first_day AS loaded_on")
    )


def add_issued_key_totals(
    daily_new_keys: DataFrame, sizing: Sizing = SIZING
) -> DataFrame:
    """Add the running total of `new_keys` by load date and the number of keys left in the pool."""
    running_totals = daily_new_keys.selectExpr(
        "*", "sum(new_keys) OVER (ORDER BY loaded_on) AS keys_issued"
    )
    return running_totals.selectExpr("*", f"{sizing.held} - keys_issued AS keys_left")
