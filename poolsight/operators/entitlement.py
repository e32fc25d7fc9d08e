"""Validation of key requests against subscriptions, including point-in-time entitlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    count_if,
    explode,
    expr,
    isnull,
    last,
    sequence,
)

from poolsight.functions.days import with_event_date, is_in_period
from poolsight.functions.frames import allow_skew_join
from poolsight.functions.masks import (
    day_bit,
    day_block,
    aggregate_day_masks,
    mask_from_date,
    explode_mask,
)
from poolsight.operators.activity import (
    get_customer_requests,
    is_entitling_package,
    is_real_customer,
    filter_to_subscribers,
    get_subscribers,
)
from poolsight.operators.demand import count_customers_in_mask
from poolsight.settings import RULES, Period, Rules

ACCEPTED = "accepted"


def clean_requests(
    requests: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return real customers' requests in the period, deduplicated by customer, day and device."""
    masks = aggregate_day_masks(
        get_customer_requests(requests, period, rules), "customer_id", "device_id"
    )
    return explode_mask(masks).selectExpr(
        "customer_id", "date AS view_date", "device_id"
    )


def get_entitled_requesters(
    requests: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return the distinct request days of customers who have ever held an entitling package."""
    masks = aggregate_day_masks(
        get_customer_requests(requests, period, rules), "customer_id"
    )
    entitled = filter_to_subscribers(masks, subscriptions, rules)
    return explode_mask(entitled).selectExpr("customer_id", "date AS view_date")


def get_entitlement_status(subscriptions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per real customer with subscriptions; `entitled` is true if any is entitling."""
    by_customer = subscriptions.filter(is_real_customer(rules)).groupBy("customer_id")
    return by_customer.agg(
        (count_if(is_entitling_package(rules)) > 0).alias("entitled")
    )


def classify_request(rules: Rules) -> Column:
    """Return the rejection reason or `ACCEPTED` for rows left-joined to `get_entitlement_status`."""
    return expr(f"""CASE WHEN customer_id IS NULL THEN 'null_id'
                 WHEN customer_id = {rules.sentinel} THEN 'sentinel'
                 WHEN entitled IS NULL THEN 'no_subscription'
                 WHEN NOT entitled THEN 'other_service'
                 ELSE '{ACCEPTED}' END""")


def _get_rejected_rows(
    df: DataFrame, subscriptions: DataFrame, rules: Rules
) -> DataFrame:
    with_status = df.join(
        get_entitlement_status(subscriptions, rules), "customer_id", "left"
    )
    return with_status.withColumn("reason", classify_request(rules)).filter(
        f"reason <> '{ACCEPTED}'"
    )


def summarize_rejected_requests(
    requests: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Count the requests and customers rejected by validation, per day and reason."""
    request_counts = (
        with_event_date(requests, period).groupBy("customer_id", "date").count()
    )
    return (
        _get_rejected_rows(request_counts, subscriptions, rules)
        .groupBy("date", "reason")
        .agg(expr("sum(count) AS requests"), expr("count(customer_id) AS customers"))
    )


def find_unentitled_accounts(
    requests: DataFrame, subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return activity metrics for customers who requested keys but were never entitled to them."""
    accounts = (
        get_customer_requests(requests, None, rules)
        .groupBy("customer_id", "device_id", "date")
        .count()
        .join(
            allow_skew_join(get_subscribers(subscriptions, rules)),
            "customer_id",
            "left_anti",
        )
        .groupBy("customer_id")
        .agg(
            expr("sum(count) AS requests"),
            expr("count(DISTINCT device_id) AS devices"),
            expr("count(DISTINCT date) AS active_days"),
            expr("min(date) AS first_day"),
            expr("max(date) AS last_day"),
        )
    )
    return _get_rejected_rows(accounts, subscriptions, rules).select(
        "customer_id",
        "reason",
        "requests",
        "devices",
        "active_days",
        "first_day",
        "last_day",
    )


def join_subscriptions_asof(
    requests: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Join each request day to the latest entitling subscription that started on or before it.

    Unmatched days are dropped. Requests and subscriptions are unioned into one timeline per
    customer, with at most two rows per day, so the as-of join is a forward fill over a window
    rather than a many-to-many join of requests and renewals.
    """
    request_masks = aggregate_day_masks(
        get_customer_requests(requests, period, rules), "customer_id"
    )
    subscription_starts = (
        subscriptions.filter(is_entitling_package(rules))
        .filter(f"subscribed_on <= DATE'{period.end}'")
        .groupBy("customer_id", "subscribed_on")
        .agg(expr("min(service_id) AS service_id"))
        .withColumns(
            {"block": day_block("subscribed_on"), "days": day_bit("subscribed_on")}
        )
    )
    # Repartition by customer before exploding the masks to keep the shuffle small.
    timeline = request_masks.unionByName(
        subscription_starts, allowMissingColumns=True
    ).repartition("customer_id")
    customer_window = Window.partitionBy("customer_id").orderBy("date", "requested")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled_cols = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("subscribed_on", "service_id")
    }
    return (
        explode_mask(timeline)
        .withColumn("requested", isnull("subscribed_on"))
        .withColumns(forward_filled_cols)
        .filter("requested AND subscribed_on IS NOT NULL")
        .selectExpr(
            "customer_id",
            "date AS view_date",
            "subscribed_on",
            "service_id",
            f"datediff(date, subscribed_on) < {rules.term_days} AS within_term",
        )
    )


def build_subscription_term_masks(
    subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Build the `in_term` mask of days with an active entitling term, per known customer and block.

    Only terms that overlap the period are included, but they are not clipped to it.
    """
    last_day = f"date_add(subscribed_on, {rules.term_days - 1})"
    blocks = sequence(day_block("subscribed_on"), day_block(last_day))
    term_mask = mask_from_date("subscribed_on").bitwiseXOR(
        mask_from_date(f"date_add({last_day}, 1)")
    )
    return (
        subscriptions.filter(is_entitling_package(rules))
        .filter("customer_id IS NOT NULL")
        .filter(
            is_in_period(period.extended_back(rules.term_days - 1), "subscribed_on")
        )
        .withColumn("block", explode(blocks))
        .groupBy("customer_id", "block")
        .agg(bit_or(term_mask).alias("in_term"))
    )


def compute_entitlement_overcount(
    masks: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Compute daily demand under four increasingly strict entitlement checks on requests.

    The checks are: none, ever subscribed, subscription started, and subscription within its term.
    `masks` is the unvalidated output of `build_event_masks`.
    """
    first_subscriptions = (
        subscriptions.filter(is_entitling_package(rules))
        .groupBy("customer_id")
        .agg(expr("min(subscribed_on) AS first_day"), expr("true AS subscribed"))
    )
    accepted_masks = {
        "keys_unchecked": "key_requests",
        "keys_ever": "IF(subscribed, key_requests, 0L)",
        "keys_started": "key_requests & started",
        "keys_active": "key_requests & coalesce(in_term, 0L)",
    }
    counts = [
        count_customers_in_mask(f"views_a | views_b | ({mask})").alias(name)
        for name, mask in accepted_masks.items()
    ]
    customer_masks = (
        masks.join(
            build_subscription_term_masks(subscriptions, period, rules),
            ["customer_id", "block"],
            "left",
        )
        .join(first_subscriptions, "customer_id", "left")
        .withColumn("started", mask_from_date("first_day"))
    )
    return (
        explode_mask(customer_masks, "views_a | views_b | key_requests")
        .groupBy("date")
        .agg(*counts)
    )
