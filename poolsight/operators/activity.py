"""Derive activity from raw logs: the rows that show a customer needing a key.

Activity is a view of a locked title on either platform, or a key request by a real customer who
has ever held an entitling subscription. Views do not require a subscription, and views by
signed-out or unknown viewers are kept.

None of these joins use a broadcast hint. Spark broadcasts a side that it measures to be small, and
otherwise shuffles rows that are either pre-aggregated per customer or eligible for skew splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from poolsight.functions.days import with_event_date
from poolsight.functions.frames import allow_skew_join, union_with_label
from poolsight.functions.masks import blocks_in_period, with_day_bit
from poolsight.settings import RULES, Period, Rules
from poolsight.sources.schemas import LOGS, REQUEST_LOG, VIEW_LOGS
from poolsight.sources.tables import Tables


def is_real_customer(rules: Rules) -> Column:
    """Check whether `customer_id` is neither null nor the sentinel."""
    return expr(f"customer_id <> {rules.sentinel}")


def is_entitling_package(rules: Rules) -> Column:
    """Check whether `service_id` is a package that entitles its subscribers to keys."""
    return expr(f"service_id IN ({', '.join(map(str, rules.service_ids))})")


def is_locked(rules: Rules) -> Column:
    """Check whether a catalog row marks its title as requiring a key."""
    return expr(f"is_locked = {rules.locked_value}")


def filter_entitling_subscriptions(
    subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Filter subscriptions to real customers and entitling packages."""
    return subscriptions.filter(is_entitling_package(rules) & is_real_customer(rules))


def get_package_holders(subscriptions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per real customer and entitling package that they have ever held."""
    return (
        filter_entitling_subscriptions(subscriptions, rules)
        .selectExpr("customer_id", "service_id")
        .distinct()
    )


def get_subscribers(subscriptions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per real customer who has ever held an entitling package."""
    return (
        filter_entitling_subscriptions(subscriptions, rules)
        .selectExpr("customer_id")
        .distinct()
    )


def filter_to_subscribers(
    df: DataFrame, subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Keep rows of customers who have ever held an entitling package. Tolerates customer skew."""
    return df.join(
        allow_skew_join(get_subscribers(subscriptions, rules)),
        "customer_id",
        "left_semi",
    )


def with_subscribed_flag(
    df: DataFrame, subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add `subscribed`: true for subscribers, otherwise null. Assumes few rows per customer."""
    subscribers = get_subscribers(subscriptions, rules).selectExpr(
        "*", "true AS subscribed"
    )
    return df.join(subscribers, "customer_id", "left")


def filter_to_locked_titles(
    views: DataFrame, titles: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Keep views of titles that any catalog row marks as locked."""
    return views.join(titles.filter(is_locked(rules)), "content_id", "left_semi")


def union_view_logs(tables: Tables, period: Period | None = None) -> DataFrame:
    """Union both view logs, adding each row's `date` and the log name as `source`."""
    return with_event_date(
        union_with_label({name: tables[name] for name in VIEW_LOGS}, "source"), period
    )


def get_locked_views(
    tables: Tables, period: Period | None, rules: Rules = RULES
) -> DataFrame:
    """Return the views of locked titles from both view logs."""
    return filter_to_locked_titles(
        union_view_logs(tables, period), tables["titles"], rules
    )


def get_customer_requests(
    requests: DataFrame, period: Period | None, rules: Rules = RULES
) -> DataFrame:
    """Return the key requests of real customers, subscribed or not, with a `date` column."""
    return with_event_date(requests.filter(is_real_customer(rules)), period)


def get_key_events(
    tables: Tables, period: Period | None, rules: Rules = RULES
) -> DataFrame:
    """Union locked views and customer requests, without checking subscriptions.

    The logs may be streaming DataFrames.
    """
    requests = get_customer_requests(tables[REQUEST_LOG], period, rules)
    return get_locked_views(tables, period, rules).unionByName(
        union_with_label({REQUEST_LOG: requests}, "source"), allowMissingColumns=True
    )


def build_event_masks(
    events: DataFrame, by: Sequence[str] = (), extra_aggs: Iterable[Column] = ()
) -> DataFrame:
    """Aggregate to one row per customer and block, with a day bitmask column named after each log.

    `extra_aggs` are additional aggregates to compute in the same pass.
    """
    masks = [expr(f"bit_or(IF(source = '{log}', bit, 0L)) AS {log}") for log in LOGS]
    return (
        with_day_bit(events)
        .groupBy(*by, "customer_id", "block")
        .agg(*masks, *extra_aggs)
    )


def apply_entitlements(
    masks: DataFrame, subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Clear the request bitmask of non-subscribers, and merge the per-log bitmasks into `days`."""
    return _merge_log_masks(with_subscribed_flag(masks, subscriptions, rules))


def _merge_log_masks(masks: DataFrame) -> DataFrame:
    return (
        masks.withColumn(REQUEST_LOG, expr(f"IF(subscribed, {REQUEST_LOG}, 0L)"))
        .selectExpr("* EXCEPT (subscribed)", f"{' | '.join(LOGS)} AS days")
        .filter("days <> 0")
    )


def build_activity_masks(
    tables: Tables, period: Period, rules: Rules = RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Build bitmasks of the days each customer needed a key, in one scan and shuffle of the logs.

    Returns one row per `by` key, customer and block, with the masks `views_a`, `views_b`,
    `key_requests` and their union `days`. Anonymous views are grouped under a null `customer_id`.
    """
    masks = build_event_masks(get_key_events(tables, period, rules), by)
    blocks = blocks_in_period(period)
    # Replicate subscribers per block so that, if too large to broadcast, they can be shuffled to
    # match the masks' partitioning.
    subscriber_blocks = get_subscribers(tables["subscriptions"], rules).selectExpr(
        "*",
        f"explode(sequence({blocks[0]}, {blocks[-1]})) AS block",
        "true AS subscribed",
    )
    return _merge_log_masks(
        masks.join(subscriber_blocks, ["customer_id", "block"], "left")
    )


def get_activity_rows(
    tables: Tables, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return `source`, `customer_id`, `date` and any `content_id` for each activity row in the logs."""
    columns = ("source", "customer_id", "date")
    requests = get_customer_requests(tables[REQUEST_LOG], period, rules)
    entitled_requests = filter_to_subscribers(requests, tables["subscriptions"], rules)
    views = get_locked_views(tables, period, rules).selectExpr(*columns, "content_id")
    labeled_requests = union_with_label(
        {REQUEST_LOG: entitled_requests}, "source"
    ).selectExpr(*columns)
    return views.unionByName(labeled_requests, allowMissingColumns=True)
