"""Queries on the key request log: validation, entitlement and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import clusters, devices, entitlement
from poolsight.operators.activity import build_event_masks, get_key_events
from poolsight.operators.quality import count_undated_rows
from poolsight.plans.quality import log_undated_counts
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.tables import TableFolder


def _load_requests_and_subscriptions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return tables["key_requests"], tables["subscriptions"]


def clean_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated requests in the study period and log how many rows have no valid date."""
    requests = TableFolder(spark, data_dir)["key_requests"]
    log_undated_counts(count_undated_rows({"key_requests": requests}))
    return entitlement.clean_requests(requests, settings.study, settings.rules)


def entitled_requesters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return request dates in the study period for customers who were ever entitled to keys."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    return entitlement.get_entitled_requesters(
        requests, subscriptions, settings.study, settings.rules
    )


def rejected_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests that fail validation in the study period, by date and rejection reason."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    return entitlement.summarize_rejected_requests(
        requests, subscriptions, settings.study, settings.rules
    )


def ghost_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts that request keys but were never entitled, such as test accounts."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    return entitlement.find_unentitled_accounts(requests, subscriptions, settings.rules)


def entitled_asof(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each request date in the history period to the latest subscription as of that date."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    return entitlement.join_subscriptions_asof(
        requests, subscriptions, settings.history, settings.rules
    )


def entitlement_overcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily demand over the history period under increasingly strict entitlement checks."""
    tables = TableFolder(spark, data_dir)
    period, rules = settings.history, settings.rules
    unchecked_masks = build_event_masks(get_key_events(tables, period, rules))
    return entitlement.compute_entitlement_overcount(
        unchecked_masks, tables["subscriptions"], period, rules
    )


def daily_device_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct devices and customers with entitled requests per day in the study period."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    masks = devices.build_device_masks(
        requests, subscriptions, settings.study, settings.rules
    )
    return devices.compute_daily_device_demand(masks)


def idle_key_reclaim(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the devices that hold a key, flagging idle ones whose key can be reclaimed."""
    requests, subscriptions = _load_requests_and_subscriptions(spark, data_dir)
    masks = devices.build_device_masks(
        requests, subscriptions, settings.history, settings.rules
    )
    return devices.flag_idle_devices(masks, settings.history, settings.rules.idle_days)


def account_device_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts linked by shared devices, where customer and key counts can diverge."""
    tables = TableFolder(spark, data_dir)
    return clusters.account_device_clusters(tables["key_requests"], settings.rules)
