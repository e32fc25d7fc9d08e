"""Queries for daily key demand by customer and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import cohorts, cube, customers, demand
from poolsight.operators.activity import union_view_logs, get_subscribers
from poolsight.plans.series import (
    load_history_masks,
    load_study_masks,
    load_study_series,
)
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.tables import TableFolder


def locked_viewers_a(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer-days with a locked-title view on platform A in the study period."""
    tables = TableFolder(spark, data_dir)
    views = tables["views_a"]
    titles = tables["titles"]
    return demand.get_locked_title_viewers(
        views, titles, settings.study, settings.rules
    )


def locked_viewers_b(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer-days with a locked-title view on platform B in the study period."""
    tables = TableFolder(spark, data_dir)
    views = tables["views_b"]
    titles = tables["titles"]
    return demand.get_locked_title_viewers(
        views, titles, settings.study, settings.rules
    )


def all_viewers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer-days that need a key in the study period, with a flag per source log."""
    return demand.get_active_customer_days(load_study_masks(spark, data_dir, settings))


def daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the keys needed per day in the study period, without persisting the result."""
    return load_study_series(spark, data_dir, settings).orderBy("date")


def source_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the overlap between the three logs, showing why none can size the pool alone."""
    return demand.compute_source_overlap(load_study_masks(spark, data_dir, settings))


def demand_by_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each log's daily demand with the deduplicated total over the history period."""
    return demand.compute_demand_by_source(
        load_history_masks(spark, data_dir, settings)
    )


def demand_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate historical locked-title views into a cube by platform, content type and country."""
    tables = TableFolder(spark, data_dir)
    return cube.demand_cube(
        union_view_logs(tables), tables["titles"], settings.history, settings.rules
    )


def monthly_customer_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new, retained, returning and churned customers per month."""
    masks = load_history_masks(spark, data_dir, settings)
    return customers.monthly_customer_flow(masks, settings.history)


def subscriber_usage_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count subscribers by number of active days. Most rarely need a key, so a small pool suffices."""
    subscribers = get_subscribers(
        TableFolder(spark, data_dir)["subscriptions"], settings.rules
    )
    return customers.subscriber_usage_frequency(
        load_study_masks(spark, data_dir, settings), subscribers
    )


def subscriber_cohort_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track demand by monthly subscriber cohort to distinguish sustained growth from spikes."""
    subscriptions = TableFolder(spark, data_dir)["subscriptions"]
    masks = load_history_masks(spark, data_dir, settings)
    return cohorts.subscriber_cohort_demand(
        masks, subscriptions, settings.history, settings.rules
    )
