"""Queries that size the key pool and evaluate plans for reducing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import allocation, capacity, concurrency, customers
from poolsight.operators.activity import (
    build_activity_masks,
    get_activity_rows,
    union_view_logs,
    get_package_holders,
)
from poolsight.operators.demand import compute_package_demand
from poolsight.plans.series import load_history_series, load_study_series
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.tables import TableFolder


def capacity_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare study-period demand with the keys held in a single row, without writing any data."""
    return capacity.capacity_summary(
        load_study_series(spark, data_dir, settings), settings.sizing
    )


def capacity_recommendation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a rounded pool size for budgeting and report the resulting excess keys."""
    daily = load_study_series(spark, data_dir, settings)
    return capacity.capacity_recommendation(daily, settings.sizing)


def ceiling_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the study-period days covered by the upper sigma bound and by the safe ceiling."""
    return capacity.ceiling_coverage(
        load_study_series(spark, data_dir, settings), settings.sizing
    )


def drawdown_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each planned pool size would have met demand in the study period."""
    holding_plans = TableFolder(spark, data_dir)["holding_plans"]
    return capacity.drawdown_plan(
        load_study_series(spark, data_dir, settings), holding_plans
    )


def ceiling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the sizing rule against historical demand to identify shortfalls."""
    return capacity.ceiling_backtest(
        load_history_series(spark, data_dir, settings), settings.sizing
    )


def service_capacity_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Size a pool for each entitling package from its requests in the study period."""
    tables = TableFolder(spark, data_dir)
    requests = tables["key_requests"]
    subscriptions = tables["subscriptions"]
    daily = compute_package_demand(
        requests, subscriptions, settings.study, settings.rules
    )
    package_holders = get_package_holders(subscriptions, settings.rules)
    return capacity.service_capacity_summary(daily, package_holders, settings.sizing)


def peak_concurrent_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily peak concurrency: the pool size needed if keys are released when viewing ends."""
    tables = TableFolder(spark, data_dir)
    return concurrency.peak_concurrent_keys(
        union_view_logs(tables), tables["titles"], settings.history, settings.rules
    )


def key_retention_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the keys in use each day for retention periods of a day, a week and a month."""
    lookback_period = settings.history.extended_back(max(customers.RETENTION_DAYS) - 1)
    masks = build_activity_masks(
        TableFolder(spark, data_dir), lookback_period, settings.rules
    )
    return customers.key_retention_demand(masks, settings.history)


def key_budget_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each month's key budget across the titles and requests that drove the demand."""
    activity = get_activity_rows(
        TableFolder(spark, data_dir), settings.history, settings.rules
    )
    return allocation.key_budget_allocation(activity)
