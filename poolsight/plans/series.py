"""Loaders for the activity bitmasks and demand time series shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators.activity import build_activity_masks, union_view_logs
from poolsight.operators.demand import compute_daily_demand, compute_title_demand
from poolsight.settings import Period, Settings
from poolsight.sources.tables import TableFolder


def load_study_masks(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return bitmasks of each customer's active days in the study period."""
    return build_activity_masks(
        TableFolder(spark, data_dir), settings.study, settings.rules
    )


def load_history_masks(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return bitmasks of each customer's active days in the history period."""
    return build_activity_masks(
        TableFolder(spark, data_dir), settings.history, settings.rules
    )


def load_study_series(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return daily demand for the study period."""
    return compute_daily_demand(load_study_masks(spark, data_dir, settings))


def load_history_series(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return daily demand for the history period."""
    return compute_daily_demand(load_history_masks(spark, data_dir, settings))


def load_title_series(
    spark: SparkSession, data_dir: str, settings: Settings, period: Period
) -> DataFrame:
    """Return daily demand per locked title for the given period."""
    tables = TableFolder(spark, data_dir)
    return compute_title_demand(
        union_view_logs(tables, period), tables["titles"], settings.rules
    )
