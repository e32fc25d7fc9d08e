"""Queries for outlier detection and root cause analysis on daily demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import events, outliers
from poolsight.plans.series import (
    load_history_series,
    load_study_series,
    load_title_series,
)
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.tables import TableFolder


def outlier_fences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute outlier fences for the study period, using discrete and interpolated quartiles."""
    return outliers.outlier_fences(
        load_study_series(spark, data_dir, settings), settings.sizing
    )


def outlier_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each day in the study period as high, low or normal by the sigma and IQR methods."""
    return outliers.flag_outliers(
        load_study_series(spark, data_dir, settings), settings.sizing
    )


def outlier_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count outlier days in the study period, grouped by sigma and IQR flag."""
    return outliers.outlier_summary(outlier_flags(spark, data_dir, settings))


def outlier_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Annotate each outlier day with the calendar events that overlap it."""
    calendar = TableFolder(spark, data_dir)["event_calendar"]
    flags = outlier_flags(spark, data_dir, settings)
    return events.annotate_outliers_with_events(flags, calendar, settings.study)


def outlier_day_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten locked titles by excess viewers for each high outlier day."""
    title_daily = load_title_series(spark, data_dir, settings, settings.study)
    return outliers.find_outlier_drivers(
        outlier_flags(spark, data_dir, settings), title_daily
    )


def weekday_adjusted_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outliers in the study period using each day's residual from its weekday mean."""
    daily = load_study_series(spark, data_dir, settings)
    return outliers.weekday_adjusted_outliers(daily, settings.sizing)


def event_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the demand uplift of each calendar event, to check whether the buffer covers it."""
    calendar = TableFolder(spark, data_dir)["event_calendar"]
    daily = load_history_series(spark, data_dir, settings)
    return events.compute_event_uplift(daily, calendar, settings.history)
