"""Descriptive queries on daily demand: summary statistics, seasonality and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import statistics, trends
from poolsight.plans.series import load_history_series, load_study_series
from poolsight.settings import DEFAULTS, Settings


def demand_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of demand statistics for the study period, without persisting anything."""
    return statistics.demand_summary(
        load_study_series(spark, data_dir, settings), settings.sizing
    )


def weekday_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate study-period demand by day of week."""
    return statistics.weekday_profile(load_study_series(spark, data_dir, settings))


def monthly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate study-period demand by month, including the month-over-month change."""
    return trends.monthly_trend(load_study_series(spark, data_dir, settings))


def day_type_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate study-period demand by day type (weekend or weekday)."""
    return statistics.day_type_split(load_study_series(spark, data_dir, settings))


def rolling_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing 7-day and 14-day demand averages to smooth out weekly seasonality."""
    return trends.rolling_average(load_study_series(spark, data_dir, settings))


def period_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare study-period demand before the cutoff date with demand on or after it."""
    daily_df = load_study_series(spark, data_dir, settings)
    return statistics.period_comparison(
        daily_df, settings.cutoff, settings.cutoff_labels
    )


def weekend_premium(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the uplift in average weekend demand over the Monday-to-Thursday baseline."""
    return statistics.weekend_premium(load_study_series(spark, data_dir, settings))


def peak_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top five days of the study period by demand."""
    return statistics.peak_day(load_study_series(spark, data_dir, settings))


def relative_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the minimum, maximum and coefficient of variation of study-period demand."""
    return statistics.relative_spread(load_study_series(spark, data_dir, settings))


def seasonal_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly safe ceilings over the history period to budget for annual seasonality."""
    return trends.seasonal_cycle(
        load_history_series(spark, data_dir, settings), settings.sizing
    )
