"""Queries that analyze all locked titles together, with one time series per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import clipping, forecast, outliers, statistics, trends
from poolsight.operators.demand import DEMAND_COL
from poolsight.plans.series import load_title_series
from poolsight.settings import DEFAULTS, Settings

TITLE_KEY_COLS = ("content_id",)


def title_demand_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute demand summary statistics and pool sizing per title over the history period."""
    daily = load_title_series(spark, data_dir, settings, settings.history)
    return statistics.summarize_series(daily, settings.sizing, by=TITLE_KEY_COLS)


def title_rolling_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing averages of each title's demand over 7 and 14 calendar days."""
    daily = load_title_series(spark, data_dir, settings, settings.history)
    return trends.compute_gap_filled_average(daily, settings.history, by=TITLE_KEY_COLS)


def title_outlier_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each title's outlier days in the study period, using per-title fences."""
    daily = load_title_series(spark, data_dir, settings, settings.study)
    flags = outliers.flag_outliers(daily, settings.sizing, by=TITLE_KEY_COLS)
    return outliers.filter_outlier_days(flags).select(
        *TITLE_KEY_COLS, "date", DEMAND_COL, *outliers.FLAG_COLS
    )


def title_clipped_ceiling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each title's demand ceiling in the study period, excluding spikes such as premieres."""
    daily = load_title_series(spark, data_dir, settings, settings.study)
    return clipping.clipped_ceiling(daily, settings.sizing, by=TITLE_KEY_COLS)


def title_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the week after the history period for each title with an identified viewer."""
    daily = load_title_series(spark, data_dir, settings, settings.history)
    return forecast.forecast_demand(
        daily.filter(f"{DEMAND_COL} > 0"), settings.history, by=TITLE_KEY_COLS
    )
