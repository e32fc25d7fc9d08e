"""Jobs that materialize the daily demand series and build every report from that table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import capacity, outliers, statistics, trends
from poolsight.operators.activity import build_activity_masks
from poolsight.operators.demand import compute_daily_demand, to_single_partition
from poolsight.operators.quality import count_undated_rows
from poolsight.plans.quality import log_undated_counts
from poolsight.session import run_concurrently
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import LOGS
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder, Tables, select_tables

SERIES_TABLE = "daily_key_demand"
SERIES_VIEW = "daily_demand"
UNDATED_TABLE = "undated_row_counts"

ReportBuilder = Callable[[DataFrame, Settings], dict[str, DataFrame]]


def materialize_daily(daily: DataFrame, store: Store) -> DataFrame:
    """Overwrite the stored daily series, register it as a temp view and return it."""
    stored_df = store.save(SERIES_TABLE, daily.orderBy("date"))
    stored_df.createOrReplaceTempView(SERIES_VIEW)
    return to_single_partition(stored_df)


def store_daily_demand(tables: Tables, settings: Settings, store: Store) -> DataFrame:
    """Compute and save daily demand for the study window, along with counts of undated rows."""
    daily = compute_daily_demand(
        build_activity_masks(tables, settings.study, settings.rules)
    )
    undated_counts_df = count_undated_rows(select_tables(tables, LOGS)).coalesce(1)
    steps = {
        "store": lambda: materialize_daily(daily, store),
        "check": lambda: log_undated_counts(
            store.save(UNDATED_TABLE, undated_counts_df)
        ),
    }
    return run_concurrently(store.spark, steps)["store"]


def descriptive_tables(daily: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Build the summary statistics and the weekday, monthly and weekend breakdowns."""
    return {
        "demand_summary": statistics.demand_summary(daily, settings.sizing),
        "weekday_profile": statistics.weekday_profile(daily),
        "monthly_trend": trends.monthly_trend(daily),
        "day_type_split": statistics.day_type_split(daily),
    }


def outlier_tables(daily: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Build the outlier report and its summary from the same outlier flags."""
    flags_df = outliers.flag_outliers(daily, settings.sizing)
    return {
        "outlier_report": outliers.outlier_report(flags_df),
        "outlier_summary": outliers.outlier_summary(flags_df),
    }


def budget_tables(daily: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Build the capacity summary and its supporting trend and peak-day tables."""
    return {
        "capacity_summary": capacity.capacity_summary(daily, settings.sizing),
        "rolling_average": trends.rolling_average(daily),
        "period_comparison": statistics.period_comparison(
            daily, settings.cutoff, settings.cutoff_labels
        ),
        "peak_day": statistics.peak_day(daily),
    }


def _run_report(
    report: ReportBuilder,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store: Store | None,
) -> dict[str, DataFrame]:
    store = store or Store(spark)
    daily = store_daily_demand(TableFolder(spark, data_dir), settings, store)
    return store.save_all(report(daily, settings))


def daily_key_demand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Compute and save the number of keys needed on each day of the study window (main job)."""
    stored_df = store_daily_demand(
        TableFolder(spark, data_dir), settings, store or Store(spark)
    )
    return stored_df.orderBy("date")


def descriptive_stats_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Report demand summary statistics and save the weekday, monthly and weekend breakdowns."""
    return _run_report(descriptive_tables, spark, data_dir, settings, store)[
        "demand_summary"
    ]


def outlier_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Report outlier days and whether both detection methods agree, and save a summary."""
    report_tables = _run_report(outlier_tables, spark, data_dir, settings, store)
    return to_single_partition(report_tables["outlier_report"]).orderBy("date")


def trend_and_budget_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Report excess key capacity and save the supporting trend tables."""
    return _run_report(budget_tables, spark, data_dir, settings, store)[
        "capacity_summary"
    ]
