"""Approximate queries that trade some accuracy for lower cost on very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import sketches
from poolsight.operators.activity import get_activity_rows, get_key_events
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import LOGS
from poolsight.sources.tables import TableFolder, select_tables


def approx_daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily demand over the history period without shuffling the view logs."""
    activity = get_activity_rows(
        TableFolder(spark, data_dir), settings.history, settings.rules
    )
    return sketches.estimate_daily_demand(activity)


def approx_log_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute an approximate monthly profile of the raw, unfiltered logs."""
    return sketches.estimate_log_profile(
        select_tables(TableFolder(spark, data_dir), LOGS)
    )


def approx_usage_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly usage quartiles and the threshold for suspected shared or bot accounts."""
    tables = TableFolder(spark, data_dir)
    rules = settings.rules
    events = get_key_events(tables, settings.history, rules)
    return sketches.estimate_usage_quartiles(
        events, tables["subscriptions"], rules, settings.sizing
    )
