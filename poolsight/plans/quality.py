"""Data quality checks for the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import quality
from poolsight.operators.activity import get_key_events
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import INPUT_TABLES, LOGS, VIEW_LOGS
from poolsight.sources.tables import TableFolder, select_tables

log = logging.getLogger(__name__)


def log_undated_counts(counts: DataFrame) -> None:
    """Log the result of `count_undated_rows`. These rows are dropped, so many imply an undercount."""
    for table_name, row_count in counts.collect():
        level = logging.WARNING if row_count else logging.INFO
        log.log(
            level,
            "%s: %d rows have no readable day and are left out",
            table_name,
            row_count,
        )


def table_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows in each input table for reconciliation with the source."""
    return quality.table_row_counts(
        select_tables(TableFolder(spark, data_dir), INPUT_TABLES)
    )


def flag_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution of `is_locked` in the catalog. Only locked titles need a key."""
    return quality.flag_share(TableFolder(spark, data_dir)["titles"])


def log_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the raw request log: date range and distinct day, customer and device counts."""
    return quality.log_profile(TableFolder(spark, data_dir)["key_requests"])


def null_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls in every input column."""
    return quality.count_nulls(
        select_tables(TableFolder(spark, data_dir), INPUT_TABLES)
    )


def date_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each log's date coverage of the study period, since gaps look like low demand."""
    return quality.compute_date_coverage(
        select_tables(TableFolder(spark, data_dir), LOGS), settings.study
    )


def devices_per_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute devices per customer, to check that customer count is a good proxy for device count."""
    tables = TableFolder(spark, data_dir)
    return quality.compute_devices_per_customer(tables["key_requests"], settings.rules)


def duplicate_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count duplicate rows in each input table."""
    return quality.count_duplicates(
        select_tables(TableFolder(spark, data_dir), INPUT_TABLES)
    )


def view_catalog_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all views by the outcome of joining them to the title catalog."""
    tables = TableFolder(spark, data_dir)
    return quality.audit_catalog_join(
        select_tables(tables, VIEW_LOGS), tables["titles"], settings.rules
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the ingestion lag of demand data, to decide when a daily count is final."""
    tables = TableFolder(spark, data_dir)
    events = get_key_events(tables, settings.history, settings.rules)
    return quality.profile_late_arrivals(
        events, tables["subscriptions"], settings.rules
    )
