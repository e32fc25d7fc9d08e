"""End-to-end analysis pipeline: load, validate, aggregate, report and summarize."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from poolsight.jobs import loading, reports
from poolsight.session import run_for_each_table
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import INPUT_TABLES
from poolsight.sources.store import Journal, Store
from poolsight.sources.tables import TableFolder

log = logging.getLogger(__name__)

JOB_NAME = "full_analysis_run"
REPORTS = (reports.descriptive_tables, reports.outlier_tables, reports.budget_tables)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Run every stage in order and return the executive summary.

    `settings` provides the date window, number of keys held and quota; `store` provides the
    namespace. Completed stages are recorded in the store, so an interrupted run resumes from the
    first incomplete stage.
    """
    store = store or Store(spark)
    store.pin(JOB_NAME, str(data_dir), settings)
    inputs = TableFolder(spark, data_dir)
    run_stages = partial(_run_stages, spark, Journal(store, JOB_NAME))

    loading.create_tables(store)
    run_stages(
        {
            f"load_{name}": partial(_load_input_table, store, inputs, name)
            for name in INPUT_TABLES
        }
    )
    run_stages(
        {
            "validate": lambda: loading.validate(
                store, loading.count_input_rows(inputs), settings
            )
        }
    )
    run_stages({"count": partial(_compute_daily_demand, store, settings)})
    daily_df = store.table(reports.SERIES_TABLE)
    run_stages(
        {
            f"report_{name}": partial(store.save, name, report_df)
            for build_reports in REPORTS
            for name, report_df in build_reports(daily_df, settings).items()
        }
    )
    return build_executive_summary(store)


def build_executive_summary(store: Store) -> DataFrame:
    """Build a single-row summary of the key budget metrics from the stored report tables."""

    def scalar_subquery(table: str, agg_expr: str) -> Column:
        return store.table(table).selectExpr(agg_expr).scalar()

    summary_df = store.table("capacity_summary").withColumns(
        {
            "total_days": scalar_subquery("demand_summary", "max(total_days)"),
            "peak_date": scalar_subquery("peak_day", "min_by(date, rank)"),
            "outlier_days": scalar_subquery("outlier_report", "count(*)"),
        }
    )
    return summary_df.selectExpr(
        "total_days",
        "avg_daily_demand",
        "peak_day_ever AS peak_keys",
        "peak_date",
        "peak_utilization_pct",
        "outlier_days",
        "recommended_ceiling",
        "estimated_excess_keys",
    )


def _load_input_table(store: Store, inputs: TableFolder, name: str) -> None:
    loading.overwrite_table(store, name, inputs[name])


def _compute_daily_demand(store: Store, settings: Settings) -> None:
    reports.store_daily_demand(loading.read_input_tables(store), settings, store)


def _run_stages(
    spark: SparkSession, journal: Journal, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run independent stages, skipping completed ones and recording each in the journal."""

    def run_stage(name: str) -> None:
        log.info("running stage %s", name)
        stages[name]()
        journal.record(name)

    completed = journal.entries()
    run_for_each_table(
        spark, [name for name in stages if name not in completed], run_stage
    )
