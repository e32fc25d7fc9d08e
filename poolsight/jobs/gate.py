"""Data quality gate to schedule before the daily count: checks load completeness and anomalies."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from poolsight.functions.days import filter_undated_rows
from poolsight.functions.frames import empty_frame, union_with_label
from poolsight.operators import deliveries
from poolsight.session import run_concurrently
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    LOG_ROW_SCHEMA,
    LOGS,
    STRING,
    build_schema,
)
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder, Tables, select_tables
from poolsight.sources.upserts import VersionedTable

FINDINGS_TABLE = "delivery_findings"
FINDINGS_SCHEMA = build_schema(
    tbl=STRING,
    loaded_on=DATE,
    **dict.fromkeys(deliveries.COUNT_COLUMNS, BIGINT),
    status=STRING,
    ready=BOOLEAN,
)
UNDATED_TABLE = "undated_rows"
UNDATED_SCHEMA = StructType(
    [*LOG_ROW_SCHEMA, *build_schema(tbl=STRING, load_month=DATE)]
)


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Validate every log delivery; write and return `delivery_findings`, and write `undated_rows`.

    Each log is revalidated from its earliest delivery that is new or whose row count has changed,
    since that can turn later rows into resent duplicates. Without such a delivery the run is a no-op.
    """
    store = store or Store(spark)
    store.pin(FINDINGS_TABLE, settings.feed.late_days)
    logs = select_tables(TableFolder(spark, data_dir), LOGS)
    findings_table = VersionedTable(store, FINDINGS_TABLE, FINDINGS_SCHEMA)
    existing_df = findings_table.read()
    version = findings_table.latest_version()

    since: dict[str, date | None] = dict.fromkeys(LOGS)
    if version:
        changed_dates = deliveries.changed_deliveries(
            deliveries.count_rows_by_load_date(logs), existing_df
        )
        since = {name: min(load_dates) for name, load_dates in changed_dates.items()}
    if since:
        metrics_by_log = {
            name: deliveries.compute_delivery_metrics(
                logs[name], name, start_date, settings.feed.late_days
            )
            for name, start_date in since.items()
        }
        with Scratch(spark) as scratch:
            steps = {
                "count": partial(
                    scratch.table, union_with_label(metrics_by_log, "tbl")
                ),
                "keep": partial(_overwrite_undated_rows, logs, since, store),
            }
            recomputed_df = run_concurrently(spark, steps)["count"]
            unchanged_df = existing_df.join(
                recomputed_df, ["tbl", "loaded_on"], "left_anti"
            )
            merged_df = (
                unchanged_df.select(*recomputed_df.columns)
                .union(recomputed_df)
                .coalesce(1)
            )
            # Write the findings last, since they also record which deliveries have been processed.
            findings_table.write(
                deliveries.evaluate_delivery_status(merged_df), version + 1
            )
    store.declare(UNDATED_TABLE, UNDATED_SCHEMA)
    spark.catalog.refreshTable(store.qualified(UNDATED_TABLE))
    return findings_table.read()


def _overwrite_undated_rows(
    logs: Tables, since: dict[str, date | None], store: Store
) -> None:
    """Overwrite the undated rows of each log in `since`, from the month of its start date onward."""

    def get_recent_undated_rows(name: str) -> DataFrame:
        df = filter_undated_rows(logs[name]).withColumn(
            "load_month", trunc("loaded_on", "month")
        )
        return (
            df.filter(col("loaded_on") >= since[name].replace(day=1))
            if since[name]
            else df
        )

    undated_df = union_with_label(
        {name: get_recent_undated_rows(name) for name in since}, "tbl"
    )
    aligned_df = empty_frame(store.spark, UNDATED_SCHEMA).unionByName(
        undated_df, allowMissingColumns=True
    )
    partition_cols = ["tbl", "load_month"]
    writer = (
        aligned_df.select(*UNDATED_SCHEMA.names)
        .hint("rebalance", *partition_cols)
        .write
    )
    writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(store.path(UNDATED_TABLE), "overwrite", partition_cols)
