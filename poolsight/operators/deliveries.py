"""Data quality checks for log deliveries. A delivery is a log's rows with the same `loaded_on`."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    unix_date,
    when,
)

from poolsight.functions.days import DAYS_PER_WEEK, with_event_date
from poolsight.functions.frames import union_with_label
from poolsight.sources.schemas import LOGS, SCHEMAS
from poolsight.sources.tables import Tables

COUNT_COLUMNS = ("rows", "undated_rows", "future_rows", "late_rows", "resent_rows")

# A delivery is "short" if the previous week's daily average exceeds this multiple of its row count.
LOW_VOLUME_FACTOR = 2


def count_rows_by_load_date(logs: Tables) -> DataFrame:
    """Count `rows` per log and `loaded_on`, with the log name in `tbl`."""
    row_count = expr("count(*) AS rows")
    return union_with_label(
        {name: log.groupBy("loaded_on").agg(row_count) for name, log in logs.items()},
        "tbl",
    )


def changed_deliveries(
    current_counts: DataFrame, recorded_counts: DataFrame
) -> dict[str, list[date]]:
    """Return the load dates that are new or whose row count changed, for each log that has any."""
    changed_dates = defaultdict(list)
    for delivery in current_counts.join(
        recorded_counts, ["tbl", "loaded_on", "rows"], "left_anti"
    ).collect():
        changed_dates[delivery.tbl].append(delivery.loaded_on)
    return dict(changed_dates)


def compute_delivery_metrics(
    log: DataFrame, log_name: str, since: date | None, late_days: int
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for each delivery of the log, optionally only from `since` onwards.

    A row is resent if it duplicates a row of an earlier delivery in all columns but `loaded_on`.
    """
    content_cols = [
        column for column in SCHEMAS[log_name].names if column != "loaded_on"
    ]
    rows = with_event_date(log)
    if since:
        # Duplicates share an event date, so older rows with other dates need not be shuffled.
        affected_dates = (
            rows.filter(col("loaded_on") >= since).selectExpr("date AS day").distinct()
        )
        rows = rows.join(broadcast(affected_dates), expr("date <=> day"), "left_semi")
    conditions = {
        "undated_rows": "date IS NULL",
        "future_rows": "date > loaded_on",
        "late_rows": f"datediff(loaded_on, date) > {late_days}",
        "resent_rows": "loaded_on > first_loaded",
    }
    metrics = (
        rows.groupBy(*content_cols, "date", "loaded_on")
        .count()
        .withColumn(
            "first_loaded", F.min("loaded_on").over(Window.partitionBy(*content_cols))
        )
        .groupBy("loaded_on")
        .agg(
            expr("sum(count) AS rows"),
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {metric}")
                for metric, condition in conditions.items()
            ),
        )
    )
    return metrics.filter(col("loaded_on") >= since) if since else metrics


def evaluate_delivery_status(metrics: DataFrame) -> DataFrame:
    """Return `COUNT_COLUMNS` and `status` per load date and log, and whether the date is `ready`."""
    expected_logs = explode(array(*map(lit, LOGS))).alias("expected")
    per_log_counts = (
        expr(f"sum(IF(tbl = expected, {metric}, 0)) AS {metric}")
        for metric in COUNT_COLUMNS
    )
    log_window = Window.partitionBy("tbl").orderBy(unix_date("loaded_on"))
    previous_week = log_window.rangeBetween(-DAYS_PER_WEEK, -1)
    is_low_volume = LOW_VOLUME_FACTOR * DAYS_PER_WEEK * col("rows") < F.sum(
        "rows"
    ).over(previous_week)
    status = (
        when(col("rows") == 0, "missing").when(is_low_volume, "short").otherwise("ok")
    )
    return (
        metrics.select("*", expected_logs)
        .groupBy("expected", "loaded_on")
        .agg(*per_log_counts)
        .withColumnRenamed("expected", "tbl")
        .withColumn("status", status)
        .selectExpr(
            "*", "bool_and(status = 'ok') OVER (PARTITION BY loaded_on) AS ready"
        )
    )
