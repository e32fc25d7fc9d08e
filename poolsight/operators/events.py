"""Demand analysis against the event calendar of holidays, tournaments and incidents.

Each event's date range is exploded into its days within the period, so matching it to demand is an
equi-join on the date, regardless of the length of the range or the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, explode_outer, expr

from poolsight.functions.days import date_range_in_period
from poolsight.functions.numbers import percent_change
from poolsight.operators.demand import DEMAND_COL
from poolsight.operators.outliers import FLAG_COLS, filter_outlier_days
from poolsight.settings import Period


def explode_event_dates(events: DataFrame, period: Period) -> DataFrame:
    """Return one row per event `label` and `date` in the period, dropping open or reversed ranges."""
    dates = explode(date_range_in_period("first_day", "last_day", period))
    return events.select("label", dates.alias("date"))


def annotate_outliers_with_events(
    flags: DataFrame, events: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return outlier days with the labels of coinciding events in `root_cause`, or null if none."""
    labels_by_date = (
        explode_event_dates(events.filter("label IS NOT NULL"), period)
        .groupBy("date")
        .agg(expr("array_join(sort_array(collect_set(label)), '; ') AS root_cause"))
    )
    annotated = filter_outlier_days(flags).join(labels_by_date, "date", "left")
    return annotated.selectExpr(*by, "date", DEMAND_COL, *FLAG_COLS, "root_cause")


def compute_event_uplift(
    daily: DataFrame, events: DataFrame, period: Period, baseline_days: int = 28
) -> DataFrame:
    """Compare demand during each valid event with the preceding `baseline_days`."""
    event_cols = ["label", "first_day", "last_day"]
    valid_events = events.select(*event_cols).filter(
        "label IS NOT NULL AND first_day <= last_day"
    )
    dates = date_range_in_period(
        f"date_sub(first_day, {baseline_days})", "last_day", period
    )
    event_stats = (
        valid_events.distinct()
        .withColumn("date", explode_outer(dates))
        .join(daily, "date", "left")
        .groupBy(*event_cols)
        .agg(
            expr(f"count({DEMAND_COL}) FILTER (WHERE date >= first_day) AS event_days"),
            expr(f"avg({DEMAND_COL}) FILTER (WHERE date >= first_day) AS avg_keys"),
            expr(f"max({DEMAND_COL}) FILTER (WHERE date >= first_day) AS peak_keys"),
            expr(f"avg({DEMAND_COL}) FILTER (WHERE date < first_day) AS baseline_avg"),
        )
    )
    return event_stats.withColumn(
        "uplift_pct", percent_change("avg_keys", "baseline_avg")
    )
