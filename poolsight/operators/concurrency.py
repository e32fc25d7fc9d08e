"""Concurrent key usage, assuming each view lasts for the full duration of its title.

Instants are microsecond offsets from the start of the day before the period, so all arithmetic is
on non-negative integers and is independent of time zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, expr

from poolsight.functions.days import is_in_period
from poolsight.functions.frames import allow_skew_join
from poolsight.operators.activity import is_locked
from poolsight.settings import RULES, Period, Rules

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Catalogue durations outside this range are invalid; titles with no valid duration use the default.
MIN_DURATION_MINUTES = 1
MAX_DURATION_MINUTES = 600
DEFAULT_DURATION_MINUTES = 90

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def peak_concurrent_keys(
    views: DataFrame, titles: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return each day's peak concurrent key count, time of the peak and distinct key holder count.

    `views` must have a `date` column. Views from the day before the period are included if they run
    past midnight.
    """
    extended_period = period.extended_back(1)
    origin = f"TIMESTAMP_NTZ'{extended_period.start}'"
    intervals = (
        views.filter(is_in_period(extended_period))
        .filter("customer_id IS NOT NULL")
        .join(_locked_title_durations(titles, rules), "content_id")
        .selectExpr(
            "customer_id",
            "length",
            f"(viewed_at - {origin}) div {_MICROSECOND} AS start",
        )
    )
    daily_intervals = _split_intervals_by_day(intervals).filter(
        f"day BETWEEN 1 AND {period.days}"
    )
    peaks = _daily_peaks(_concurrency_deltas(daily_intervals))
    return peaks.selectExpr(
        f"date_add(DATE'{extended_period.start}', CAST(day AS INT)) AS date",
        "peak_keys",
        f"{origin} + {_MICROSECOND} * instant AS peak_at",
        "holders",
    )


def _locked_title_durations(titles: DataFrame, rules: Rules) -> DataFrame:
    is_valid = f"duration_min BETWEEN {MIN_DURATION_MINUTES} AND {MAX_DURATION_MINUTES}"
    minutes = f"coalesce(ceil(max(IF({is_valid}, duration_min, NULL))), {DEFAULT_DURATION_MINUTES})"
    durations = titles.groupBy("content_id").agg(
        expr(f"{minutes} * {MICROS_PER_MINUTE} AS length"),
        bool_or(is_locked(rules)).alias("locked"),
    )
    return allow_skew_join(durations.filter("locked"))


def _split_intervals_by_day(intervals: DataFrame) -> DataFrame:
    """Split each customer's viewing intervals at midnight.

    Intervals last at least a minute, so those starting in the same minute overlap and can be merged
    with a simple aggregation. This caps even the busiest account at a few thousand rows per day.
    """
    merged = intervals.groupBy(
        "customer_id", expr(f"start div {MICROS_PER_MINUTE}")
    ).agg(expr("min(start) AS start"), expr("max(start + length) AS stop"))
    days = f"explode(sequence(start div {MICROS_PER_DAY}, (stop - 1) div {MICROS_PER_DAY})) AS day"
    return merged.selectExpr("*", days).selectExpr(
        "customer_id",
        "day",
        f"greatest(start, day * {MICROS_PER_DAY}) AS start",
        f"least(stop, (day + 1) * {MICROS_PER_DAY}) AS stop",
    )


def _concurrency_deltas(intervals: DataFrame) -> DataFrame:
    """Emit a `change` of 1 when a key is acquired and -1 when it is released.

    `opens` flags each customer's first acquisition of the day.
    """
    preceding_window = (
        Window.partitionBy("customer_id", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the part of an interval not covered by the customer's earlier intervals acquires a key.
    acquire = "greatest(start, held_until), 1, held_until IS NULL"
    release = "stop, -1, false"
    return (
        intervals.withColumn("held_until", F.max("stop").over(preceding_window))
        .filter("held_until IS NULL OR held_until < stop")
        .selectExpr(
            "day", f"stack(2, {acquire}, {release}) AS (instant, change, opens)"
        )
        .selectExpr("*", f"instant div {MICROS_PER_MINUTE} AS minute")
    )


def _candidate_peak_minutes(deltas: DataFrame) -> DataFrame:
    """Return the minutes that may contain the daily peak, with their starting count in `before`.

    A minute is pruned if its upper bound, which assumes no key is released during it, is below the
    day's highest end-of-minute concurrency.
    """
    per_minute = deltas.groupBy("day", "minute").agg(
        expr("sum(change) AS net"),
        expr("count_if(change > 0) AS taken"),
        expr("count_if(opens) AS opened"),
    )
    running_totals = per_minute.selectExpr(
        "*", "sum(net) OVER (PARTITION BY day ORDER BY minute) AS after"
    )
    return running_totals.selectExpr(
        "day",
        "minute",
        "after - net AS before",
        "sum(opened) OVER (PARTITION BY day) AS holders",
        "after - net + taken >= max(after) OVER (PARTITION BY day) AS possible",
    ).filter("possible")


def _daily_peaks(deltas: DataFrame) -> DataFrame:
    """Return exact daily peak concurrency, sorting instants per minute to avoid a full-day sort."""
    candidates = broadcast(
        _candidate_peak_minutes(deltas)
    )  # at most one row per minute of the period
    concurrency = (
        "before + sum(change) OVER (PARTITION BY day, minute ORDER BY instant) AS level"
    )
    return (
        deltas.join(candidates, ["day", "minute"])
        .groupBy("day", "minute", "before", "holders", "instant")
        .agg(expr("sum(change) AS change"))
        .selectExpr("day", "holders", "instant", concurrency)
        .groupBy("day", "holders")
        .agg(
            expr("max(level) AS peak_keys"),
            expr("min_by(instant, struct(-level, instant)) AS instant"),
        )
    )
