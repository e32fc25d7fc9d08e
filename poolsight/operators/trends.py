"""Demand trends over time. All windows operate on series with one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, first, lag, lead, year
from pyspark.sql.window import WindowSpec

from poolsight.functions.numbers import percent_change, round_half_up, safe_ceiling
from poolsight.operators.demand import DEMAND_COL
from poolsight.operators.statistics import describe, get_rounded_mean_and_stddev
from poolsight.settings import SIZING, Period, Sizing

ROLLING_WINDOW_DAYS = (7, 14)
MONTHS_PER_YEAR = 12


def build_date_window(by: Sequence[str]) -> WindowSpec:
    """Build a date-ordered window per series, with range frames measured in calendar days."""
    return Window.partitionBy(*by).orderBy(expr("unix_date(date)"))


def monthly_trend(
    daily: DataFrame, with_year: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly statistics and the change in mean demand from the previous month with data.

    The same month in different years forms one group unless `with_year` is set, which also adds a
    `year` column.
    """
    year_cols = ["year"] if with_year else []
    group_cols = [*by, *year_cols, "month_name", "month_num"]
    month_window = Window.partitionBy(*by).orderBy(*year_cols, "month_num")
    monthly_stats = describe(daily.withColumn("year", year("date")), group_cols)
    trend = monthly_stats.withColumn(
        "previous", lag("mean_val").over(month_window)
    ).select(
        *group_cols,
        expr("days AS days_in_month"),
        *get_rounded_mean_and_stddev(),
        "min_keys",
        "max_keys",
        round_half_up(percent_change("mean_val", "previous"), 1).alias(
            "mom_change_pct"
        ),
    )
    return trend.orderBy(*by, *year_cols, "month_num")


def seasonal_cycle(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each month's safe ceiling and month-over-month and year-over-year demand changes."""
    month_window = Window.partitionBy(*by).orderBy(
        expr(f"year * {MONTHS_PER_YEAR} + month_num")
    )
    prior_year_window = month_window.rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    baseline_cols = {
        "last_month": lag("mean_val").over(month_window),
        "last_year": first("mean_val").over(prior_year_window),
    }
    monthly_stats = describe(
        daily, [*by, expr("year(date) AS year"), "month_num"]
    ).withColumns(baseline_cols)
    return monthly_stats.select(
        *by,
        "year",
        "month_num",
        expr("days AS days_in_month"),
        expr("mean_val AS avg_keys"),
        expr("std_val AS std_dev"),
        "max_keys",
        safe_ceiling(sizing).alias("safe_ceiling"),
        percent_change("mean_val", "last_month").alias("mom_change_pct"),
        percent_change("mean_val", "last_year").alias("yoy_change_pct"),
    )


def rolling_average(
    daily: DataFrame,
    sizes: Sequence[int] = ROLLING_WINDOW_DAYS,
    calendar_days: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute rounded trailing averages, with one column per window size, ordered by date.

    By default, sizes are row counts, so a window extends across days without activity. With
    `calendar_days`, each window covers only the rows within that many days.
    """
    date_window = build_date_window(by)
    frame_between = (
        date_window.rangeBetween if calendar_days else date_window.rowsBetween
    )
    avg_cols = [
        round_half_up(avg(DEMAND_COL).over(frame_between(1 - size, 0))).alias(
            f"rolling_{size}day_avg"
        )
        for size in sizes
    ]
    return daily.select(*by, "date", DEMAND_COL, "day_of_week_name", *avg_cols).orderBy(
        *by, "date"
    )


def compute_gap_filled_average(
    daily: DataFrame,
    period: Period,
    sizes: Sequence[int] = ROLLING_WINDOW_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute trailing calendar-day averages for sparse series, treating inactive days as 0.

    A row is emitted only when the average over the longest window is positive, so the output scales
    with activity rather than with series times days. Days before the period are not counted.
    """
    date_window = build_date_window(by)
    last_nonzero_avg_date_expr = f"date_add(date, {max(sizes) - 1})"
    fill_end_expr = f"least({last_nonzero_avg_date_expr}, date_sub(next_date, 1), DATE'{period.end}')"
    gap_filled = (
        daily.filter(f"{DEMAND_COL} > 0")
        .withColumn("next_date", lead("date").over(date_window))
        .selectExpr(
            "*", f"explode(sequence(0, datediff({fill_end_expr}, date))) AS idle"
        )
        .selectExpr(
            *by,
            "date_add(date, idle) AS date",
            f"IF(idle = 0, {DEMAND_COL}, 0L) AS {DEMAND_COL}",
        )
    )
    elapsed_days_expr = f"datediff(date, DATE'{period.start}') + 1"
    avg_cols = {
        f"rolling_{size}day_avg": F.sum(DEMAND_COL).over(
            date_window.rangeBetween(1 - size, 0)
        )
        / expr(f"least({size}, {elapsed_days_expr})")
        for size in sizes
    }
    return gap_filled.withColumns(avg_cols)
