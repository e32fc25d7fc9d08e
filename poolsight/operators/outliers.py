"""Detect outlier days using sigma fences around the mean and Tukey's IQR fences.

The methods have different failure modes, so days on which they disagree are worth investigating.
Fences are computed with a window over each series, which has one row per day and is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    dayofweek,
    desc,
    expr,
    row_number,
)

from poolsight.functions.numbers import TOLERANCE, round_half_up, sigma_upper
from poolsight.operators.demand import DEMAND_COL
from poolsight.operators.statistics import build_summary_stat_exprs
from poolsight.settings import SIZING, Sizing

FLAG_COLS = ("sigma2_flag", "iqr_flag")
FENCE_COLS = ("sigma2_upper", "sigma2_lower", "iqr_upper", "iqr_lower")

# The flag values and notes that appear in the reports.
HIGH = "HIGH"
LOW = "LOW"
NORMAL = "Normal"
DISAGREE_NOTE = "METHODS DISAGREE — investigate"
AGREE_NOTE = "BOTH FLAG — strong outlier"


def _with_fences(stats: DataFrame, sizing: Sizing) -> DataFrame:
    return stats.withColumns(
        {
            "sigma2_upper": sigma_upper(sizing),
            "sigma2_lower": expr(f"mean_val - {sizing.k_sigma}D * std_val"),
            "iqr_upper": expr(f"q3 + {sizing.k_iqr}D * (q3 - q1)"),
            "iqr_lower": expr(f"q1 - {sizing.k_iqr}D * (q3 - q1)"),
        }
    )


def _classify_outlier(value_col: str, method: str) -> Column:
    return expr(f"""CASE WHEN {value_col} - {method}_upper >= {TOLERANCE} THEN '{HIGH}'
                 WHEN {method}_lower - {value_col} >= {TOLERANCE} THEN '{LOW}'
                 ELSE '{NORMAL}' END""")


def _with_flags(
    daily: DataFrame, value_col: str, sizing: Sizing, quantiles: str, by: Sequence[str]
) -> DataFrame:
    series_window = Window.partitionBy(*by)
    stat_cols = {
        name: expr(sql).over(series_window)
        for name, sql in build_summary_stat_exprs(value_col, quantiles).items()
    }
    flag_cols = {
        "sigma2_flag": _classify_outlier(value_col, "sigma2"),
        "iqr_flag": _classify_outlier(value_col, "iqr"),
    }
    return _with_fences(daily.withColumns(stat_cols), sizing).withColumns(flag_cols)


def outlier_fences(
    daily: DataFrame,
    sizing: Sizing = SIZING,
    quantiles: Sequence[str] = ("discrete", "linear"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute unrounded statistics and fences, with one row per series and quantile method."""

    def build_stats_struct(method: str) -> Column:
        fields = (
            f"{sql} AS {name}"
            for name, sql in build_summary_stat_exprs(DEMAND_COL, method).items()
        )
        return expr(f"struct('{method}' AS quantiles, {', '.join(fields)})")

    stats_by_method = daily.groupBy(*by).agg(
        array(*map(build_stats_struct, quantiles)).alias("methods")
    )
    return _with_fences(stats_by_method.selectExpr(*by, "inline(methods)"), sizing)


def flag_outliers(
    daily: DataFrame,
    sizing: Sizing = SIZING,
    quantiles: str = "discrete",
    by: Sequence[str] = (),
) -> DataFrame:
    """Classify each day using both methods. Fences are compared unrounded and rounded for output."""
    return _with_flags(daily, DEMAND_COL, sizing, quantiles, by).select(
        *by,
        "date",
        expr("date_format(date, 'EEEE') AS day_of_week_name"),
        DEMAND_COL,
        *FLAG_COLS,
        *(
            round_half_up(name).alias(name)
            for name in (*FENCE_COLS, "mean_val", "median_val")
        ),
    )


def filter_outlier_days(flags: DataFrame) -> DataFrame:
    """Return the days flagged as outliers by either method."""
    return flags.filter(f"sigma2_flag <> '{NORMAL}' OR iqr_flag <> '{NORMAL}'")


def outlier_report(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return outlier days in date order, with a note on whether the methods agree."""
    note_expr = f"IF(sigma2_flag = iqr_flag, '{AGREE_NOTE}', '{DISAGREE_NOTE}') AS analysis_note"
    report = filter_outlier_days(flags).selectExpr(
        *by, "date", "day_of_week_name", DEMAND_COL, *FLAG_COLS, note_expr, *FENCE_COLS
    )
    return report.orderBy(*by, "date")


def outlier_summary(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and mean demand of outlier days for each flag combination."""
    summary = (
        filter_outlier_days(flags)
        .groupBy(*by, *FLAG_COLS)
        .agg(
            expr("count(*) AS day_count"),
            round_half_up(avg(DEMAND_COL)).alias("avg_keys_on_flagged_days"),
        )
    )
    return summary.orderBy(*by, *FLAG_COLS)


def weekday_adjusted_outliers(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Flag outliers on residuals from the day-of-week mean, so typical weekends are not flagged."""
    weekday_mean = avg(DEMAND_COL).over(Window.partitionBy(*by, dayofweek("date")))
    residuals = daily.withColumn("residual", col(DEMAND_COL) - weekday_mean)
    flagged = _with_flags(residuals, "residual", sizing, "discrete", by)
    return flagged.selectExpr(*by, "date", DEMAND_COL, "residual", *FLAG_COLS)


def find_outlier_drivers(
    flags: DataFrame, title_daily: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` titles for each high outlier day, ranked by viewers above their daily mean.

    `flags` holds the outlier flags for the overall series, and `title_daily` holds the per-title
    series for the same dates.
    """
    high_days = flags.selectExpr("date", *FLAG_COLS, "count(*) OVER () AS days").filter(
        f"sigma2_flag = '{HIGH}' OR iqr_flag = '{HIGH}'"
    )
    title_viewers = title_daily.selectExpr(
        "content_id",
        "date",
        f"{DEMAND_COL} AS viewers",
        f"sum({DEMAND_COL}) OVER (PARTITION BY content_id) AS total",
    )
    rank_window = Window.partitionBy("date").orderBy(
        desc("scaled_excess"), "content_id"
    )
    return (
        title_viewers.filter("viewers > 0")
        .join(
            broadcast(high_days), "date"
        )  # Safe to broadcast: at most one row per day
        .selectExpr("*", "viewers * days - total AS scaled_excess")
        .withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top}")
        .withColumn("excess_viewers", expr("scaled_excess / days"))
        .select("date", "rank", "content_id", "viewers", "excess_viewers")
    )
