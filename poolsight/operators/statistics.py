"""Descriptive statistics for demand series. Days without activity are excluded, not zero-filled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, dayofweek, desc, expr, row_number, when

from poolsight.functions.numbers import (
    percent,
    percent_change,
    round_half_up,
    safe_ceiling,
)
from poolsight.operators.demand import DEMAND_COL
from poolsight.settings import SIZING, Sizing

# Spark `dayofweek` values, from Sunday (1) to Saturday (7).
WEEKEND = (1, 7)
MONDAY_TO_THURSDAY = (2, 3, 4, 5)

QUARTILES = {"q1": 0.25, "median_val": 0.5, "q3": 0.75}
QUANTILE_METHODS = {
    "discrete": "percentile_disc({share}) WITHIN GROUP (ORDER BY {value})",
    "linear": "percentile({value}, {share})",
    "approx": "percentile_approx(CAST({value} AS DOUBLE), {share})",
}


def build_summary_stat_exprs(
    value_col: str = DEMAND_COL, quantiles: str = "discrete"
) -> dict[str, str]:
    """Build SQL aggregates for the mean, sample stddev and quartiles, keyed by output column name.

    `quantiles` is "discrete" (observed values), "linear" (interpolated) or "approx" (sketch-based).
    """
    if quantiles not in QUANTILE_METHODS:
        raise ValueError(
            f"quantiles must be one of {sorted(QUANTILE_METHODS)}, not {quantiles!r}"
        )
    quantile_template = QUANTILE_METHODS[quantiles]
    return {
        "mean_val": f"avg({value_col})",
        "std_val": f"stddev_samp({value_col})",
        **{
            name: quantile_template.format(value=value_col, share=prob)
            for name, prob in QUARTILES.items()
        },
    }


def describe(
    daily: DataFrame, by: Sequence[str | Column] = (), quantiles: str = "discrete"
) -> DataFrame:
    """Compute unrounded demand statistics per group. Spark prunes any that are not selected.

    The columns are `days`, `min_keys`, `max_keys`, `peak_date` (the earliest day with `max_keys`),
    `mean_val`, `std_val`, `q1`, `median_val` and `q3`.
    """
    agg_exprs = {
        "days": "count(*)",
        "min_keys": f"min({DEMAND_COL})",
        "max_keys": f"max({DEMAND_COL})",
        "peak_date": f"min_by(date, struct(-{DEMAND_COL}, date))",
        **build_summary_stat_exprs(DEMAND_COL, quantiles),
    }
    return daily.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def get_rounded_mean_and_stddev() -> list[Column]:
    """Return `avg_keys` and `std_dev` from `describe` output, rounded to integers for reporting."""
    return [
        round_half_up("mean_val").alias("avg_keys"),
        round_half_up("std_val").alias("std_dev"),
    ]


def demand_summary(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Return rounded full-period statistics, peak utilization of held keys and the safe ceiling."""
    return describe(daily, by).select(
        *by,
        expr("days AS total_days"),
        round_half_up("mean_val").alias("mean_daily_keys"),
        round_half_up("std_val").alias("std_dev"),
        "min_keys",
        "max_keys",
        *_get_discrete_quartile_cols(),
        round_half_up(percent("max_keys", sizing.held), 2).alias(
            "peak_utilization_pct"
        ),
        round_half_up(safe_ceiling(sizing)).alias("recommended_safe_ceiling"),
    )


def summarize_series(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Return full-period statistics and the safe ceiling, unrounded because demand may be very low."""
    return describe(daily, by).select(
        *by,
        expr("days AS total_days"),
        expr("mean_val AS mean_daily_keys"),
        expr("std_val AS std_dev"),
        "min_keys",
        "max_keys",
        "peak_date",
        *_get_discrete_quartile_cols(),
        safe_ceiling(sizing).alias("safe_ceiling"),
    )


def _get_discrete_quartile_cols() -> list[Column]:
    aliases = {"q1": "q1", "median_val": "median", "q3": "q3"}
    return [
        expr(f"CAST({name} AS BIGINT) AS {alias}") for name, alias in aliases.items()
    ]


def weekday_profile(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute demand statistics for each day of the week, starting with Sunday."""
    group_cols = [*by, "day_of_week_name", "day_of_week_num"]
    profile = describe(daily, group_cols).select(
        *group_cols,
        expr("days AS sample_days"),
        *get_rounded_mean_and_stddev(),
        "min_keys",
        "max_keys",
    )
    return profile.orderBy(*by, "day_of_week_num")


def day_type_split(
    daily: DataFrame, weekend: Sequence[int] = WEEKEND, by: Sequence[str] = ()
) -> DataFrame:
    """Compute demand statistics separately for weekends and weekdays."""
    day_type = when(_is_day_of_week_in(weekend), "Weekend").otherwise("Weekday")
    return describe(daily, [*by, day_type.alias("day_type")]).select(
        *by, "day_type", expr("days AS sample_days"), *get_rounded_mean_and_stddev()
    )


def weekend_premium(
    daily: DataFrame,
    baseline: Sequence[int] = MONDAY_TO_THURSDAY,
    weekend: Sequence[int] = WEEKEND,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the weekend uplift in mean demand over baseline days. Friday is excluded by default."""
    means = daily.groupBy(*by).agg(
        avg(when(_is_day_of_week_in(baseline), col(DEMAND_COL))).alias("baseline_avg"),
        avg(when(_is_day_of_week_in(weekend), col(DEMAND_COL))).alias("weekend_avg"),
    )
    premium_pct = percent_change("weekend_avg", "baseline_avg")
    return means.withColumn("premium_pct", round_half_up(premium_pct, 1))


def _is_day_of_week_in(days_of_week: Sequence[int]) -> Column:
    return dayofweek("date").isin(*days_of_week)


def period_comparison(
    daily: DataFrame, cutoff: date, labels: tuple[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compare statistics for dates before `cutoff` and dates on or after it, named by `labels`."""
    before_label, after_label = labels
    period = when(expr(f"date < DATE'{cutoff}'"), before_label).otherwise(after_label)
    return describe(daily, [*by, period.alias("period")]).select(
        *by, "period", "days", *get_rounded_mean_and_stddev(), "min_keys", "max_keys"
    )


def peak_day(daily: DataFrame, top: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Return the `top` highest-demand days for each series, breaking ties by earliest date."""
    rank_window = Window.partitionBy(*by).orderBy(desc(DEMAND_COL), "date")
    ranked = daily.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(f"rank <= {top}").select(
        *by, "rank", "date", "day_of_week_name", DEMAND_COL
    )


def relative_spread(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute minimum and maximum demand, and the coefficient of variation as a percentage."""
    cv_pct = round_half_up(percent("std_val", "mean_val"), 1)
    return describe(daily, by).select(
        *by, "min_keys", "max_keys", cv_pct.alias("cv_pct")
    )
