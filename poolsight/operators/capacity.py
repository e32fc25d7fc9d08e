"""Size the key pool from demand series, and backtest that size against observed demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    count,
    desc,
    explode,
    expr,
    floor,
    lead,
    stddev_samp,
    struct,
)
from pyspark.sql.window import WindowSpec

from poolsight.functions.days import date_range_in_period
from poolsight.functions.numbers import (
    TOLERANCE,
    round_to_tolerance,
    percent,
    round_half_up,
    safe_ceiling,
    sigma_upper,
)
from poolsight.operators.demand import DEMAND_COL
from poolsight.operators.statistics import describe
from poolsight.operators.trends import build_date_window
from poolsight.settings import SIZING, Period, Sizing


def capacity_summary(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the budget: peak utilization of the keys held, the safe ceiling and excess keys."""
    stats = describe(daily, by).withColumn("ceiling", safe_ceiling(sizing))
    return stats.select(
        *by,
        round_half_up("mean_val").alias("avg_daily_demand"),
        round_half_up("std_val").alias("std_deviation"),
        expr("max_keys AS peak_day_ever"),
        expr(f"{sizing.held}L AS keys_currently_held"),
        expr(f"{sizing.quota}L AS total_quota"),
        round_half_up(percent("max_keys", sizing.held), 2).alias(
            "peak_utilization_pct"
        ),
        round_half_up("ceiling").alias("recommended_ceiling"),
        (sizing.held - round_half_up("ceiling")).alias("estimated_excess_keys"),
        round_half_up(percent(f"{sizing.held} - ceiling", sizing.held), 1).alias(
            "excess_pct"
        ),
    )


def capacity_recommendation(
    daily: DataFrame, sizing: Sizing = SIZING, digits: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Recommend a pool size: upper sigma bound, plus buffer, floored to `digits` significant digits."""
    thresholds = describe(daily, by).select(
        *by,
        sigma_upper(sizing).alias("sigma_upper"),
        safe_ceiling(sizing).alias("buffered"),
        floor(round_to_tolerance(safe_ceiling(sizing))).alias("whole"),
    )
    rounding_unit = f"CAST(pow(10, greatest(length(CAST(whole AS STRING)) - {digits}, 0)) AS BIGINT)"
    return (
        thresholds.selectExpr(
            "* EXCEPT (whole)", f"whole - whole % {rounding_unit} AS recommended"
        )
        .selectExpr("*", f"{sizing.held} - recommended AS excess_keys")
        .withColumn("excess_pct", round_half_up(percent("excess_keys", sizing.held), 1))
    )


def _moments_over(window: WindowSpec) -> dict[str, Column]:
    return {
        "mean_val": avg(DEMAND_COL).over(window),
        "std_val": stddev_samp(DEMAND_COL).over(window),
    }


def ceiling_coverage(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of days at or below the upper sigma bound and the buffered ceiling."""
    thresholds = {"sigma_upper": sigma_upper(sizing), "buffered": safe_ceiling(sizing)}
    days = daily.withColumns(_moments_over(Window.partitionBy(*by))).withColumns(
        thresholds
    )

    def build_coverage_struct(level: str) -> Column:
        days_covered = f"sum(CAST({DEMAND_COL} - {level} < {TOLERANCE} AS INT))"
        return struct(
            expr(f"'{level}' AS level"),
            expr(f"max({level}) AS threshold"),
            expr(f"{days_covered} AS days_covered"),
            round_half_up(percent(days_covered, "count(*)"), 1).alias("coverage_pct"),
        )

    coverage = days.groupBy(*by).agg(
        array(*map(build_coverage_struct, thresholds)).alias("levels")
    )
    return coverage.selectExpr(*by, "inline(levels)")


def ceiling_backtest(
    daily: DataFrame,
    sizing: Sizing = SIZING,
    lookback_days: int = 60,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each day's demand with the safe ceiling computed from the preceding `lookback_days`."""
    lookback_window = build_date_window(by).rangeBetween(-lookback_days, -1)
    return (
        daily.withColumns(
            {
                "history_days": count(DEMAND_COL).over(lookback_window),
                **_moments_over(lookback_window),
            }
        )
        .filter("history_days >= 2")
        .withColumn("safe_ceiling", round_half_up(safe_ceiling(sizing)).cast("bigint"))
        .selectExpr(
            *by,
            "date",
            DEMAND_COL,
            "history_days",
            "safe_ceiling",
            f"greatest({DEMAND_COL} - safe_ceiling, 0) AS shortfall",
        )
    )


def drawdown_plan(
    daily: DataFrame, plans: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every step of every reduction plan against all observed days.

    Days and steps are unioned and sorted by key count, so the days that breach a step are those
    ranked above it. This avoids a cross join of steps and days. If `by` is set, `plans` must also
    contain those columns.
    """
    steps = plans.selectExpr(
        *by, "plan_name", "step", "keys_held AS holding", "keys_held AS level"
    )
    days = daily.selectExpr(*by, DEMAND_COL, f"{DEMAND_COL} AS level")
    series_window = Window.partitionBy(*by)
    descending_window = series_window.orderBy(
        desc("level"), asc_nulls_first(DEMAND_COL)
    )
    demand_stats = {
        "peak": F.max(DEMAND_COL).over(series_window),
        "mean_val": avg(DEMAND_COL).over(series_window),
        "breach_days": count(DEMAND_COL).over(descending_window),
    }
    ranked = steps.unionByName(days, allowMissingColumns=True).withColumns(demand_stats)
    return ranked.filter(f"{DEMAND_COL} IS NULL").select(
        *by,
        "plan_name",
        "step",
        "holding",
        round_half_up(percent("peak", "holding"), 2).alias("peak_utilization_pct"),
        round_half_up(percent("mean_val", "holding"), 2).alias("avg_utilization_pct"),
        expr("holding - peak AS headroom"),
        "breach_days",
    )


def get_daily_holdings(plans: DataFrame, period: Period) -> DataFrame:
    """Return each plan's effective `holding` for each `date` in the period; later steps win ties."""
    plan_window = Window.partitionBy("plan_name").orderBy("effective_on", "step")
    steps = plans.withColumn("replaced_on", lead("effective_on").over(plan_window))
    last_day = f"coalesce(date_sub(replaced_on, 1), DATE'{period.end}')"
    days = explode(date_range_in_period("effective_on", last_day, period))
    return steps.select("plan_name", days.alias("date"), expr("keys_held AS holding"))


def compute_utilization(
    daily: DataFrame, holdings: DataFrame, sizing: Sizing = SIZING
) -> DataFrame:
    """Compute daily utilization of each plan's holding, flagging days that reach the alert threshold."""
    alert_threshold = f"{sizing.alert_pct} * CAST(holding AS DECIMAL(20))"
    return holdings.join(daily, "date").select(
        "plan_name",
        "date",
        "holding",
        DEMAND_COL,
        round_half_up(percent(DEMAND_COL, "holding"), 2).alias("utilization_pct"),
        expr(f"holding - {DEMAND_COL} AS headroom"),
        expr(f"100 * {DEMAND_COL} >= {alert_threshold} AS alert"),
    )


def service_capacity_summary(
    package_daily: DataFrame, holders: DataFrame, sizing: Sizing = SIZING
) -> DataFrame:
    """Compute each package's pool size, and its peak demand as a percentage of its subscribers."""
    subscriber_counts = holders.groupBy("service_id").agg(
        expr("count(*) AS subscribers")
    )
    return subscriber_counts.join(
        describe(package_daily, ["service_id"]), "service_id", "left"
    ).select(
        "service_id",
        "subscribers",
        expr("coalesce(days, 0) AS total_days"),
        expr("mean_val AS avg_daily_demand"),
        expr("std_val AS std_deviation"),
        expr("max_keys AS peak_keys"),
        safe_ceiling(sizing).alias("recommended_ceiling"),
        percent("max_keys", "subscribers").alias("peak_share_pct"),
    )
