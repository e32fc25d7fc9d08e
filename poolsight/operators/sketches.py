"""Fast approximate aggregations for very large logs, shuffling sketches instead of customer IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_estimate

from poolsight.functions.days import with_event_date, month_start
from poolsight.functions.frames import union_with_label
from poolsight.operators.activity import with_subscribed_flag
from poolsight.settings import RULES, SIZING, Period, Rules, Sizing
from poolsight.sources.schemas import REQUEST_LOG
from poolsight.sources.tables import Tables

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, and a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
USAGE_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def _build_hll_sketch(value_expr: str) -> Column:
    return expr(f"hll_sketch_agg({value_expr}, {HLL_LG_CONFIG_K})")


def _estimate_distinct_count(value_expr: str) -> Column:
    return hll_sketch_estimate(_build_hll_sketch(value_expr))


def estimate_daily_demand(activity: DataFrame) -> DataFrame:
    """Return the exact activity row count and estimated key demand for each day."""
    return activity.groupBy("date").agg(
        expr("count(*) AS activity_rows"),
        _estimate_distinct_count("customer_id").alias("approx_keys"),
    )


def daily_sketches(activity: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of non-null customer IDs for each source log and day."""
    identified_activity = activity.filter("customer_id IS NOT NULL")
    return identified_activity.groupBy("source", "date").agg(
        _build_hll_sketch("customer_id").alias("customers")
    )


def estimate_period_demand(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate weekly, monthly and overall distinct customers from `daily_sketches` output."""
    grain_map_expr = (
        f"map('week', trunc(date, 'week'), 'month', trunc(date, 'month'), "
        f"'all', DATE'{period.start}')"
    )
    return (
        sketches.groupBy("date")
        .agg(expr("hll_union_agg(customers) AS customers"))
        .selectExpr("customers", f"explode({grain_map_expr}) AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            expr("count(*) AS days"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
        )
    )


def estimate_log_profile(logs: Tables) -> DataFrame:
    """Count rows and estimate distinct customers and titles or devices per raw log and month."""

    def profile_log(log: DataFrame) -> DataFrame:
        # HLL sketches ignore empty strings, which are valid device IDs, so prefix each ID.
        item_expr = (
            "content_id" if "content_id" in log.columns else "concat('#', device_id)"
        )
        return (
            with_event_date(log)
            .groupBy(month_start())
            .agg(
                expr("count(*) AS rows"),
                _estimate_distinct_count("customer_id").alias("approx_customers"),
                _estimate_distinct_count(item_expr).alias("approx_items"),
            )
        )

    return union_with_label(
        {name: profile_log(log) for name, log in logs.items()}, "tbl"
    )


def estimate_usage_quartiles(
    events: DataFrame,
    subscriptions: DataFrame,
    rules: Rules = RULES,
    sizing: Sizing = SIZING,
) -> DataFrame:
    """Estimate monthly quantiles of activity rows per customer, with the upper IQR outlier fence."""
    probabilities = ", ".join(map(str, USAGE_QUANTILES.values()))
    usage = (
        events.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start())
        .agg(
            expr("count(*) AS rows"),
            expr(f"count_if(source <> '{REQUEST_LOG}') AS views"),
        )
    )
    monthly_quantiles = (
        with_subscribed_flag(usage, subscriptions, rules)
        .selectExpr("month_start", "IF(subscribed, rows, views) AS uses")
        .filter("uses > 0")
        .groupBy("month_start")
        .agg(
            expr("count(*) AS customers"),
            expr(
                f"percentile_approx(uses, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(USAGE_QUANTILES)
    )
    return monthly_quantiles.selectExpr(
        "month_start", "customers", *quantile_exprs
    ).selectExpr("*", f"q3 + {sizing.k_iqr}D * (q3 - q1) AS iqr_upper")
