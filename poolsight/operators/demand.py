"""Daily key demand: distinct customers per day, overall and by source, title or package.

A *series* is a DataFrame with one row per `date` that has activity, and that day's demand in
`drm_keys_needed`. Where an operator takes `by`, those are the grouping columns of each series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_distinct, expr

from poolsight.functions.days import with_event_date, with_calendar_labels
from poolsight.functions.frames import allow_skew_join
from poolsight.functions.masks import aggregate_day_masks, is_day_set, explode_mask
from poolsight.functions.numbers import percent, round_half_up
from poolsight.operators.activity import (
    get_customer_requests,
    filter_to_locked_titles,
    get_package_holders,
)
from poolsight.settings import RULES, Period, Rules
from poolsight.sources.schemas import LOGS

DEMAND_COL = "drm_keys_needed"


def compute_daily_demand(masks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the daily demand series, with calendar labels, from activity masks.

    A day with only null customer IDs has demand 0; a day without activity has no row.
    """
    daily = (
        explode_mask(masks)
        .groupBy(*by, "date")
        .agg(expr(f"count(customer_id) AS {DEMAND_COL}"))
    )
    return with_calendar_labels(daily if by else to_single_partition(daily))


def to_single_partition(daily: DataFrame) -> DataFrame:
    """Move a one-row-per-day table into one partition, so grouping and sorting need no shuffle."""
    # `coalesce` would also run the upstream aggregation in a single task, with one hash table per
    # shuffle partition.
    return daily.repartition(1)


def count_customers_in_mask(mask: str) -> Column:
    """Return an aggregate over exploded masks counting known customers with the day set in `mask`."""
    return expr(f"count(customer_id) FILTER (WHERE getbit({mask}, slot) = 1)")


def get_locked_title_viewers(
    views: DataFrame, titles: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return the distinct customer-days with a locked-title view in a single view log."""
    locked_views = filter_to_locked_titles(
        with_event_date(views, period), titles, rules
    )
    return explode_mask(aggregate_day_masks(locked_views, "customer_id")).selectExpr(
        "customer_id", "date AS view_date"
    )


def get_active_customer_days(masks: DataFrame) -> DataFrame:
    """Return every active customer-day, with flags for the logs it appears in."""
    return explode_mask(masks).select(
        "customer_id",
        expr("date AS view_date"),
        is_day_set("views_a").alias("in_views_a"),
        is_day_set("views_b").alias("in_views_b"),
        is_day_set("key_requests").alias("in_requests"),
    )


def compute_source_overlap(masks: DataFrame) -> DataFrame:
    """Count customer-days per combination of source logs, with their percentage of the total."""
    logs = sorted(LOGS)
    combinations = (
        explode_mask(masks.filter("customer_id IS NOT NULL"))
        .groupBy(*(is_day_set(log).alias(log) for log in logs))
        .agg(expr("count(*) AS customer_days"))
    )
    return combinations.select(
        concat_ws("+", *(expr(f"IF({log}, '{log}', NULL)") for log in logs)).alias(
            "sources"
        ),
        "customer_days",
        round_half_up(percent("customer_days", "sum(customer_days) OVER ()"), 1).alias(
            "pct"
        ),
    )


def compute_demand_by_source(masks: DataFrame) -> DataFrame:
    """Return daily demand per log, the deduplicated total and the overcount from summing logs."""
    counts = (
        explode_mask(masks)
        .groupBy("date")
        .agg(
            count_customers_in_mask("views_a").alias("views_a_keys"),
            count_customers_in_mask("views_b").alias("views_b_keys"),
            count_customers_in_mask("key_requests").alias("request_keys"),
            expr(f"count(customer_id) AS {DEMAND_COL}"),
        )
    )
    return counts.selectExpr(
        "*",
        f"views_a_keys + views_b_keys + request_keys - {DEMAND_COL} AS double_counted",
        f"{DEMAND_COL} - request_keys AS missed_by_requests",
    )


def compute_title_demand(
    views: DataFrame, titles: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Count distinct known viewers per day, as one series per locked `content_id`."""
    locked_views = allow_skew_join(filter_to_locked_titles(views, titles, rules))
    return locked_views.groupBy("content_id", "date").agg(
        count_distinct("customer_id").alias(DEMAND_COL)
    )


def compute_package_demand(
    requests: DataFrame, subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Count distinct requesting subscribers per day, as one series per entitling `service_id`."""
    request_masks = aggregate_day_masks(
        get_customer_requests(requests, period, rules), "customer_id"
    )
    package_masks = request_masks.join(
        get_package_holders(subscriptions, rules), "customer_id"
    )
    return compute_daily_demand(package_masks, by=["service_id"])


def build_demand_arrays(
    daily: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series, with a dense `demand` array covering every day of the period.

    Days without activity are 0. The series must lie within the period, which bounds the array size.
    """
    point = f"named_struct('day', datediff(date, DATE'{period.start}'), 'keys', {DEMAND_COL})"
    end_sentinel = f"named_struct('day', {period.days}, 'keys', 0L)"
    points = daily.groupBy(*by).agg(
        expr(
            f"array_append(sort_array(collect_list({point})), {end_sentinel}) AS points"
        )
    )
    gap_days = "p.day - coalesce(get(points, i - 1).day, -1) - 1"
    padded_segments = (
        f"transform(points, (p, i) -> array_repeat(0L, {gap_days}) || array(p.keys))"
    )
    return points.selectExpr(
        *by, f"slice(flatten({padded_segments}), 1, {period.days}) AS demand"
    )


def fill_missing_dates(
    daily: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return the series with a row for every day of the period, filling inactive days with 0."""
    days = build_demand_arrays(daily, period, by).selectExpr(
        *by, f"posexplode(demand) AS (day, {DEMAND_COL})"
    )
    filled = days.selectExpr(
        *by, f"date_add(DATE'{period.start}', day) AS date", DEMAND_COL
    )
    return with_calendar_labels(filled)
