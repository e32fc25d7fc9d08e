"""Estimate the baseline demand of a series by iteratively removing outliers (sigma clipping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from poolsight.functions.numbers import TOLERANCE, safe_ceiling
from poolsight.operators.demand import DEMAND_COL
from poolsight.settings import SIZING, Sizing


def clipped_ceiling(
    daily: DataFrame, sizing: Sizing = SIZING, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the safe ceiling of each series after iterative sigma clipping.

    A series has one value per day, so it fits in an array and all iterations run within that row.
    The number of Spark jobs does not depend on how many iterations any series needs to converge.
    """

    def clip_once(state: Column, _: Column) -> Column:
        clipped = _clipping_state(
            _filter_within_sigma_bounds(state.kept, sizing),
            size(state.kept),
            state.passes + 1,
        )
        return when(size(state.kept) == state.size_before, state).otherwise(clipped)

    series = daily.groupBy(*by).agg(
        expr("count(*) AS total_days"),
        expr(f"sort_array(collect_list({DEMAND_COL})) AS demand"),
    )
    # Every iteration but the last removes at least one day, so one iteration per day is enough.
    final_state = aggregate(
        "demand", _clipping_state(col("demand"), lit(-1), lit(0)), clip_once
    )
    stats = (
        series.select(*by, "total_days", inline(array(final_state)))
        .selectExpr(*by, "total_days", "passes - 1 AS rounds", "explode(kept) AS keys")
        .groupBy(*by, "total_days", "rounds")
        .agg(
            expr("count(*) AS kept_days"),
            expr("avg(keys) AS mean_val"),
            expr("stddev_samp(keys) AS std_val"),
        )
    )
    return stats.select(
        *by,
        "total_days",
        "kept_days",
        "rounds",
        expr("mean_val AS mean_keys"),
        expr("std_val AS std_dev"),
        safe_ceiling(sizing).alias("safe_ceiling"),
    )


def _clipping_state(inliers: Column, size_before: Column, passes: Column) -> Column:
    return struct(
        inliers.alias("kept"), size_before.alias("size_before"), passes.alias("passes")
    )


def _filter_within_sigma_bounds(values: Column, sizing: Sizing) -> Column:
    """Filter an array to the values within its own sigma bounds. A single value is always kept.

    The steps are nested so that each sum is bound to a lambda variable and computed only once.
    """
    count = size(values)

    def clip_around_mean(mean: Column) -> Column:
        def filter_inliers(sum_of_squares: Column) -> Column:
            max_deviation = sizing.k_sigma * sqrt(
                sum_of_squares / greatest(count - 1, lit(1))
            )
            return F.filter(
                values, lambda value: F.abs(value - mean) - max_deviation < TOLERANCE
            )

        return aggregate(
            values,
            lit(0.0),
            lambda acc, value: acc + (value - mean) ** 2,
            filter_inliers,
        )

    return aggregate(
        values,
        lit(0.0),
        lambda acc, value: acc + value,
        lambda total: clip_around_mean(total / count),
    )
