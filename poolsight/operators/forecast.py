"""Demand forecasting with a seasonal autoregressive model, for any number of series at once.

With z(t) = y(t) - y(t - season), the model is z(t) = c + phi * z(t - 1), fitted by least squares.
A day's forecast is the demand one season earlier plus its predicted z. Inactive days count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from poolsight.functions.days import DAYS_PER_WEEK
from poolsight.functions.numbers import snap_to_zero
from poolsight.operators.demand import build_demand_arrays
from poolsight.settings import Period


def forecast_demand(
    daily: DataFrame,
    period: Period,
    season_length: int = DAYS_PER_WEEK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forecast the `season_length` days after the period for each series, with the fitted `phi`."""
    period.require_days(_min_training_days(season_length))
    return _forecast_next_season(
        build_demand_arrays(daily, period, by), season_length, by
    ).select(
        *by,
        expr(f"date_add(DATE'{period.end}', step) AS date"),
        "step",
        snap_to_zero(col("phi")).alias("phi"),
        snap_to_zero(col("forecast")).alias("forecast"),
    )


def forecast_backtest(
    daily: DataFrame,
    period: Period,
    trials: int = 26,
    season_length: int = DAYS_PER_WEEK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean absolute error of the model and a seasonal naive baseline on past seasons.

    Each of the period's last `trials` seasons is forecast from the data up to its `origin`, the day
    before it starts. Raises ValueError if the period is too short for that many trials.
    """
    period.require_days(_min_training_days(season_length) + trials * season_length)
    training_sizes = f"sequence({period.days - trials * season_length}, {period.days - season_length}, {season_length})"
    folds = (
        build_demand_arrays(daily, period, by)
        .selectExpr("*", f"explode({training_sizes}) AS known")
        .selectExpr(
            *by,
            f"date_add(DATE'{period.start}', known - 1) AS origin",
            f"slice(demand, known + 1, {season_length}) AS actual",
            "slice(demand, 1, known) AS demand",
        )
    )
    return (
        _forecast_next_season(folds, season_length, [*by, "origin", "actual"])
        .groupBy(*by, "origin")
        .agg(
            expr("avg(abs(forecast - actual[step - 1])) AS model_mae"),
            expr("avg(abs(naive - actual[step - 1])) AS naive_mae"),
        )
    )


def _min_training_days(season_length: int) -> int:
    """Return the number of days needed for one pair of consecutive seasonal differences."""
    return season_length + 2


def _forecast_next_season(
    series: DataFrame, season_length: int, keys: Sequence[str]
) -> DataFrame:
    """Fit the model to each row's `demand` array and return a row per `step` of the next season."""
    # `recent` holds the last season plus the preceding day, which is needed to compute the last z.
    seasonal_diffs = (
        series.selectExpr(
            "*", f"slice(demand, -{season_length + 1}, {season_length + 1}) AS recent"
        )
        .selectExpr(
            "*", f"explode(sequence({season_length + 1}, size(demand) - 1)) AS t"
        )
        .selectExpr(
            *keys,
            "recent",
            f"demand[t] - demand[t - {season_length}] AS z",
            f"demand[t - 1] - demand[t - {season_length + 1}] AS z_before",
        )
    )
    coefficients = seasonal_diffs.groupBy(*keys, "recent").agg(
        expr("coalesce(regr_slope(z, z_before), 0D) AS phi"),
        expr("coalesce(regr_intercept(z, z_before), avg(z)) AS c"),
    )
    last_z = f"CAST(recent[{season_length}] - recent[0] AS DOUBLE)"
    predicted_z = f"aggregate(sequence(1, step), {last_z}, (z, day) -> c + phi * z)"
    return coefficients.selectExpr(
        "*", f"explode(sequence(1, {season_length})) AS step"
    ).selectExpr(
        *keys,
        "step",
        "phi",
        "recent[step] AS naive",
        f"recent[step] + {predicted_z} AS forecast",
    )
