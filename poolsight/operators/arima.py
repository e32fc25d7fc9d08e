"""Seasonal ARIMA forecasts with prediction intervals and per-series order selection.

Spark fits every combination of series and candidate order in parallel and keeps the best model per
series. Models are fitted to ln(1 + demand / unit), since weekly and event effects scale with the
level. The unit is a fixed fraction of the series mean, so doubling a series exactly doubles its
forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string, get, lit, pandas_udf

from poolsight.functions import sarima
from poolsight.functions.days import DAYS_PER_WEEK, is_in_period
from poolsight.operators.demand import DEMAND_COL, build_demand_arrays
from poolsight.settings import Period

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sarima)

MIN_DAYS = 4 * DAYS_PER_WEEK
CANDIDATE_ORDERS = tuple(
    sarima.SarimaOrder(ar, diff, ma, *seasonal)
    for ar, diff, ma in product(range(3), range(2), range(3))
    for seasonal in product(range(2), repeat=3)
)
UNIT_SHARE = 0.05


def arima_forecast(
    daily: DataFrame,
    period: Period,
    horizon: int = 4 * DAYS_PER_WEEK,
    levels: Sequence[int] = (80, 95),
    orders: Sequence[sarima.SarimaOrder] = CANDIDATE_ORDERS,
    by: Sequence[str] = (),
    outages: DataFrame | None = None,
    max_steps: int = sarima.MAX_ITERATIONS,
) -> DataFrame:
    """Forecast each series `horizon` days past the period, using the order with the lowest AICc.

    `forecast` is the median; `lower_<level>` and `upper_<level>` bound each prediction interval.
    `converged` is false if the selected fit was still improving after `max_steps` iterations.

    Missing days count as zero demand, unless `outages` lists them by `by` and `date`. Demand on
    outage days is unknown, and is interpolated from the same weekday in the surrounding weeks.
    """
    period.require_days(MIN_DAYS)
    if outages is not None:
        daily = _mask_outages(daily, outages.where(is_in_period(period)).distinct(), by)
    order_arrays = ", ".join(f"array{tuple(order)}" for order in orders)
    mean = "try_divide(aggregate(observed, 0D, (total, keys) -> total + keys), size(observed))"
    candidates = (
        build_demand_arrays(daily, period, by)
        .selectExpr("*", "array_compact(demand) AS observed")
        .selectExpr("*", f"coalesce({UNIT_SHARE}D * nullif({mean}, 0), 1) AS unit")
        .selectExpr(
            *by, "unit", "transform(demand, keys -> log1p(keys / unit)) AS values"
        )
        .selectExpr("*", f"explode(array({order_arrays})) AS order")
        .repartition(daily.sparkSession.sparkContext.defaultParallelism)
    )
    fits = candidates.select(
        *by, "unit", "order", _fit_sarima(horizon, max_steps).alias("fit")
    )
    lowest_aicc = expr(
        "min(struct(fit.aicc, order, fit.mean, fit.error, fit.converged, unit))"
    )
    best_fits = fits.groupBy(*by).agg(lowest_aicc.alias("best"))
    forecast_steps = best_fits.selectExpr(
        *by, "best.*", f"explode(sequence(1, {horizon})) AS step"
    )
    bounds = [
        _demand_quantile(0.5 + sign * level / 200).alias(f"{side}_{level}")
        for level in levels
        for side, sign in (("lower", -1), ("upper", 1))
    ]
    order_terms = (
        get("order", index) for index in range(len(sarima.SarimaOrder._fields))
    )
    return forecast_steps.select(
        *by,
        expr(f"date_add(DATE'{period.end}', step) AS date"),
        "step",
        _demand_quantile(0.5).alias("forecast"),
        *bounds,
        format_string(
            f"ARIMA(%d,%d,%d)(%d,%d,%d)[{DAYS_PER_WEEK}]", *order_terms
        ).alias("model"),
        "aicc",
        "converged",
    )


def _mask_outages(daily: DataFrame, outages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Set demand to null on each series' outage days."""
    flagged_days = daily.join(
        outages.select(*by, "date", lit(True).alias("down")), [*by, "date"], "full"
    )
    return flagged_days.selectExpr(
        *by, "date", f"IF(down, NULL, {DEMAND_COL}) AS {DEMAND_COL}"
    )


def _fit_sarima(horizon: int, max_steps: int) -> Column:
    """Fit each row's `order` to its `values`, imputing nulls, and return a `sarima.SarimaFit` struct."""

    @pandas_udf(
        "aicc double, mean array<double>, error array<double>, converged boolean"
    )
    def fit_batch(series: pd.Series, orders: pd.Series) -> pd.DataFrame:
        fits = []
        for values, order in zip(series, orders, strict=True):
            imputed = np.array(values, float)
            for weekday_values in (
                imputed[day::DAYS_PER_WEEK] for day in range(DAYS_PER_WEEK)
            ):
                observed = np.flatnonzero(~np.isnan(weekday_values))
                weeks = np.arange(len(weekday_values))
                weekday_values[:] = (
                    np.interp(weeks, observed, weekday_values[observed])
                    if len(observed)
                    else 0
                )
            fits.append(
                sarima.fit(
                    imputed,
                    sarima.SarimaOrder(*order),
                    DAYS_PER_WEEK,
                    horizon,
                    max_steps,
                )
            )
        return pd.DataFrame(fits, columns=sarima.SarimaFit._fields)

    return fit_batch("values", "order")


def _demand_quantile(probability: float) -> Column:
    z_score = NormalDist().inv_cdf(probability)
    return expr(
        f"unit * greatest(expm1(mean[step - 1] + {z_score}D * error[step - 1]), 0D)"
    )
