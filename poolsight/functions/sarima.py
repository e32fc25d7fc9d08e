"""Fit a seasonal ARIMA model to a single time series. Executors only need NumPy.

The fit minimises the conditional sum of squares (Box and Jenkins, "Time Series Analysis", 1970).
Lag polynomials are represented as coefficient arrays in ascending order of power.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 200
MIN_VARIANCE = 1e-12


class SarimaOrder(NamedTuple):
    """Non-seasonal (p, d, q) and seasonal (P, D, Q) orders of a SARIMA model."""

    ar: int
    diff: int
    ma: int
    seasonal_ar: int
    seasonal_diff: int
    seasonal_ma: int


class SarimaFit(NamedTuple):
    """Fit result: corrected AIC, point forecasts, their standard errors and a convergence flag."""

    aicc: float
    mean: list[float]
    error: list[float]
    converged: bool


def fit(
    values: np.ndarray,
    order: SarimaOrder,
    season: int,
    horizon: int,
    max_steps: int = MAX_ITERATIONS,
) -> SarimaFit:
    """Fit the model and forecast `horizon` steps ahead. Undifferenced series are mean-centred.

    Every order is scored on its one-step-ahead residuals after the same two-season warm-up, so the
    AICc is comparable across orders with different differencing.
    """
    level = 0.0 if order.diff or order.seasonal_diff else values.mean()
    diff_lags = [1] * order.diff + [season] * order.seasonal_diff
    diff_poly = reduce(
        np.convolve, (_lag_polynomial(np.ones(1), lag) for lag in diff_lags), np.ones(1)
    )
    differenced = np.convolve(values - level, diff_poly, "valid")
    n_obs = len(values) - 2 * season

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        ar, ma = _arma_polynomials(params, order, season)
        return _divide_power_series(np.convolve(differenced, ar), ma, len(differenced))

    n_coeffs = order.ar + order.ma + order.seasonal_ar + order.seasonal_ma
    params, converged = _least_squares(
        lambda x: compute_residuals(x)[-n_obs:], n_coeffs, max_steps
    )
    ar, ma = _arma_polynomials(params, order, season)
    variance = max(np.mean(compute_residuals(params)[-n_obs:] ** 2), MIN_VARIANCE)
    n_params = n_coeffs + 1 + (not diff_lags)
    aicc = n_obs * np.log(variance) + 2 * n_params * n_obs / (n_obs - n_params - 1)

    extended_diffs = _divide_power_series(
        np.convolve(compute_residuals(params), ma), ar, len(differenced) + horizon
    )
    initial_terms = np.convolve(values - level, diff_poly)[: len(diff_poly) - 1]
    integrated = _divide_power_series(
        np.concatenate([initial_terms, extended_diffs]),
        diff_poly,
        len(values) + horizon,
    )
    impulse_response = _divide_power_series(ma, np.convolve(ar, diff_poly), horizon)
    mean = integrated[-horizon:] + level
    std_error = np.sqrt(variance * np.cumsum(impulse_response**2))
    return SarimaFit(float(aicc), mean.tolist(), std_error.tolist(), converged)


def _lag_polynomial(weights: np.ndarray, step: int) -> np.ndarray:
    """Build the lag polynomial 1 - w1 B^step - w2 B^(2 step) - ..."""
    polynomial = np.zeros(len(weights) * step + 1)
    polynomial[0], polynomial[step::step] = 1.0, -weights
    return polynomial


def _stationary_polynomial(params: np.ndarray, step: int) -> np.ndarray:
    """Map unconstrained parameters to a lag polynomial with all roots outside the unit circle.

    The parameters are transformed into partial autocorrelations for the Durbin-Levinson recursion.
    """
    weights = np.zeros(0)
    for pacf in np.tanh(params):
        weights = np.append(weights - pacf * weights[::-1], pacf)
    return _lag_polynomial(weights, step)


def _arma_polynomials(
    params: np.ndarray, order: SarimaOrder, season: int
) -> tuple[np.ndarray, np.ndarray]:
    nonseasonal = params[: order.ar + order.ma]
    seasonal = params[order.ar + order.ma :]
    ar = np.convolve(
        _stationary_polynomial(nonseasonal[: order.ar], 1),
        _stationary_polynomial(seasonal[: order.seasonal_ar], season),
    )
    ma = np.convolve(
        _stationary_polynomial(nonseasonal[order.ar :], 1),
        _stationary_polynomial(seasonal[order.seasonal_ar :], season),
    )
    return ar, ma


def _divide_power_series(
    numerator: np.ndarray, denominator: np.ndarray, n_terms: int
) -> np.ndarray:
    """Compute the first `n_terms` coefficients of a power series quotient by recursive filtering."""
    feedback = [
        (lag, weight)
        for lag, weight in enumerate(denominator.tolist())
        if lag and weight
    ]
    quotient = [0.0] * len(denominator) + (numerator.tolist() + [0.0] * n_terms)[
        :n_terms
    ]
    for t in range(len(denominator), len(quotient)):
        for lag, weight in feedback:
            quotient[t] -= weight * quotient[t - lag]
    return np.array(quotient[len(denominator) :])


def _least_squares(
    residual_fn: Callable[[np.ndarray], np.ndarray], size: int, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Fit `size` parameters with Levenberg-Marquardt; return them and a convergence flag."""
    params, damping, epsilon = np.zeros(size), 0.1, 1e-6
    residuals = residual_fn(params)
    for _ in range(max_steps if size else 0):
        perturbed_residuals = np.array(
            [residual_fn(params + delta) for delta in np.eye(size) * epsilon]
        )
        jacobian_t = (perturbed_residuals - residuals) / epsilon
        cost = residuals @ residuals
        damping_matrix = damping * max(cost, MIN_VARIANCE) * np.eye(size)
        trial_params = params - np.linalg.solve(
            jacobian_t @ jacobian_t.T + damping_matrix, jacobian_t @ residuals
        )
        trial_residuals = residual_fn(trial_params)
        cost_reduction = cost - trial_residuals @ trial_residuals
        if cost_reduction > 0:
            params, residuals, damping = trial_params, trial_residuals, damping / 4
        else:
            damping *= 10
        if abs(cost_reduction) <= 1e-4 * cost:
            return params, True
    return params, not size
