"""Budgeting model that regresses log demand on the subscriber base, day of week and known events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, covar_pop, expr

from poolsight.operators.demand import DEMAND_COL

# SQL feature expressions over the output of `build_model_dataset`. Sunday is the reference
# category for the day-of-week dummy variables.
FEATURE_EXPRS = {
    "log_contracts": "log1p(contracts)",
    "monday": "IF(dayofweek(date) = 2, 1D, 0D)",
    "tuesday": "IF(dayofweek(date) = 3, 1D, 0D)",
    "wednesday": "IF(dayofweek(date) = 4, 1D, 0D)",
    "thursday": "IF(dayofweek(date) = 5, 1D, 0D)",
    "friday": "IF(dayofweek(date) = 6, 1D, 0D)",
    "saturday": "IF(dayofweek(date) = 7, 1D, 0D)",
    "event": "IF(in_event, 1D, 0D)",
}
INTERCEPT = "intercept"

# Singular values of the feature covariance matrix below this fraction of the largest count as zero.
RANK_CUTOFF = 1e-12


def build_model_dataset(
    daily: DataFrame, contracts: DataFrame, event_dates: DataFrame, test_from: date
) -> DataFrame:
    """Return daily demand with `contracts`, `in_event` and `split` ("train" or "test") columns."""
    event_flags = event_dates.selectExpr("date", "true AS in_event").distinct()
    return (
        daily.join(contracts, "date")
        .join(event_flags, "date", "left")
        .selectExpr(
            "date",
            f"IF(date < DATE'{test_from}', 'train', 'test') AS split",
            DEMAND_COL,
            "contracts",
            "coalesce(in_event, false) AS in_event",
        )
    )


def fit_coefficients(dataset: DataFrame) -> dict[str, float]:
    """Fit least-squares coefficients and an intercept for ln(1 + demand) on the training split.

    Spark aggregates the rows into a covariance matrix. The minimum-norm solution keeps the fit
    exact when features are constant or collinear, for example when the calendar has no events.
    """
    variables_expr = f"array({', '.join(FEATURE_EXPRS.values())}, log1p({DEMAND_COL}))"
    moments = (
        dataset.filter("split = 'train'")
        .selectExpr(f"{variables_expr} AS variables")
        .selectExpr("variables", "posexplode(variables) AS (i, x)")
        .selectExpr("i", "x", "posexplode(variables) AS (j, y)")
        .groupBy("i", "j")
        .agg(avg("x"), covar_pop("x", "y"))
    )
    num_variables = len(FEATURE_EXPRS) + 1
    means = np.zeros(num_variables)
    covariances = np.zeros((num_variables, num_variables))
    for i, j, mean, covariance in moments.collect():
        means[i], covariances[i, j] = mean, covariance
    coefficients = np.linalg.lstsq(
        covariances[:-1, :-1], covariances[:-1, -1], rcond=RANK_CUTOFF
    )[0]
    intercept = float(means[-1] - means[:-1] @ coefficients)
    return {
        INTERCEPT: intercept,
        **dict(zip(FEATURE_EXPRS, coefficients.tolist(), strict=True)),
    }


def create_coefficients_df(
    spark: SparkSession, coefficients: Mapping[str, float]
) -> DataFrame:
    """Return the fitted coefficients as a DataFrame with `term` and `effect` columns."""
    map_entries = ", ".join(
        f"'{term}', {coefficient!r}D" for term, coefficient in coefficients.items()
    )
    return spark.sql(f"SELECT explode(map({map_entries})) AS (term, effect)")


def predict(dataset: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """Return each day's actual demand and the `predicted_keys` from the fitted coefficients."""
    weighted_sum_expr = " + ".join(
        f"{coefficients[name]!r}D * {sql}" for name, sql in FEATURE_EXPRS.items()
    )
    prediction_expr = f"expm1({coefficients[INTERCEPT]!r}D + {weighted_sum_expr})"
    return dataset.selectExpr(
        "date", "split", DEMAND_COL, f"{prediction_expr} AS predicted_keys"
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute each split's day count and MAE, both in keys and as a percentage of mean demand."""
    return predictions.groupBy("split").agg(
        expr("count(*) AS days"),
        expr(f"avg(abs(predicted_keys - {DEMAND_COL})) AS mae"),
        expr(
            f"try_divide(100 * sum(abs(predicted_keys - {DEMAND_COL})), sum({DEMAND_COL})) AS error_pct"
        ),
    )
