"""Jobs that persist reusable planning artifacts: daily sketches and a fitted budget model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from poolsight.operators import seasonal_model, sketches
from poolsight.operators.activity import build_activity_masks, get_activity_rows
from poolsight.operators.demand import compute_daily_demand
from poolsight.operators.events import explode_event_dates
from poolsight.operators.growth import count_daily_contracts
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder

log = logging.getLogger(__name__)


def approx_period_demand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Save `daily_sketches` and use them to estimate weekly, monthly and total distinct key users."""
    store = store or Store(spark)
    activity_df = get_activity_rows(
        TableFolder(spark, data_dir), settings.history, settings.rules
    )
    sketches_df = store.save("daily_sketches", sketches.daily_sketches(activity_df))
    return sketches.estimate_period_demand(sketches_df, settings.history)


def seasonal_demand_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Fit the budget model with the last month of history held out, and predict daily demand.

    Saves the coefficients to `seasonal_model_effects` and the train and test errors to
    `seasonal_model_errors`.
    """
    store = store or Store(spark)
    tables = TableFolder(spark, data_dir)
    period = settings.history
    rules = settings.rules
    dataset_df = seasonal_model.build_model_dataset(
        compute_daily_demand(build_activity_masks(tables, period, rules)),
        count_daily_contracts(tables["subscriptions"], period, rules),
        explode_event_dates(tables["event_calendar"], period),
        test_from=period.last_month.start,
    )
    dataset_df = store.save("seasonal_model_days", dataset_df)
    coefficients = seasonal_model.fit_coefficients(dataset_df)
    log.info("fitted effects on ln(1 + demand): %s", coefficients)
    predictions_df = seasonal_model.predict(dataset_df, coefficients)
    store.save_all(
        {
            "seasonal_model_effects": seasonal_model.create_coefficients_df(
                spark, coefficients
            ),
            "seasonal_model_errors": seasonal_model.compute_prediction_errors(
                predictions_df
            ),
        }
    )
    return predictions_df
