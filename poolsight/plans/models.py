"""Queries that model historical demand and forecast future demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr

from poolsight.functions.days import is_in_period
from poolsight.functions.masks import blocks_in_period
from poolsight.operators import arima, customer_model, forecast, growth
from poolsight.operators.demand import compute_package_demand
from poolsight.operators.quality import find_outage_days
from poolsight.plans.series import (
    load_history_masks,
    load_history_series,
    load_study_series,
)
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.files import checkpointed
from poolsight.sources.schemas import LOGS, REQUEST_LOG
from poolsight.sources.tables import TableFolder, select_tables


def _load_daily_contracts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    subscriptions = TableFolder(spark, data_dir)["subscriptions"]
    return growth.count_daily_contracts(subscriptions, settings.history, settings.rules)


def active_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active contracts and entitled subscribers per day over the history period."""
    subscriptions = TableFolder(spark, data_dir)["subscriptions"]
    return growth.count_active_contracts(
        subscriptions, settings.history, settings.rules
    )


def demand_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of daily demand on active contracts over the history period."""
    daily = load_history_series(spark, data_dir, settings)
    return growth.fit_demand_regression(
        daily, _load_daily_contracts(spark, data_dir, settings)
    )


def demand_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project daily demand for subscriber growth scenarios of up to 100%."""
    regression = demand_regression(spark, data_dir, settings)
    return growth.project_demand(
        regression, _load_daily_contracts(spark, data_dir, settings)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast demand for the seven days after the study period."""
    daily = load_study_series(spark, data_dir, settings)
    return forecast.forecast_demand(daily, settings.study).drop("phi")


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast against a seasonal naive baseline on the last 26 weeks of history."""
    return forecast.forecast_backtest(
        load_history_series(spark, data_dir, settings), settings.history
    )


def arima_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the four weeks after the history period with 80% and 95% prediction intervals.

    `series` is "overall" for the merged demand, or "service_<id>" for the requests of one package's
    subscribers. Outage days, when a series' source logs have no customer IDs, are treated as missing.
    """
    tables = TableFolder(spark, data_dir)
    requests = tables["key_requests"]
    subscriptions = tables["subscriptions"]
    package_demand = compute_package_demand(
        requests, subscriptions, settings.history, settings.rules
    )
    overall_demand = load_history_series(spark, data_dir, settings)
    series_name = expr("coalesce(concat('service_', service_id), 'overall')")
    daily = checkpointed(
        package_demand.unionByName(overall_demand, allowMissingColumns=True).withColumn(
            "series", series_name
        )
    )

    def get_outages(series_filter: str, log_names: tuple[str, ...]) -> DataFrame:
        series_names = (
            daily.filter(series_filter).select(collect_set("series")).scalar()
        )
        outage_days = find_outage_days(
            select_tables(tables, log_names), settings.history
        ).withColumn("names", series_names)
        return outage_days.select("date", explode("names").alias("series"))

    outages = get_outages("series = 'overall'", LOGS).union(
        get_outages("series <> 'overall'", (REQUEST_LOG,))
    )
    return arima.arima_forecast(daily, settings.history, by=["series"], outages=outages)


def customer_demand_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each customer's daily probability of needing a key in the last month of history.

    The model is trained on the earlier months. Summing a day's probabilities gives a bottom-up
    demand forecast for recently active customers.
    """
    masks = checkpointed(load_history_masks(spark, data_dir, settings))
    examples = customer_model.build_customer_examples(masks)
    holdout_period = settings.history.last_month
    train_start_expr = (
        f"date_add(DATE'{settings.history.start}', {customer_model.LOOKBACK_DAYS})"
    )
    train_examples = examples.filter(
        f"date >= {train_start_expr} AND date < DATE'{holdout_period.start}'"
    )
    log_odds = customer_model.fit_log_odds(train_examples)
    first_block = blocks_in_period(
        holdout_period.extended_back(customer_model.LOOKBACK_DAYS)
    ).start
    recent_examples = customer_model.build_customer_examples(
        masks.filter(col("block") >= first_block)
    )
    return customer_model.predict(
        recent_examples.filter(is_in_period(holdout_period)), log_odds
    )
