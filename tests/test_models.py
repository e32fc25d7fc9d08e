"""Validate fitted models against reference fits, known processes and holdout data."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from poolsight import Period, TableFolder
from poolsight.functions import sarima
from poolsight.functions.frames import union_with_label
from poolsight.jobs import planning
from poolsight.operators import arima, customer_model, forecast
from poolsight.operators.activity import build_activity_masks
from poolsight.plans import models
from poolsight.plans.series_sql import ACTIVITY_CTES, SERIES_CTES
from poolsight.settings import DEFAULTS
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    series,
    view,
    write_tables,
)

MODEL_INPUTS_SQL = f"""
WITH {SERIES_CTES}
SELECT date, y, (SELECT count(*) FROM entitling WHERE date - subscribed_on BETWEEN 0 AND 29),
    EXISTS (FROM event_calendar WHERE date BETWEEN first_day AND last_day)
FROM history ORDER BY date
"""

CASES_SQL = f"""
WITH {ACTIVITY_CTES},
pairs AS (SELECT DISTINCT customer_id, date FROM activity WHERE customer_id IS NOT NULL)
SELECT customer_id, date + ago::INT AS day, bool_or(ago = 0) AS needed,
    count(*) FILTER (ago BETWEEN 1 AND 7) AS last_week, count(*) FILTER (ago > 0) AS last_month,
    count(*) FILTER (ago IN (7, 14, 21, 28)) AS same_weekday
FROM pairs, range(29) t(ago) GROUP BY customer_id, day
HAVING last_month > 0 AND day BETWEEN DATE '2019-06-29' AND DATE '2020-06-30'
"""

DEMAND_BY_SERIES_SQL = f"""
WITH {SERIES_CTES}
SELECT 'overall' AS series, date, y FROM history
UNION ALL
SELECT 'service_' || service_id, date, count(DISTINCT customer_id)
FROM entitled_requests JOIN entitling USING (customer_id) GROUP BY ALL
"""
JUNE_START = day("2020-06-01")


@pytest.fixture(scope="module")
def eventless_dir(tmp_path_factory):
    """Write input tables in which the event and contract features are both constant."""
    tables = {**make_edge_case_tables(), "event_calendar": [], "subscriptions": []}
    return write_tables(tmp_path_factory.mktemp("eventless"), **tables)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "eventless_dir"])
def test_seasonal_model_matches_least_squares_on_training_set(
    spark, request, tables, store
):
    data_dir = request.getfixturevalue(tables)
    dates, demand, contracts, events = zip(
        *run_sql(data_dir, MODEL_INPUTS_SQL).fetchall(), strict=True
    )
    weekday_dummies = np.eye(7)[[date.weekday() for date in dates]]
    features = np.column_stack([weekday_dummies, np.log1p(contracts), events])
    train_mask = np.array(dates) < JUNE_START
    coefficients = np.linalg.lstsq(features[train_mask], np.log1p(demand)[train_mask])[
        0
    ]
    splits = np.where(train_mask, "train", "test").tolist()
    expected = zip(
        dates, splits, demand, np.expm1(features @ coefficients).tolist(), strict=True
    )

    predictions_df = planning.seasonal_demand_model(spark, data_dir, store=store)
    assert_same_rows(collect_sorted_rows(predictions_df), expected)
    effects = dict(store.table("seasonal_model_effects").collect())
    assert effects["log_contracts"] == pytest.approx(coefficients[7], abs=1e-9)
    assert effects["monday"] == pytest.approx(coefficients[0] - coefficients[6])
    assert collect_sorted_rows(store.table("seasonal_model_errors"), "split") == [
        ("test",),
        ("train",),
    ]


def test_customer_examples_match_reference_sql(spark, awkward_dir):
    masks_df = build_activity_masks(TableFolder(spark, awkward_dir), DEFAULTS.history)
    examples_df = customer_model.build_customer_examples(masks_df).where(
        "date BETWEEN '2019-06-29' AND '2020-06-30'"
    )
    columns = (
        "customer_id",
        "date",
        "needed_key",
        "last_week",
        "last_month",
        "same_weekday",
    )
    assert_same_rows(
        collect_sorted_rows(examples_df, *columns),
        run_sql(awkward_dir, CASES_SQL).fetchall(),
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_customer_model_beats_base_rate_on_holdout_month(spark, sample_dir):
    examples = run_sql(sample_dir, CASES_SQL).fetchall()
    base_rate = np.mean([example[2] for example in examples if example[1] < JUNE_START])
    predictions = collect_sorted_rows(models.customer_demand_model(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        [example[:3] for example in examples if example[1] >= JUNE_START],
    )

    labels, probabilities = np.array([row[2:] for row in predictions]).T
    assert 0 < probabilities.min() and probabilities.max() < 1
    assert log_loss(labels, probabilities) < 0.9 * log_loss(labels, base_rate)
    assert probabilities.sum() == pytest.approx(labels.sum(), rel=0.2)


def test_customer_model_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["views_a"] += [
        view(customer_id, 1, "2020-06-15 12:00") for customer_id in range(1, 14)
    ]
    columns = "customer_id", "date", "probability"
    baseline, with_extra_views = (
        collect_sorted_rows(
            models.customer_demand_model(spark, data_dir).where("date <= '2020-06-15'"),
            *columns,
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(with_extra_views, baseline)


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    assert models.customer_demand_model(spark, empty_dir).isEmpty()
    assert planning.seasonal_demand_model(spark, empty_dir).isEmpty()


def test_random_walk_forecast_is_flat_with_growing_error():
    random_walk = np.random.default_rng(1).normal(size=300).cumsum()
    fit = sarima.fit(
        random_walk, sarima.SarimaOrder(0, 1, 0, 0, 0, 0), season=7, horizon=9
    )
    assert fit.mean == pytest.approx([random_walk[-1]] * 9)
    assert fit.error == pytest.approx(np.sqrt(np.arange(1, 10)), rel=0.1)


def test_sarima_recovers_known_process_and_aicc_prefers_true_order():
    innovations = np.random.default_rng(2).normal(size=3000)
    values = np.zeros(3000)
    for t in range(8, 3000):
        seasonal_diff = (
            0.7 * (values[t - 1] - values[t - 8])
            + innovations[t]
            - 0.5 * innovations[t - 7]
        )
        values[t] = values[t - 7] + seasonal_diff
    expected_forecast = (
        values[-7] + 0.7 * (values[-1] - values[-8]) - 0.5 * innovations[-7]
    )

    fit = sarima.fit(values, sarima.SarimaOrder(1, 0, 0, 0, 1, 1), season=7, horizon=2)
    assert fit.mean[0] == pytest.approx(expected_forecast, abs=0.1)
    assert fit.error == pytest.approx([1, np.hypot(1, 0.7)], rel=0.05)
    for wrong_order in [(0, 0, 1, 0, 1, 1), (1, 0, 0, 0, 1, 0), (1, 1, 0, 0, 0, 1)]:
        assert (
            fit.aicc
            < sarima.fit(
                values, sarima.SarimaOrder(*wrong_order), season=7, horizon=2
            ).aicc
        )


def test_arima_captures_weekly_seasonality_despite_log_outage(spark):
    noise = np.random.default_rng(3).normal(scale=0.03, size=168)
    values = (1000 * np.tile([1, 1.3, 1.4, 1, 0.9, 0.9, 1], 24) * np.exp(noise)).astype(
        int
    )
    history = values[:140].tolist()
    actual = values[140:]
    history[-3] = 0
    period = Period(day("2020-04-03"), day("2020-04-03") + timedelta(139))
    daily_df = series(spark, history)
    outages_df = daily_df.where("drm_keys_needed = 0").select("date")
    forecast_pdf = (
        arima.arima_forecast(daily_df, period, outages=outages_df)
        .orderBy("step")
        .toPandas()
    )
    assert np.mean(np.abs(forecast_pdf.forecast / actual - 1)) < 0.05
    assert (
        np.mean((forecast_pdf.lower_95 <= actual) & (actual <= forecast_pdf.upper_95))
        > 0.8
    )
    assert (forecast_pdf.upper_95 < 1.3 * forecast_pdf.lower_95).all()


def test_arima_forecast_shape_is_scale_invariant(spark):
    series_by_level = {
        str(level): series(spark, ([level] * 6 + [0]) * 20)
        for level in (5, 1000, 10**6)
    }
    period = Period(day("2020-04-03"), day("2020-04-03") + timedelta(139))
    forecast_df = arima.arima_forecast(
        union_with_label(series_by_level, "level"), period, by=["level"]
    )
    for level, step, predicted in collect_sorted_rows(
        forecast_df, "level", "step", "forecast"
    ):
        assert predicted / int(level) == pytest.approx(float(step % 7 != 0), abs=1e-6)


def test_arima_reports_non_convergence_at_iteration_limit(spark):
    daily_df = series(
        spark, (500 + np.random.default_rng(4).normal(0, 9, 70).cumsum()).astype(int)
    )
    period = Period(day("2020-04-03"), day("2020-04-03") + timedelta(69))
    orders = [sarima.SarimaOrder(1, 0, 1, 0, 0, 0)]
    for max_steps, converged in ((1, False), (sarima.MAX_ITERATIONS, True)):
        forecast_df = arima.arima_forecast(
            daily_df, period, orders=orders, max_steps=max_steps
        )
        assert forecast_df.first().converged is converged


def test_backtest_rejects_too_many_trials_for_period(spark):
    with pytest.raises(ValueError, match="at least 191 days"):
        forecast.forecast_backtest(series(spark, [1] * 60), DEFAULTS.study, trials=26)


def test_arima_accuracy_and_interval_coverage_on_holdout_weeks(spark, sample_dir):
    actual_pdf = run_sql(sample_dir, DEMAND_BY_SERIES_SQL).to_arrow_table().to_pandas()
    forecasts = []
    for train_end in ("2019-11-05", "2020-02-04", "2020-06-02"):
        train_settings = replace(
            DEFAULTS, history=Period(DEFAULTS.history.start, day(train_end))
        )
        forecasts.append(
            models.arima_demand_forecast(spark, sample_dir, train_settings).toPandas()
        )
    eval_pdf = (
        pd.concat(forecasts)
        .merge(actual_pdf, "left", ["series", "date"])
        .fillna({"y": 0})
    )
    assert eval_pdf.groupby("series").date.nunique().tolist() == [3 * 28] * 7
    quantiles = eval_pdf[
        ["lower_95", "lower_80", "forecast", "upper_80", "upper_95"]
    ].to_numpy()
    assert (
        (quantiles >= 0).all()
        and (np.diff(quantiles) >= 0).all()
        and eval_pdf.converged.all()
    )

    # Each service has only a few requests per day in the sample, so count noise dominates its error.
    for mask, max_wape in (
        (eval_pdf.series == "overall", 0.2),
        (eval_pdf.series != "overall", 0.4),
    ):
        subset_pdf = eval_pdf[mask]
        assert (
            np.abs(subset_pdf.forecast - subset_pdf.y).sum()
            < max_wape * subset_pdf.y.sum()
        )
        assert (
            0.7
            < subset_pdf.y.between(subset_pdf.lower_80, subset_pdf.upper_80).mean()
            < 0.92
        )
        assert (
            subset_pdf.y.between(subset_pdf.lower_95, subset_pdf.upper_95).mean() > 0.85
        )
