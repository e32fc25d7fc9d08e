"""Tests for statistics, outlier detection and capacity sizing on series with known results."""

import statistics as brute

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from poolsight import Period, Sizing
from poolsight.functions.frames import union_with_label
from poolsight.operators import (
    capacity,
    clipping,
    forecast,
    growth,
    outliers,
    statistics,
    trends,
)
from poolsight.operators.demand import DEMAND_COL
from poolsight.settings import DEFAULTS
from tests.support import (
    assert_same_rows,
    day,
    make_input_df,
    collect_sorted_rows,
    series,
)

# Sixty days of synthetic demand from 2020-04-03, with weekly seasonality and a downward trend.
SIXTY_DAY_DEMAND = [int(value) for value in """
    12275 13932 14109 12109 12069 12371 12198 12422 13047 13218
    12141 11929 11782 11543 11821 12634 12487 10793 11100 11260
    11440 11234 12407 12666 10292 10013 11164 10583 11493 12381
    13508  9956 10661 11254 10528 11464 12379 11676 10061 10069
     9871  9043 10525 11335 11966  9644  9755  9179  9886 10195
    11146 11150  9670  9105  9033  9034  9549 10080 10174  9032
    """.split()]


@pytest.fixture(scope="module")
def daily(spark):
    return series(spark, SIXTY_DAY_DEMAND)


def test_demand_summary(daily):
    assert collect_sorted_rows(statistics.demand_summary(daily)) == [
        (60, 11164, 1304, 9032, 14109, 10061, 11234, 12141, 4.22, 16527)
    ]


def test_monthly_trend_is_sorted_with_month_over_month_change(daily):
    trend_df = trends.monthly_trend(daily)
    assert trend_df.select(
        "month_name", "avg_keys", "std_dev", "mom_change_pct"
    ).collect() == [
        ("April", 11966, 982, None),
        ("May", 10509, 1133, -12.2),
        ("June", 9032, None, -14.1),
    ]


def test_friday_counts_as_weekday_but_is_excluded_from_baseline(daily):
    day_type_rows = collect_sorted_rows(statistics.day_type_split(daily))
    assert day_type_rows == [("Weekday", 42, 10703, 1083), ("Weekend", 18, 12239, 1152)]
    assert statistics.weekend_premium(daily).first().premium_pct == 15.9


def test_cutoff_date_belongs_to_later_period(daily):
    periods_df = statistics.period_comparison(
        daily, DEFAULTS.cutoff, ("before", "after")
    )
    assert collect_sorted_rows(periods_df, "period", "days", "avg_keys", "std_dev") == [
        ("after", 40, 10615, 1139),
        ("before", 20, 12262, 846),
    ]


def test_outlier_fences_by_quantile_method(daily):
    fences_df = outliers.outlier_fences(
        daily, quantiles=("approx", "discrete", "linear")
    )
    assert collect_sorted_rows(
        fences_df, "quantiles", *map(F.round, outliers.FENCE_COLS)
    ) == [
        ("approx", 13773, 8555, 15261, 6941),
        ("discrete", 13773, 8555, 15261, 6941),
        ("linear", 13773, 8555, 15288, 6935),
    ]
    with pytest.raises(ValueError, match="quantiles must be one of"):
        outliers.outlier_fences(daily, quantiles=("nearest",))


def test_outlier_methods_disagree_on_first_weekend(daily):
    flagged_df = outliers.flag_outliers(daily)
    assert outliers.outlier_report(flagged_df).select(
        DEMAND_COL, "analysis_note"
    ).collect() == [
        (13932, outliers.DISAGREE_NOTE),
        (14109, outliers.DISAGREE_NOTE),
    ]
    assert collect_sorted_rows(outliers.outlier_summary(flagged_df)) == [
        ("HIGH", "Normal", 2, 14021)
    ]


def test_capacity_sizing(daily):
    assert collect_sorted_rows(capacity.capacity_summary(daily)) == [
        (11164, 1304, 14109, 334000, 380000, 4.22, 16527, 317473, 95.1)
    ]
    assert capacity.capacity_recommendation(daily).first()[2:] == (16000, 318000, 95.2)
    coverage = collect_sorted_rows(
        capacity.ceiling_coverage(daily), "level", "days_covered", "coverage_pct"
    )
    assert coverage == [("buffered", 60, 100), ("sigma_upper", 58, 96.7)]


def test_undersized_pool_has_negative_excess(spark):
    sizing = Sizing(held=10, k_sigma=1, buffer=0.5)
    summary = capacity.capacity_summary(series(spark, [8, 10, 12]), sizing).first()
    assert summary[-4:] == (120, 18, -8, -80)


@pytest.mark.parametrize(
    ("values", "last_flags"),
    [
        ([5], ("Normal", "Normal")),
        ([7, 7, 7, 7], ("Normal", "Normal")),
        ([1, 2, 3, 4, 7], ("Normal", "Normal")),
        ([1, 2, 3, 4, 8], ("Normal", "HIGH")),
        ([100] * 19 + [0], ("LOW", "LOW")),
    ],
)
def test_flags_only_values_strictly_outside_fences(spark, values, last_flags):
    flagged_df = outliers.flag_outliers(series(spark, values))
    assert (
        collect_sorted_rows(flagged_df, "date", *outliers.FLAG_COLS)[-1][1:]
        == last_flags
    )


def test_rounds_half_away_from_zero(spark):
    assert statistics.demand_summary(series(spark, [2, 3])).first().mean_daily_keys == 3
    assert (
        statistics.demand_summary(series(spark, [11, 10, 10, 10])).first().std_dev == 1
    )
    declining_df = series(spark, {"2020-04-01": 400, "2020-05-01": 399})
    assert trends.monthly_trend(declining_df).collect()[-1].mom_change_pct == -0.3


def test_rolling_average_uses_row_window_unless_calendar_days_is_set(spark):
    sparse_df = series(spark, {"2020-04-03": 10, "2020-04-20": 20})
    assert trends.rolling_average(sparse_df).collect()[-1].rolling_7day_avg == 15
    assert (
        trends.rolling_average(sparse_df, calendar_days=True)
        .collect()[-1]
        .rolling_7day_avg
        == 20
    )


def test_monthly_trend_across_year_boundary(spark):
    year_boundary_df = series(spark, {"2020-12-31": 100, "2021-01-01": 150})
    assert trends.monthly_trend(year_boundary_df).collect()[-1].mom_change_pct == -33.3
    assert (
        trends.monthly_trend(year_boundary_df, with_year=True)
        .collect()[-1]
        .mom_change_pct
        == 50
    )


def test_demand_equal_to_capacity_is_not_a_breach(spark):
    steps = [
        ("plan", step, day("2020-01-01"), pool_size)
        for step, pool_size in enumerate([9, 5, 5, 0], 1)
    ]
    plans_df = make_input_df(spark, "holding_plans", steps)
    drawdown_df = capacity.drawdown_plan(series(spark, [0, 5, 5, 6]), plans_df)
    assert collect_sorted_rows(
        drawdown_df, "step", "avg_utilization_pct", "breach_days"
    ) == [
        (1, 44.44, 0),
        (2, 80, 1),
        (3, 80, 1),
        (4, None, 3),
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [1, 2] * 10 + [5**power for power in range(2, 14)]
    clipped_stats = clipping.clipped_ceiling(series(spark, values)).first()
    assert clipped_stats[:3] == (32, 20, 12)
    assert clipped_stats.std_dev == pytest.approx(brute.stdev(values[:20]))


@pytest.mark.parametrize(
    ("keys", "contracts", "fit"),
    [
        ([7, 9, 13], [1, 2, 4], (3, 2.0, 5.0, 1.0)),
        ([7, 7, 7], [1, 2, 4], (3, 0.0, 7.0, 1.0)),
        ([7, 9, 13], [2, 2, 2], (3, None, None, None)),
        ([7], [1], (1, None, None, None)),
    ],
)
def test_fit_demand_regression(spark, keys, contracts, fit):
    contracts_df = series(spark, contracts).select(
        "date", col(DEMAND_COL).alias("contracts")
    )
    assert_same_rows(
        collect_sorted_rows(
            growth.fit_demand_regression(series(spark, keys), contracts_df)
        ),
        [fit],
    )


def test_forecast_extrapolates_linear_trend_and_weekly_seasonality_exactly(spark):
    values = [100 + 3 * t + 20 * (t % 7 == 1) for t in range(67)]
    forecast_df = forecast.forecast_demand(series(spark, values[:60]), DEFAULTS.study)
    assert [row.forecast for row in forecast_df.orderBy("step").collect()] == values[
        60:
    ]
    with pytest.raises(ValueError, match="at least 9 days"):
        forecast.forecast_demand(
            series(spark, [1]), Period(day("2020-04-03"), day("2020-04-10"))
        )


PER_SERIES_OPERATORS = {
    "demand_summary": statistics.demand_summary,
    "weekday_profile": statistics.weekday_profile,
    "day_type_split": statistics.day_type_split,
    "weekend_premium": statistics.weekend_premium,
    "peak_day": statistics.peak_day,
    "relative_spread": statistics.relative_spread,
    "monthly_trend": trends.monthly_trend,
    "seasonal_cycle": trends.seasonal_cycle,
    "rolling_average": trends.rolling_average,
    "outlier_fences": outliers.outlier_fences,
    "outlier_report": lambda df, by: outliers.outlier_report(
        outliers.flag_outliers(df, by=by), by
    ),
    "outlier_summary": lambda df, by: outliers.outlier_summary(
        outliers.flag_outliers(df, by=by), by
    ),
    "weekday_adjusted_outliers": outliers.weekday_adjusted_outliers,
    "capacity_summary": capacity.capacity_summary,
    "capacity_recommendation": capacity.capacity_recommendation,
    "ceiling_coverage": capacity.ceiling_coverage,
    "ceiling_backtest": capacity.ceiling_backtest,
    "forecast_backtest": lambda df, by: forecast.forecast_backtest(
        df, DEFAULTS.study, 7, by=by
    ),
}


@pytest.mark.parametrize("name", PER_SERIES_OPERATORS)
def test_grouped_results_match_per_series_results(spark, daily, name):
    operator = PER_SERIES_OPERATORS[name]
    series_by_region = {"north": daily, "south": series(spark, [3, 4] * 10 + [40])}
    grouped_df = operator(union_with_label(series_by_region, "region"), by=["region"])
    per_series_df = union_with_label(
        {region: operator(df, by=()) for region, df in series_by_region.items()},
        "region",
    )
    assert_same_rows(
        collect_sorted_rows(grouped_df), collect_sorted_rows(per_series_df)
    )
