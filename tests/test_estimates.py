"""Test approximate queries against exact results computed in DuckDB."""

import math
from fractions import Fraction

import pytest

from poolsight.jobs import planning
from poolsight.plans import estimates
from poolsight.plans.series_sql import ACTIVITY_CTES, IN_HISTORY_PERIOD
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(result_df, data_dir, exact_sql, num_approx_cols):
    """Assert that the last `num_approx_cols` columns are within 5% or 2, and the rest match exactly."""
    exact_rows = run_sql(data_dir, f"WITH {ACTIVITY_CTES} {exact_sql}").fetchall()
    exact_by_key = {
        row[:-num_approx_cols]: row[-num_approx_cols:] for row in exact_rows
    }
    actual_rows = result_df.collect()
    assert len(actual_rows) == len(exact_by_key)
    for row in actual_rows:
        assert row[-num_approx_cols:] == pytest.approx(
            exact_by_key[row[:-num_approx_cols]], rel=0.05, abs=2
        )


def test_approx_daily_demand_is_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT date, count(*), count(DISTINCT customer_id) FROM activity
                WHERE date {IN_HISTORY_PERIOD} GROUP BY date"""
    assert_estimates(
        estimates.approx_daily_demand(spark, data_dir), data_dir, exact_sql, 1
    )


def test_approx_period_demand_reads_stored_sketches_of_bounded_size(
    spark, data_dir, store
):
    exact_sql = f"""
    SELECT grain, start, count(DISTINCT date), count(DISTINCT customer_id) FROM (
        SELECT *, unnest(['week', 'month', 'all']) AS grain,
            unnest([date_trunc('week', date), date_trunc('month', date), '2019-06-01'])::DATE
                AS start
        FROM activity WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD}
    ) GROUP BY ALL"""
    result_df = planning.approx_period_demand(spark, data_dir, store=store)
    assert_estimates(result_df, data_dir, exact_sql, 1)
    assert all("daily_sketches" in path for path in result_df.inputFiles())
    assert store.table("daily_sketches").filter("length(customers) > 17000").isEmpty()


def test_approx_log_profile_is_within_tolerance(spark, data_dir):
    exact_sql = """SELECT tbl, date_trunc('month', date)::DATE, count(*), count(DISTINCT customer_id),
                   count(DISTINCT item) FROM logs GROUP BY ALL"""
    assert_estimates(
        estimates.approx_log_profile(spark, data_dir), data_dir, exact_sql, 2
    )


def test_approx_usage_quartiles_have_rank_error_within_half_percent(spark, data_dir):
    usage_sql = f"""
    WITH {ACTIVITY_CTES}
    SELECT month, list(uses ORDER BY uses) FROM (
        SELECT date_trunc('month', date)::DATE AS month, count(*) AS uses FROM activity
        WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD} GROUP BY month, customer_id
    ) GROUP BY month"""
    usage_by_month = dict(run_sql(data_dir, usage_sql).fetchall())
    monthly_rows = estimates.approx_usage_quartiles(spark, data_dir).collect()
    assert sorted(row.month_start for row in monthly_rows) == sorted(usage_by_month)
    for row in monthly_rows:
        usage_counts = usage_by_month[row.month_start]
        assert row.customers == len(usage_counts)
        assert row.iqr_upper == row.q3 + 1.5 * (row.q3 - row.q1)
        for col_name, per_mille in {
            "q1": 250,
            "median": 500,
            "q3": 750,
            "p99": 990,
        }.items():
            min_rank, max_rank = (
                math.ceil(Fraction(per_mille + offset, 1000) * len(usage_counts))
                for offset in (-5, 5)
            )
            assert row[col_name] in usage_counts[min_rank - 1 : max_rank]
