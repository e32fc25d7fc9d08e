"""Test every exact (non-approximate) query against an independent DuckDB SQL implementation."""

import pytest

from poolsight.jobs import (
    by_day,
    full_run,
    gate,
    incremental,
    jobs_sql,
    reports,
    uploads,
)
from poolsight.plans import (
    capacity,
    capacity_sql,
    demand,
    demand_sql,
    models,
    models_sql,
    outliers,
    outliers_sql,
    quality,
    quality_sql,
    requests,
    requests_sql,
    titles,
    titles_sql,
    trends,
    trends_sql,
)
from poolsight.streaming import (
    closed_days,
    dashboard,
    device_keys,
    intraday,
    live_requests,
    streaming_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    reports.daily_key_demand: demand_sql.DAILY_DEMAND,
    reports.descriptive_stats_report: trends_sql.DEMAND_SUMMARY,
    reports.outlier_report: outliers_sql.OUTLIER_REPORT,
    reports.trend_and_budget_report: capacity_sql.CAPACITY_SUMMARY,
    full_run.full_analysis_run: jobs_sql.FULL_ANALYSIS_RUN,
    uploads.csv_ingest: jobs_sql.CSV_INGEST,
    uploads.catalog_upload_upsert: jobs_sql.CATALOG_UPLOAD_UPSERT,
    incremental.daily_demand_incremental: jobs_sql.DAILY_DEMAND_INCREMENTAL,
    incremental.daily_demand_backfill: jobs_sql.DAILY_DEMAND_BACKFILL,
    gate.delivery_quality_gate: jobs_sql.DELIVERY_FINDINGS,
    by_day.store_logs_by_day: jobs_sql.STORE_LOGS_BY_DAY,
    quality.table_row_counts: quality_sql.TABLE_ROW_COUNTS,
    quality.flag_share: quality_sql.FLAG_SHARE,
    quality.log_profile: quality_sql.LOG_PROFILE,
    quality.null_audit: quality_sql.NULL_AUDIT,
    quality.date_coverage: quality_sql.DATE_COVERAGE,
    quality.devices_per_customer: quality_sql.DEVICES_PER_CUSTOMER,
    quality.duplicate_audit: quality_sql.DUPLICATE_AUDIT,
    quality.view_catalog_audit: quality_sql.VIEW_CATALOG_AUDIT,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    demand.locked_viewers_a: demand_sql.LOCKED_VIEWERS_A,
    demand.locked_viewers_b: demand_sql.LOCKED_VIEWERS_B,
    demand.all_viewers: demand_sql.ALL_VIEWERS,
    demand.daily_demand: demand_sql.DAILY_DEMAND,
    demand.source_overlap: demand_sql.SOURCE_OVERLAP,
    demand.demand_by_source: demand_sql.DEMAND_BY_SOURCE,
    demand.demand_cube: demand_sql.DEMAND_CUBE,
    demand.monthly_customer_flow: demand_sql.MONTHLY_CUSTOMER_FLOW,
    demand.subscriber_usage_frequency: demand_sql.SUBSCRIBER_USAGE_FREQUENCY,
    demand.subscriber_cohort_demand: demand_sql.SUBSCRIBER_COHORT_DEMAND,
    requests.clean_requests: requests_sql.CLEAN_REQUESTS,
    requests.entitled_requesters: requests_sql.ENTITLED_REQUESTERS,
    requests.rejected_requests: requests_sql.REJECTED_REQUESTS,
    requests.ghost_accounts: requests_sql.GHOST_ACCOUNTS,
    requests.entitled_asof: requests_sql.ENTITLED_ASOF,
    requests.entitlement_overcount: requests_sql.ENTITLEMENT_OVERCOUNT,
    requests.daily_device_demand: requests_sql.DAILY_DEVICE_DEMAND,
    requests.idle_key_reclaim: requests_sql.IDLE_KEY_RECLAIM,
    requests.account_device_clusters: requests_sql.ACCOUNT_DEVICE_CLUSTERS,
    trends.demand_summary: trends_sql.DEMAND_SUMMARY,
    trends.weekday_profile: trends_sql.WEEKDAY_PROFILE,
    trends.monthly_trend: trends_sql.MONTHLY_TREND,
    trends.day_type_split: trends_sql.DAY_TYPE_SPLIT,
    trends.rolling_average: trends_sql.ROLLING_AVERAGE,
    trends.period_comparison: trends_sql.PERIOD_COMPARISON,
    trends.weekend_premium: trends_sql.WEEKEND_PREMIUM,
    trends.peak_day: trends_sql.PEAK_DAY,
    trends.relative_spread: trends_sql.RELATIVE_SPREAD,
    trends.seasonal_cycle: trends_sql.SEASONAL_CYCLE,
    outliers.outlier_fences: outliers_sql.OUTLIER_FENCES,
    outliers.outlier_flags: outliers_sql.OUTLIER_FLAGS,
    outliers.outlier_summary: outliers_sql.OUTLIER_SUMMARY,
    outliers.outlier_context: outliers_sql.OUTLIER_CONTEXT,
    outliers.outlier_day_drivers: outliers_sql.OUTLIER_DAY_DRIVERS,
    outliers.weekday_adjusted_outliers: outliers_sql.WEEKDAY_ADJUSTED_OUTLIERS,
    outliers.event_uplift: outliers_sql.EVENT_UPLIFT,
    titles.title_demand_summary: titles_sql.TITLE_DEMAND_SUMMARY,
    titles.title_rolling_average: titles_sql.TITLE_ROLLING_AVERAGE,
    titles.title_outlier_days: titles_sql.TITLE_OUTLIER_DAYS,
    titles.title_clipped_ceiling: titles_sql.TITLE_CLIPPED_CEILING,
    titles.title_demand_forecast: titles_sql.TITLE_DEMAND_FORECAST,
    capacity.capacity_summary: capacity_sql.CAPACITY_SUMMARY,
    capacity.capacity_recommendation: capacity_sql.CAPACITY_RECOMMENDATION,
    capacity.ceiling_coverage: capacity_sql.CEILING_COVERAGE,
    capacity.drawdown_plan: capacity_sql.DRAWDOWN_PLAN,
    capacity.ceiling_backtest: capacity_sql.CEILING_BACKTEST,
    capacity.service_capacity_summary: capacity_sql.SERVICE_CAPACITY_SUMMARY,
    capacity.peak_concurrent_keys: capacity_sql.PEAK_CONCURRENT_KEYS,
    capacity.key_retention_demand: capacity_sql.KEY_RETENTION_DEMAND,
    capacity.key_budget_allocation: capacity_sql.KEY_BUDGET_ALLOCATION,
    models.active_contracts: models_sql.ACTIVE_CONTRACTS,
    models.demand_regression: models_sql.DEMAND_REGRESSION,
    models.demand_projection: models_sql.DEMAND_PROJECTION,
    models.demand_forecast: models_sql.DEMAND_FORECAST,
    models.forecast_backtest: models_sql.FORECAST_BACKTEST,
    dashboard.stream_daily_demand: demand_sql.DAILY_DEMAND,
    dashboard.stream_utilization: streaming_sql.UTILIZATION,
    closed_days.stream_closed_days: streaming_sql.CLOSED_DAYS,
    intraday.stream_intraday_demand: streaming_sql.INTRADAY_DEMAND,
    device_keys.stream_keys_issued: streaming_sql.KEYS_ISSUED,
    device_keys.stream_key_leases: streaming_sql.KEY_LEASES,
    live_requests.stream_request_validation: streaming_sql.REQUEST_VALIDATION,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
