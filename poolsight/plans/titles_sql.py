"""DuckDB SQL for the per-title queries."""

from poolsight.plans.models_sql import next_week_forecast_sql
from poolsight.plans.series_sql import (
    IN_HISTORY_PERIOD,
    SAFE_CEILING_EXPR,
    SERIES_CTES,
    IN_STUDY_PERIOD,
    outlier_flags_sql,
    discrete_quantile_sql,
)

_DENSE_SERIES_CTES = f"""{SERIES_CTES}, dense AS (
    SELECT content_id AS series, date, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT content_id FROM title_days WHERE y > 0 AND date {IN_HISTORY_PERIOD})
    JOIN calendar ON true LEFT JOIN title_days USING (content_id, date)
)"""

TITLE_DEMAND_SUMMARY = f"""
WITH {SERIES_CTES}
SELECT content_id, count(*) AS total_days, avg(y) AS mean_daily_keys, stddev_samp(y) AS std_dev,
    min(y) AS min_keys, max(y) AS max_keys, first(date ORDER BY y DESC, date) AS peak_date,
    {discrete_quantile_sql(0.25)} AS q1, {discrete_quantile_sql(0.5)} AS median, {discrete_quantile_sql(0.75)} AS q3,
    {SAFE_CEILING_EXPR} AS safe_ceiling
FROM title_days WHERE date {IN_HISTORY_PERIOD} GROUP BY content_id
"""

TITLE_ROLLING_AVERAGE = f"""
WITH {_DENSE_SERIES_CTES}
SELECT series AS content_id, date, y AS drm_keys_needed,
    avg(y) OVER (PARTITION BY series ORDER BY date ROWS 6 PRECEDING) AS rolling_7day_avg,
    avg(y) OVER (PARTITION BY series ORDER BY date ROWS 13 PRECEDING) AS rolling_14day_avg
FROM dense QUALIFY rolling_14day_avg > 0
"""

TITLE_OUTLIER_DAYS = f"""
WITH {SERIES_CTES}, days AS (FROM title_days WHERE date {IN_STUDY_PERIOD})
SELECT content_id, date, y AS drm_keys_needed, sigma2_flag, iqr_flag
FROM ({outlier_flags_sql("days", key="content_id")}) WHERE abnormal
"""

TITLE_CLIPPED_CEILING = f"""
WITH RECURSIVE {SERIES_CTES}, passes(content_id, total_days, kept, rounds) AS (
    SELECT content_id, count(*), list(y), 0 FROM title_days WHERE date {IN_STUDY_PERIOD} GROUP BY content_id
    UNION ALL
    SELECT content_id, total_days,
        [y FOR y IN kept IF abs(y - list_avg(kept)) < 2 * list_stddev_samp(kept) + 1e-9] AS inside,
        rounds + 1
    FROM passes WHERE len(kept) > 1 AND len(inside) < len(kept)
)
SELECT DISTINCT ON (content_id) content_id, total_days, len(kept) AS kept_days, rounds,
    list_avg(kept) AS mean_keys, list_stddev_samp(kept) AS std_dev,
    1.2 * (mean_keys + 2 * std_dev) AS safe_ceiling
FROM passes ORDER BY content_id, rounds DESC
"""

TITLE_DEMAND_FORECAST = f"""
WITH {_DENSE_SERIES_CTES}
SELECT series AS content_id, day AS date, step, if(abs(phi) <= 1e-9, 0, phi) AS phi,
    if(abs(forecast) <= 1e-9, 0, forecast) AS forecast
FROM ({next_week_forecast_sql("dense")})
"""
