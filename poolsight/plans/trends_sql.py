"""DuckDB SQL for the descriptive queries on daily demand."""

from poolsight.plans.series_sql import (
    SAFE_CEILING_EXPR,
    SERIES_CTES,
    discrete_quantile_sql,
    round_sql,
)

_MEAN_STDDEV_COLS = (
    f"{round_sql('avg(y)')} AS avg_keys, {round_sql('stddev_samp(y)')} AS std_dev"
)
_MIN_MAX_COLS = "min(y) AS min_keys, max(y) AS max_keys"

DEMAND_SUMMARY = f"""
WITH {SERIES_CTES}
SELECT count(*) AS total_days, {round_sql("avg(y)")} AS mean_daily_keys,
    {round_sql("stddev_samp(y)")} AS std_dev, {_MIN_MAX_COLS},
    {discrete_quantile_sql(0.25)} AS q1, {discrete_quantile_sql(0.5)} AS median, {discrete_quantile_sql(0.75)} AS q3,
    {round_sql("100 * max(y) / 334000", 2)} AS peak_utilization_pct,
    {round_sql(SAFE_CEILING_EXPR)} AS recommended_safe_ceiling
FROM study
"""

WEEKDAY_PROFILE = f"""
WITH {SERIES_CTES}
SELECT dayname(date) AS day_of_week_name, (dayofweek(date) + 1)::INT AS day_of_week_num,
    count(*) AS sample_days, {_MEAN_STDDEV_COLS}, {_MIN_MAX_COLS}
FROM study GROUP BY 1, 2 ORDER BY 2
"""

MONTHLY_TREND = f"""
WITH {SERIES_CTES}
SELECT monthname(date) AS month_name, month(date)::INT AS month_num, count(*) AS days_in_month,
    {_MEAN_STDDEV_COLS}, {_MIN_MAX_COLS},
    {round_sql("100 * avg(y) / nullif(lag(avg(y)) OVER (ORDER BY min(date)), 0) - 100", 1)}
        AS mom_change_pct
FROM study GROUP BY 1, 2 ORDER BY 2
"""

DAY_TYPE_SPLIT = f"""
WITH {SERIES_CTES}
SELECT if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type, count(*) AS sample_days, {_MEAN_STDDEV_COLS}
FROM study GROUP BY 1
"""

ROLLING_AVERAGE = f"""
WITH {SERIES_CTES}, so_far AS (SELECT *, list_reverse(list(y) OVER (ORDER BY date)) AS ys FROM study)
SELECT date, y AS drm_keys_needed, dayname(date) AS day_of_week_name,
    {round_sql("list_avg(ys[:7])")} AS rolling_7day_avg,
    {round_sql("list_avg(ys[:14])")} AS rolling_14day_avg
FROM so_far ORDER BY date
"""

PERIOD_COMPARISON = f"""
WITH {SERIES_CTES}
SELECT if(date >= DATE '2020-04-23', 'Post-Reopening', 'Pre-Reopening (Lockdown)') AS period,
    count(*) AS days, {_MEAN_STDDEV_COLS}, {_MIN_MAX_COLS}
FROM study GROUP BY 1
"""

WEEKEND_PREMIUM = f"""
WITH {SERIES_CTES}
SELECT avg(y) FILTER (isodow(date) < 5) AS baseline_avg,
    avg(y) FILTER (isodow(date) > 5) AS weekend_avg,
    {round_sql("100 * (weekend_avg / nullif(baseline_avg, 0) - 1)", 1)} AS premium_pct
FROM study
"""

PEAK_DAY = f"""
WITH {SERIES_CTES}
SELECT (row_number() OVER (ORDER BY y DESC, date))::INT AS rank, date,
    dayname(date) AS day_of_week_name, y AS drm_keys_needed
FROM study QUALIFY rank <= 5
"""

RELATIVE_SPREAD = f"""
WITH {SERIES_CTES}
SELECT {_MIN_MAX_COLS}, {round_sql("100 * stddev_samp(y) / nullif(avg(y), 0)", 1)} AS cv_pct FROM study
"""

SEASONAL_CYCLE = f"""
WITH {SERIES_CTES}, months AS (
    SELECT year(date)::INT AS year, month(date)::INT AS month_num, count(*) AS days_in_month,
        avg(y) AS avg_keys, stddev_samp(y) AS std_dev, max(y) AS max_keys,
        {SAFE_CEILING_EXPR} AS safe_ceiling
    FROM history GROUP BY 1, 2
)
SELECT m.*,
    100 * m.avg_keys / nullif(lag(m.avg_keys) OVER (ORDER BY m.year, m.month_num), 0) - 100
        AS mom_change_pct,
    100 * m.avg_keys / nullif(earlier.avg_keys, 0) - 100 AS yoy_change_pct
FROM months m
LEFT JOIN months earlier ON earlier.year = m.year - 1 AND earlier.month_num = m.month_num
"""
