"""DuckDB SQL for the outlier queries."""

from poolsight.plans.series_sql import (
    FLAGS_CTES,
    SERIES_CTES,
    IN_STUDY_PERIOD,
    outlier_flags_sql,
    discrete_quantile_sql,
    round_sql,
)

_FENCE_COLS = ", ".join(
    f"{round_sql(column)} AS {column}"
    for column in ("sigma2_upper", "sigma2_lower", "iqr_upper", "iqr_lower")
)
_DAY_COLS = "date, dayname(date) AS day_of_week_name, y AS drm_keys_needed, sigma2_flag, iqr_flag"

OUTLIER_FENCES = f"""
WITH {SERIES_CTES}, quartiles(quantiles, q1, median_val, q3) AS (
    SELECT 'discrete', {discrete_quantile_sql(0.25)}, {discrete_quantile_sql(0.5)}, {discrete_quantile_sql(0.75)} FROM study
    UNION ALL
    SELECT 'linear', quantile_cont(y, 0.25), quantile_cont(y, 0.5), quantile_cont(y, 0.75)
    FROM study
)
SELECT quantiles, mean AS mean_val, sd AS std_val, q1, median_val, q3,
    mean + 2 * sd AS sigma2_upper, mean - 2 * sd AS sigma2_lower,
    2.5 * q3 - 1.5 * q1 AS iqr_upper, 2.5 * q1 - 1.5 * q3 AS iqr_lower
FROM quartiles, (SELECT avg(y) AS mean, stddev_samp(y) AS sd FROM study)
"""

OUTLIER_FLAGS = f"""
WITH {FLAGS_CTES}
SELECT {_DAY_COLS}, {_FENCE_COLS}, {round_sql("mean")} AS mean_val, middle::DOUBLE AS median_val FROM flags
"""

OUTLIER_REPORT = f"""
WITH {FLAGS_CTES}
SELECT {_DAY_COLS},
    if(sigma2_flag = iqr_flag, 'BOTH FLAG — strong outlier', 'METHODS DISAGREE — investigate')
        AS analysis_note,
    {_FENCE_COLS}
FROM flags WHERE abnormal ORDER BY date
"""

OUTLIER_SUMMARY = f"""
WITH {FLAGS_CTES}
SELECT sigma2_flag, iqr_flag, count(*) AS day_count, {round_sql("avg(y)")} AS avg_keys_on_flagged_days
FROM flags WHERE abnormal GROUP BY ALL ORDER BY ALL
"""

OUTLIER_CONTEXT = f"""
WITH {FLAGS_CTES}
SELECT date, y AS drm_keys_needed, sigma2_flag, iqr_flag,
    (SELECT string_agg(DISTINCT label, '; ' ORDER BY label) FROM event_calendar
     WHERE date BETWEEN first_day AND last_day) AS root_cause
FROM flags WHERE abnormal
"""

OUTLIER_DAY_DRIVERS = f"""
WITH {FLAGS_CTES}, audiences AS (
    SELECT *, sum(y) OVER (PARTITION BY content_id) AS total, (SELECT count(*) FROM study) AS n
    FROM title_days WHERE date {IN_STUDY_PERIOD}
)
SELECT date,
    (row_number() OVER (PARTITION BY date ORDER BY y * n - total DESC, content_id))::INT AS rank,
    content_id, y AS viewers, (y * n - total) / n AS excess_viewers
FROM audiences
WHERE y > 0 AND date IN (SELECT date FROM flags WHERE 'HIGH' IN (sigma2_flag, iqr_flag))
QUALIFY rank <= 10
"""

WEEKDAY_ADJUSTED_OUTLIERS = f"""
WITH {SERIES_CTES},
residuals AS (SELECT *, y - avg(y) OVER (PARTITION BY isodow(date)) AS residual FROM study)
SELECT date, y AS drm_keys_needed, residual, sigma2_flag, iqr_flag
FROM ({outlier_flags_sql("residuals", "residual")})
"""

EVENT_UPLIFT = f"""
WITH {SERIES_CTES}
SELECT label, first_day, last_day,
    count(y) FILTER (date BETWEEN first_day AND last_day) AS event_days,
    avg(y) FILTER (date BETWEEN first_day AND last_day) AS avg_keys,
    max(y) FILTER (date BETWEEN first_day AND last_day) AS peak_keys,
    avg(y) FILTER (first_day - date BETWEEN 1 AND 28) AS baseline_avg,
    100 * (avg_keys - baseline_avg) / nullif(baseline_avg, 0) AS uplift_pct
FROM (SELECT DISTINCT * FROM event_calendar WHERE label IS NOT NULL AND first_day <= last_day)
LEFT JOIN history ON true
GROUP BY label, first_day, last_day
"""
