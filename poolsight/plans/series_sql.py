"""DuckDB SQL for activity and the demand series under the default settings.

The SQL modules are reference implementations that favor readability over speed. They share no logic
with the Spark code, so tests can compare the two. The `*_CTES` constants are lists of common table
expressions.
"""

IN_STUDY_PERIOD = "BETWEEN DATE '2020-04-03' AND DATE '2020-06-01'"
IN_HISTORY_PERIOD = "BETWEEN DATE '2019-06-01' AND DATE '2020-06-30'"

ACTIVITY_CTES = """
views AS (
    SELECT 'views_a' AS source, *, viewed_at::DATE AS date FROM views_a
    UNION ALL
    SELECT 'views_b', *, viewed_at::DATE FROM views_b
),
requests AS (
    SELECT *,
        TRY_CAST(regexp_extract(requested_on, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS date
    FROM key_requests
),
entitling AS (FROM subscriptions WHERE service_id IN (60, 89, 148, 149, 150, 154)),
locked_views AS (
    FROM views WHERE content_id IN (SELECT content_id FROM titles WHERE is_locked = 1)
),
entitled_requests AS (
    FROM requests WHERE customer_id <> 0 AND customer_id IN (SELECT customer_id FROM entitling)
),
activity AS (
    SELECT source, customer_id, date, loaded_on FROM locked_views
    UNION ALL
    SELECT 'key_requests', customer_id, date, loaded_on FROM entitled_requests
),
logs AS (
    SELECT source AS tbl, customer_id, content_id::VARCHAR AS item, date FROM views
    UNION ALL
    SELECT 'key_requests', customer_id, device_id, date FROM requests
),
calendar AS (SELECT DATE '2019-06-01' + i::INT AS date FROM range(396) t(i))
"""

SERIES_CTES = f"""{ACTIVITY_CTES},
all_days AS (SELECT date, count(DISTINCT customer_id) AS y FROM activity GROUP BY date),
study AS (FROM all_days WHERE date {IN_STUDY_PERIOD}),
history AS (FROM all_days WHERE date {IN_HISTORY_PERIOD}),
title_days AS (
    SELECT content_id, date, count(DISTINCT customer_id) AS y FROM locked_views GROUP BY ALL
)
"""


def round_sql(expr: str, scale: int = 0) -> str:
    """Build SQL that rounds `expr` to `scale` places, casting to DECIMAL so that ties are exact."""
    return f"round(({expr})::DECIMAL(30, 9), {scale})::DOUBLE"


def discrete_quantile_sql(quantile: float, value_col: str = "y") -> str:
    """Build a SQL aggregate for the discrete (nearest-rank) quantile of `value_col`."""
    return f"list({value_col} ORDER BY {value_col})[ceil({quantile} * count(*))::INT]"


def outlier_flags_sql(table: str, value_col: str = "y", key: str = "1") -> str:
    """Build SQL that adds outlier fences and flags for `value_col` to `table`, grouped by `key`."""
    return f"""
    SELECT *,
        CASE WHEN {value_col} > sigma2_upper + 1e-9 THEN 'HIGH'
             WHEN {value_col} < sigma2_lower - 1e-9 THEN 'LOW' ELSE 'Normal' END AS sigma2_flag,
        CASE WHEN {value_col} > iqr_upper + 1e-9 THEN 'HIGH'
             WHEN {value_col} < iqr_lower - 1e-9 THEN 'LOW' ELSE 'Normal' END AS iqr_flag,
        (sigma2_flag, iqr_flag) <> ('Normal', 'Normal') AS abnormal
    FROM (SELECT *, {key} AS series FROM {table})
    JOIN (
        SELECT series, avg({value_col}) AS mean, stddev_samp({value_col}) AS sd,
            {discrete_quantile_sql(0.25, value_col)} AS low, {discrete_quantile_sql(0.5, value_col)} AS middle,
            {discrete_quantile_sql(0.75, value_col)} AS high,
            mean + 2 * sd AS sigma2_upper, mean - 2 * sd AS sigma2_lower,
            2.5e0 * high - 1.5e0 * low AS iqr_upper, 2.5e0 * low - 1.5e0 * high AS iqr_lower
        FROM (SELECT *, {key} AS series FROM {table}) GROUP BY series
    ) USING (series)
    """


SAFE_CEILING_EXPR = "1.2 * (avg(y) + 2 * stddev_samp(y))"
FLAGS_CTES = f"{SERIES_CTES}, flags AS ({outlier_flags_sql('study')})"
