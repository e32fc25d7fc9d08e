"""DuckDB SQL for the data quality checks on the input tables."""

from poolsight.plans.series_sql import (
    ACTIVITY_CTES,
    IN_HISTORY_PERIOD,
    IN_STUDY_PERIOD,
    round_sql,
)
from poolsight.sources.schemas import INPUT_TABLES, SCHEMAS

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, count(*) AS rows FROM {table}" for table in INPUT_TABLES
)

FLAG_SHARE = f"""
SELECT is_locked, count(*) AS content_count,
    {round_sql("100 * content_count / (SELECT count(*) FROM titles)", 1)} AS pct
FROM titles GROUP BY is_locked
"""

LOG_PROFILE = f"""
WITH {ACTIVITY_CTES}, days AS (SELECT DISTINCT date FROM requests WHERE date IS NOT NULL)
SELECT min(date) AS earliest, max(date) AS latest, count(*) AS distinct_days,
    (SELECT count(DISTINCT customer_id) FROM key_requests) AS unique_customers,
    (SELECT count(DISTINCT device_id) FROM key_requests) AS unique_devices
FROM days
"""

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{column}' AS "column", count(*) - count({column}) AS null_rows,
        count(*) AS total_rows FROM {table}"""
    for table in INPUT_TABLES
    for column in SCHEMAS[table].names
)

DATE_COVERAGE = f"""
WITH {ACTIVITY_CTES}
SELECT name AS tbl,
    count(DISTINCT date) FILTER (date {IN_STUDY_PERIOD}) AS usable_days,
    60 - usable_days AS missing_days,
    count(*) FILTER (date NOT {IN_STUDY_PERIOD}) AS outside_rows,
    count(logs.tbl) FILTER (date IS NULL) AS invalid_rows
FROM (VALUES ('views_a'), ('views_b'), ('key_requests')) names(name)
LEFT JOIN logs ON logs.tbl = name
GROUP BY name
"""

DEVICES_PER_CUSTOMER = f"""
WITH links AS (FROM key_requests WHERE customer_id <> 0 AND device_id IS NOT NULL)
SELECT count(DISTINCT device_id) AS unique_devices, count(DISTINCT customer_id) AS unique_customers,
    {round_sql("unique_devices / nullif(unique_customers, 0)", 2)} AS ratio,
    (SELECT count(*) FROM (
        SELECT 1 FROM links GROUP BY customer_id HAVING count(DISTINCT device_id) > 1
    )) AS multi_device_customers,
    (SELECT count(*) FROM (
        SELECT 1 FROM links GROUP BY device_id HAVING count(DISTINCT customer_id) > 1
    )) AS shared_devices
FROM key_requests
"""

DUPLICATE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, coalesce(sum(n), 0)::BIGINT AS total_rows,
        count(*) AS distinct_rows, total_rows - distinct_rows AS surplus_rows,
        coalesce(max(n), 0) AS max_copies
    FROM (SELECT COLUMNS(lambda c: c <> 'loaded_on'), count(*) AS n FROM {table} GROUP BY ALL)"""
    for table in INPUT_TABLES
)

VIEW_CATALOG_AUDIT = f"""
WITH {ACTIVITY_CTES}, judged AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS log_rows,
        CASE WHEN content_id IS NULL THEN 'null_id'
             WHEN content_id IN (SELECT content_id FROM titles WHERE is_locked = 1) THEN 'locked'
             WHEN content_id IN (SELECT content_id FROM titles WHERE is_locked = 0) THEN 'free'
             WHEN content_id IN (SELECT content_id FROM titles) THEN 'unflagged'
             ELSE 'unknown_title' END AS outcome
    FROM views
)
SELECT source AS tbl, outcome, count(*) AS views, count(DISTINCT content_id) AS titles,
    count(DISTINCT customer_id) AS customers, {round_sql("100 * count(*) / max(log_rows)", 1)} AS pct
FROM judged GROUP BY source, outcome
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {ACTIVITY_CTES}, pairs AS (
    SELECT (min(loaded_on) - date)::INT AS lag_days FROM activity
    WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD} GROUP BY customer_id, date
)
SELECT lag_days, count(*) AS customer_days, 100 * max(share) AS cumulative_pct
FROM (SELECT *, cume_dist() OVER (ORDER BY lag_days) AS share FROM pairs) GROUP BY lag_days
"""
