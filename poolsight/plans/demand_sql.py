"""DuckDB SQL for the daily key demand queries."""

from poolsight.plans.series_sql import (
    ACTIVITY_CTES,
    IN_HISTORY_PERIOD,
    SERIES_CTES,
    IN_STUDY_PERIOD,
    round_sql,
)

_LOCKED_VIEWERS_BASE = f"""
WITH {ACTIVITY_CTES}
SELECT DISTINCT customer_id, date AS view_date FROM locked_views WHERE date {IN_STUDY_PERIOD}
"""
LOCKED_VIEWERS_A = f"{_LOCKED_VIEWERS_BASE} AND source = 'views_a'"
LOCKED_VIEWERS_B = f"{_LOCKED_VIEWERS_BASE} AND source = 'views_b'"

ALL_VIEWERS = f"""
WITH {ACTIVITY_CTES}
SELECT customer_id, date AS view_date, bool_or(source = 'views_a') AS in_views_a,
    bool_or(source = 'views_b') AS in_views_b, bool_or(source = 'key_requests') AS in_requests
FROM activity WHERE date {IN_STUDY_PERIOD} GROUP BY ALL
"""

DAILY_DEMAND = f"""
WITH {SERIES_CTES}
SELECT date, y AS drm_keys_needed, (dayofweek(date) + 1)::INT AS day_of_week_num,
    dayname(date) AS day_of_week_name, month(date)::INT AS month_num, monthname(date) AS month_name
FROM study ORDER BY date
"""

SOURCE_OVERLAP = f"""
WITH {ACTIVITY_CTES}, pairs AS (
    SELECT string_agg(DISTINCT source, '+' ORDER BY source) AS sources FROM activity
    WHERE customer_id IS NOT NULL AND date {IN_STUDY_PERIOD} GROUP BY customer_id, date
)
SELECT sources, count(*) AS customer_days,
    {round_sql("100 * customer_days / (SELECT count(*) FROM pairs)", 1)} AS pct
FROM pairs GROUP BY sources
"""

DEMAND_BY_SOURCE = f"""
WITH {ACTIVITY_CTES}
SELECT date,
    count(DISTINCT customer_id) FILTER (source = 'views_a') AS views_a_keys,
    count(DISTINCT customer_id) FILTER (source = 'views_b') AS views_b_keys,
    count(DISTINCT customer_id) FILTER (source = 'key_requests') AS request_keys,
    count(DISTINCT customer_id) AS drm_keys_needed,
    views_a_keys + views_b_keys + request_keys - drm_keys_needed AS double_counted,
    drm_keys_needed - request_keys AS missed_by_requests
FROM activity WHERE date {IN_HISTORY_PERIOD} GROUP BY date
"""

DEMAND_CUBE = f"""
WITH {ACTIVITY_CTES}, facts AS (
    SELECT DISTINCT source AS s,
        coalesce(nullif(lower(trim(content_type, ' ')), ''), 'unknown') AS t,
        coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS c, customer_id, date
    FROM views JOIN titles USING (content_id)
    WHERE is_locked = 1 AND customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD}
), cells AS (
    SELECT coalesce(s, 'ALL') AS source, coalesce(t, 'ALL') AS content_type,
        coalesce(c, 'ALL') AS country, customer_id, date
    FROM facts GROUP BY CUBE (s, t, c), customer_id, date
)
SELECT source, content_type, country, count(DISTINCT customer_id) AS customers,
    count(*) AS customer_days, max(that_day) AS peak_keys
FROM (
    SELECT *, count(*) OVER (PARTITION BY source, content_type, country, date) AS that_day
    FROM cells
)
GROUP BY ALL
"""

MONTHLY_CUSTOMER_FLOW = f"""
WITH {ACTIVITY_CTES}, customers AS (
    SELECT customer_id, list(DISTINCT date_trunc('month', date)::DATE) AS months FROM activity
    WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD} GROUP BY customer_id
), states AS (
    SELECT month_start, list_contains(months, month_start) AS now,
        list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS just_before,
        list_min(months) < month_start AS ever_before
    FROM (SELECT date AS month_start FROM calendar WHERE day(date) = 1) LEFT JOIN customers ON true
)
SELECT month_start, count(*) FILTER (now) AS active_customers,
    count(*) FILTER (now AND NOT ever_before) AS new_customers,
    count(*) FILTER (now AND just_before) AS retained_customers,
    count(*) FILTER (now AND ever_before AND NOT just_before) AS returned_customers,
    count(*) FILTER (just_before AND NOT now) AS lost_customers
FROM states GROUP BY month_start
"""

SUBSCRIBER_USAGE_FREQUENCY = f"""
WITH {ACTIVITY_CTES}, usage AS (
    SELECT count(DISTINCT date) FILTER (date {IN_STUDY_PERIOD}) AS active_days
    FROM (SELECT DISTINCT customer_id FROM entitling WHERE customer_id <> 0)
    LEFT JOIN activity USING (customer_id) GROUP BY customer_id
)
SELECT active_days, count(*) AS subscribers,
    100 * subscribers / (SELECT count(*) FROM usage) AS pct, 100 * max(share) AS cumulative_pct
FROM (SELECT *, cume_dist() OVER (ORDER BY active_days) AS share FROM usage) GROUP BY active_days
"""

SUBSCRIBER_COHORT_DEMAND = f"""
WITH {ACTIVITY_CTES}, purchases AS (
    SELECT DISTINCT customer_id, date_trunc('month', subscribed_on)::DATE AS month_start,
        1 AS bought
    FROM entitling WHERE customer_id <> 0 AND subscribed_on IS NOT NULL
), uses AS (
    SELECT DISTINCT customer_id, date, date_trunc('month', date)::DATE AS month_start FROM activity
), cells AS (
    SELECT *, count(date) OVER (PARTITION BY cohort_month, date) AS keys
    FROM (SELECT customer_id, min(month_start) AS cohort_month FROM purchases GROUP BY ALL)
    JOIN (SELECT date AS month_start FROM calendar WHERE day(date) = 1)
        ON month_start >= cohort_month
    LEFT JOIN purchases USING (customer_id, month_start)
    LEFT JOIN uses USING (customer_id, month_start)
)
SELECT cohort_month, month_start,
    date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (bought = 1) AS buyers,
    count(DISTINCT customer_id) FILTER (date IS NOT NULL) AS key_users,
    count(date) AS key_days, max(keys) AS peak_keys
FROM cells GROUP BY ALL
"""
