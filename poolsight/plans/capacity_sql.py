"""DuckDB reference SQL for the key pool sizing queries."""

from poolsight.plans.series_sql import (
    ACTIVITY_CTES,
    IN_HISTORY_PERIOD,
    SAFE_CEILING_EXPR,
    SERIES_CTES,
    IN_STUDY_PERIOD,
    round_sql,
)

CAPACITY_SUMMARY = f"""
WITH {SERIES_CTES}
SELECT {round_sql("avg(y)")} AS avg_daily_demand, {round_sql("stddev_samp(y)")} AS std_deviation,
    max(y) AS peak_day_ever, 334000::BIGINT AS keys_currently_held, 380000::BIGINT AS total_quota,
    {round_sql("100 * max(y) / keys_currently_held", 2)} AS peak_utilization_pct,
    {round_sql(SAFE_CEILING_EXPR)} AS recommended_ceiling,
    keys_currently_held - recommended_ceiling AS estimated_excess_keys,
    {round_sql(f"100 - 100 * {SAFE_CEILING_EXPR} / keys_currently_held", 1)} AS excess_pct
FROM study
"""

CAPACITY_RECOMMENDATION = f"""
WITH {SERIES_CTES}, ladder AS (
    SELECT avg(y) + 2 * stddev_samp(y) AS sigma_upper, 1.2 * sigma_upper AS buffered,
        floor(buffered + 1e-10)::BIGINT::VARCHAR AS digits
    FROM study
)
SELECT sigma_upper, buffered, rpad(digits[:2], len(digits)::INT, '0')::BIGINT AS recommended,
    334000 - recommended AS excess_keys, {round_sql("100 * excess_keys / 334000", 1)} AS excess_pct
FROM ladder
"""

CEILING_COVERAGE = f"""
WITH {SERIES_CTES}, levels AS (
    SELECT level, factor * (SELECT avg(y) + 2 * stddev_samp(y) FROM study) AS threshold
    FROM (VALUES ('sigma_upper', 1), ('buffered', 1.2)) t(level, factor)
)
SELECT level, threshold,
    if(threshold IS NULL, NULL, count(*) FILTER (y < threshold + 1e-9)) AS days_covered,
    {round_sql("100 * days_covered / count(*)", 1)} AS coverage_pct
FROM levels LEFT JOIN study ON true GROUP BY level, threshold
"""

DRAWDOWN_PLAN = f"""
WITH {SERIES_CTES}
SELECT plan_name, step, keys_held AS holding,
    {round_sql("100 * max(y) / nullif(keys_held, 0)", 2)} AS peak_utilization_pct,
    {round_sql("100 * avg(y) / nullif(keys_held, 0)", 2)} AS avg_utilization_pct,
    keys_held - max(y) AS headroom, count(*) FILTER (y > keys_held) AS breach_days
FROM holding_plans LEFT JOIN study ON true GROUP BY plan_name, step, keys_held
"""

CEILING_BACKTEST = f"""
WITH {SERIES_CTES}
SELECT today AS date, needed AS drm_keys_needed, count(*) AS history_days,
    {round_sql(SAFE_CEILING_EXPR)}::BIGINT AS safe_ceiling, greatest(needed - safe_ceiling, 0) AS shortfall
FROM history days(today, needed) JOIN history ON today - history.date BETWEEN 1 AND 60
GROUP BY today, needed HAVING history_days > 1
"""

SERVICE_CAPACITY_SUMMARY = f"""
WITH {ACTIVITY_CTES}, holders AS (
    SELECT DISTINCT service_id, customer_id FROM entitling WHERE customer_id <> 0
), days AS (
    SELECT service_id, count(DISTINCT customer_id) AS y
    FROM requests JOIN holders USING (customer_id)
    WHERE date {IN_STUDY_PERIOD} GROUP BY service_id, date
)
SELECT service_id, subscribers, count(y) AS total_days, avg(y) AS avg_daily_demand,
    stddev_samp(y) AS std_deviation, max(y) AS peak_keys, {SAFE_CEILING_EXPR} AS recommended_ceiling,
    100 * max(y) / subscribers AS peak_share_pct
FROM (SELECT service_id, count(*) AS subscribers FROM holders GROUP BY ALL)
LEFT JOIN days USING (service_id) GROUP BY service_id, subscribers
"""

PEAK_CONCURRENT_KEYS = f"""
WITH {ACTIVITY_CTES}, lengths AS (
    SELECT content_id, max(duration_min) FILTER (duration_min BETWEEN 1 AND 600) AS longest,
        coalesce(ceil(longest), 90)::INT AS minutes
    FROM titles GROUP BY content_id
), pieces AS (
    SELECT customer_id, date + later AS day, greatest(viewed_at, day::TIMESTAMP) AS begins,
        least(viewed_at + to_minutes(minutes), (day + 1)::TIMESTAMP) AS ends
    FROM locked_views JOIN lengths USING (content_id), (VALUES (0), (1)) t(later)
    WHERE customer_id IS NOT NULL AND begins < ends AND day {IN_HISTORY_PERIOD}
), open_holds AS (
    SELECT customer_id, day, instant, sum(step) AS net,
        sum(sum(step)) OVER (PARTITION BY customer_id, day ORDER BY instant) AS holds
    FROM (SELECT *, unnest([begins, ends]) AS instant, unnest([1, -1]) AS step FROM pieces)
    GROUP BY customer_id, day, instant
), levels AS (
    SELECT *, sum(sign(holds) - sign(holds - net)) OVER (PARTITION BY day ORDER BY instant) AS keys
    FROM open_holds
)
SELECT day AS date, max(keys)::BIGINT AS peak_keys,
    first(instant ORDER BY keys DESC, instant) AS peak_at, count(DISTINCT customer_id) AS holders
FROM levels GROUP BY day
"""

KEY_RETENTION_DEMAND = f"""
WITH {ACTIVITY_CTES}, held AS (
    SELECT customer_id, date + age::INT AS date, age
    FROM (SELECT DISTINCT customer_id, date FROM activity), range(30) t(age)
)
SELECT date, count(DISTINCT customer_id) FILTER (age < 1) AS keys_1d,
    count(DISTINCT customer_id) FILTER (age < 7) AS keys_7d, count(DISTINCT customer_id) AS keys_30d
FROM calendar LEFT JOIN held USING (date) GROUP BY date
"""

KEY_BUDGET_ALLOCATION = f"""
WITH {ACTIVITY_CTES}, needs AS (
    SELECT date_trunc('month', date)::DATE AS month_start, list(content_id) AS causes,
        count(*) OVER (PARTITION BY month_start) AS all_days
    FROM (
        SELECT customer_id, date, content_id FROM locked_views
        UNION
        SELECT customer_id, date, NULL FROM entitled_requests
    ) WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD} GROUP BY customer_id, date
)
SELECT month_start, content_id, count(*) AS customer_days, count(*) FILTER (n = 1) AS sole_days,
    fsum(1 / n) AS allocated_key_days, 100 * allocated_key_days / all_days AS budget_pct
FROM (SELECT *, unnest(causes) AS content_id, len(causes) AS n FROM needs)
GROUP BY month_start, content_id, all_days
"""
