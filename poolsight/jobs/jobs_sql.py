"""DuckDB reference queries for the expected output of each batch job on an empty store."""

from poolsight.plans.series_sql import (
    ACTIVITY_CTES,
    FLAGS_CTES,
    IN_HISTORY_PERIOD,
    SAFE_CEILING_EXPR,
    SERIES_CTES,
    round_sql,
)

# Split each line into fields, check the field count, and validate each field against its type code:
# (B)igint, (I)nt, (F)loating point, (D)ate, (T)imestamp or (S)tring.
_CSV_LINES_CTE = r"""
shapes(table_name, kinds) AS (
    VALUES ('views_a', 'BBST'), ('views_b', 'BBST'), ('key_requests', 'BSS'),
        ('subscriptions', 'BIFD'), ('titles', 'BSSFSSSSFI')
), split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM (SELECT DISTINCT * FROM upload_lines WHERE line_no <> 1)
    LEFT JOIN shapes USING (table_name)
), lines AS (
    SELECT *, CASE
        WHEN len(raw) IS DISTINCT FROM len(kinds) OR array_to_string(raw, ',') <> line_text
            THEN 'bad_shape'
        WHEN list_bool_and(list_transform(fields, lambda f, i: f IS NULL OR CASE kinds[i]
            WHEN 'B' THEN f SIMILAR TO '-?\d+' AND TRY_CAST(f AS BIGINT) IS NOT NULL
            WHEN 'I' THEN f SIMILAR TO '-?\d+' AND TRY_CAST(f AS INT) IS NOT NULL
            WHEN 'F' THEN f SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(TRY_CAST(f AS DOUBLE)) IS TRUE
            WHEN 'D' THEN f SIMILAR TO '\d{4}-\d\d-\d\d' AND TRY_CAST(f AS DATE) IS NOT NULL
            WHEN 'T' THEN f SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                AND TRY_CAST(f AS TIMESTAMP) IS NOT NULL
            ELSE true END)) THEN 'loaded'
        ELSE 'bad_value' END AS verdict
    FROM split
)"""

CSV_INGEST = f"""
WITH {_CSV_LINES_CTE}
SELECT file_name, table_name, count(*) FILTER (verdict = 'loaded') AS loaded_rows,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    sum(if(verdict = 'loaded', len(fields) - list_count(fields), 0))::BIGINT AS null_fields
FROM lines GROUP BY ALL
"""

CATALOG_UPLOAD_UPSERT = f"""
WITH {_CSV_LINES_CTE}, winners AS (
    SELECT DISTINCT ON (id) TRY_CAST(fields[1] AS BIGINT) AS id, fields AS f FROM lines
    WHERE table_name = 'titles' AND verdict = 'loaded' AND id IS NOT NULL
    ORDER BY id, uploaded_on DESC, file_name DESC, line_no DESC
)
SELECT *, 'kept' AS action FROM titles ANTI JOIN winners ON id = content_id
UNION ALL
SELECT id, f[2], f[3], f[4]::DOUBLE, f[5], f[6], f[7], f[8], f[9]::DOUBLE, f[10]::INT,
    if(id IN (SELECT content_id FROM titles), 'updated', 'inserted')
FROM winners
"""

DAILY_DEMAND_BACKFILL = f"""
WITH {SERIES_CTES}, {_CSV_LINES_CTE}, loaded AS (
    SELECT table_name, TRY_CAST(fields[1] AS BIGINT) AS customer_id, fields AS f FROM lines
    WHERE verdict = 'loaded'
), restated AS (
    SELECT customer_id, date FROM locked_views
    UNION ALL
    SELECT customer_id, TRY_CAST(f[4][:10] AS DATE) FROM loaded
    WHERE table_name LIKE 'views%'
        AND TRY_CAST(f[2] AS BIGINT) IN (SELECT content_id FROM titles WHERE is_locked = 1)
    UNION ALL
    FROM (
        SELECT customer_id, date FROM requests
        UNION ALL
        SELECT customer_id, TRY_CAST(regexp_extract(f[2], '^ *(\\d{{4}}-\\d\\d-\\d\\d)', 1) AS DATE)
        FROM loaded WHERE table_name = 'key_requests'
    ) WHERE customer_id <> 0 AND customer_id IN (
        SELECT customer_id FROM entitling
        UNION
        SELECT customer_id FROM loaded
        WHERE table_name = 'subscriptions' AND TRY_CAST(f[2] AS INT) IN (60, 89, 148, 149, 150, 154)
    )
)
SELECT date, y AS keys_before, count(DISTINCT customer_id) AS keys_after,
    keys_after - coalesce(y, 0) AS added_keys
FROM restated LEFT JOIN history USING (date) WHERE date {IN_HISTORY_PERIOD} GROUP BY date, y
"""

DAILY_DEMAND_INCREMENTAL = f"""
WITH {ACTIVITY_CTES}, arrivals AS (
    SELECT date, customer_id,
        min(1 + (loaded_on > DATE '2020-03-31')::INT + (loaded_on > DATE '2020-04-30')::INT) AS run
    FROM activity WHERE date {IN_HISTORY_PERIOD} GROUP BY ALL
)
SELECT date, count(customer_id) AS drm_keys_needed, first_run,
    count(customer_id) FILTER (run = first_run) AS first_keys,
    max(if(customer_id IS NULL, first_run, run)) AS last_changed_run
FROM (SELECT *, min(run) OVER (PARTITION BY date) AS first_run FROM arrivals)
GROUP BY date, first_run
"""

FULL_ANALYSIS_RUN = f"""
WITH {FLAGS_CTES}
SELECT count(*) AS total_days, {round_sql("avg(y)")} AS avg_daily_demand, max(y) AS peak_keys,
    first(date ORDER BY y DESC, date) AS peak_date,
    {round_sql("100 * max(y) / 334000", 2)} AS peak_utilization_pct,
    count(*) FILTER (abnormal) AS outlier_days, {round_sql(SAFE_CEILING_EXPR)} AS recommended_ceiling,
    334000 - recommended_ceiling AS estimated_excess_keys
FROM flags
"""

STORE_LOGS_BY_DAY = f"""
WITH {ACTIVITY_CTES}
SELECT tbl, date, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM logs GROUP BY ALL
"""

DELIVERY_FINDINGS = f"""
WITH {ACTIVITY_CTES}, delivered AS (
    SELECT source AS tbl, loaded_on, date, min(loaded_on) OVER (
        PARTITION BY source, customer_id, content_id, content_type, viewed_at) AS first_loaded
    FROM views
    UNION ALL
    SELECT 'key_requests', loaded_on, date,
        min(loaded_on) OVER (PARTITION BY customer_id, requested_on, device_id)
    FROM requests
), counts AS (
    SELECT tbl, loaded_on, count(first_loaded) AS rows,
        count(first_loaded) - count(date) AS undated_rows,
        count(*) FILTER (date > loaded_on) AS future_rows,
        count(*) FILTER (date <= loaded_on - 2) AS late_rows,
        count(*) FILTER (first_loaded < loaded_on) AS resent_rows
    FROM (
        SELECT DISTINCT unnest(['views_a', 'views_b', 'key_requests']) AS tbl, loaded_on
        FROM delivered
    ) LEFT JOIN delivered USING (tbl, loaded_on) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN c.rows = 0 THEN 'missing' WHEN 14 * c.rows < (
        SELECT sum(w.rows) FROM counts w
        WHERE w.tbl = c.tbl AND c.loaded_on - w.loaded_on BETWEEN 1 AND 7
    ) THEN 'short' ELSE 'ok' END AS status
    FROM counts c
)
SELECT *, count(*) FILTER (status = 'ok') OVER (PARTITION BY loaded_on) = 3 AS ready FROM judged
"""
