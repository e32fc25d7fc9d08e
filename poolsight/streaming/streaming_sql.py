"""DuckDB reference SQL for the output of each streaming job once all input is processed."""

from poolsight.plans.requests_sql import CLASSIFIED_REQUESTS_CTES
from poolsight.plans.series_sql import (
    ACTIVITY_CTES,
    IN_HISTORY_PERIOD,
    SERIES_CTES,
    round_sql,
)

CLOSED_DAYS = f"""
WITH {ACTIVITY_CTES}, timely AS (FROM activity WHERE loaded_on - date IN (0, 1))
SELECT date, count(DISTINCT customer_id) AS drm_keys_needed FROM timely
WHERE date + 3 <= (SELECT max(date) FROM timely) GROUP BY date
"""

UTILIZATION = f"""
WITH {SERIES_CTES}
SELECT DISTINCT ON (plan_name, date) plan_name, date, keys_held AS holding, y AS drm_keys_needed,
    {round_sql("100 * y / nullif(holding, 0)", 2)} AS utilization_pct, holding - y AS headroom,
    5 * y >= 4 * holding::HUGEINT AS alert
FROM history JOIN holding_plans ON effective_on <= date
ORDER BY plan_name, date, effective_on DESC, step DESC
"""

INTRADAY_DEMAND = f"""
WITH {ACTIVITY_CTES}, marked AS (
    SELECT *, viewed_at = min(viewed_at) OVER (PARTITION BY customer_id, date) AS earliest
    FROM locked_views WHERE customer_id IS NOT NULL AND date {IN_HISTORY_PERIOD}
), hours AS (
    SELECT date, hour(viewed_at)::INT AS hour, count(DISTINCT customer_id) AS viewers,
        count(DISTINCT customer_id) FILTER (earliest) AS new_keys
    FROM marked GROUP BY ALL
)
SELECT *, (sum(new_keys) OVER (PARTITION BY date ORDER BY hour))::BIGINT AS keys_so_far FROM hours
"""

KEYS_ISSUED = f"""
WITH {ACTIVITY_CTES}, register AS (
    SELECT min(loaded_on) AS loaded_on FROM entitled_requests WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT DISTINCT loaded_on, count(*) OVER (PARTITION BY loaded_on) AS new_keys,
    count(*) OVER (ORDER BY loaded_on) AS keys_issued, 334000 - keys_issued AS keys_left
FROM register
"""

REQUEST_VALIDATION = f"""
WITH {CLASSIFIED_REQUESTS_CTES}
SELECT loaded_on, if(date IS NULL, 'bad_date', reason) AS outcome, count(*) AS requests,
    count(DISTINCT customer_id) AS customers
FROM judged GROUP BY ALL
"""

KEY_LEASES = f"""
WITH {ACTIVITY_CTES}, uses AS (
    SELECT *, loaded_on - lag(loaded_on) OVER (PARTITION BY device_id ORDER BY loaded_on) AS pause
    FROM (SELECT DISTINCT device_id, loaded_on FROM entitled_requests WHERE device_id IS NOT NULL)
), numbered AS (
    SELECT *,
        count(*) FILTER (pause >= 30) OVER (PARTITION BY device_id ORDER BY loaded_on) AS lease,
        max(loaded_on) OVER () AS latest
    FROM uses
)
SELECT device_id, min(loaded_on) AS issued_on, max(loaded_on) AS last_used_on,
    count(*) AS active_days, if(last_used_on + 30 <= latest, last_used_on + 30, NULL) AS released_on
FROM numbered GROUP BY device_id, lease, latest
"""
