"""DuckDB SQL for the queries on the key request log."""

from poolsight.plans.series_sql import ACTIVITY_CTES, IN_HISTORY_PERIOD, IN_STUDY_PERIOD

CLASSIFIED_REQUESTS_CTES = f"""{ACTIVITY_CTES}, judged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'null_id'
                   WHEN customer_id = 0 THEN 'sentinel'
                   WHEN customer_id IN (SELECT customer_id FROM entitling) THEN 'accepted'
                   WHEN customer_id IN (SELECT customer_id FROM subscriptions) THEN 'other_service'
                   ELSE 'no_subscription' END AS reason
    FROM requests
)"""

CLEAN_REQUESTS = f"""
WITH {ACTIVITY_CTES}
SELECT DISTINCT customer_id, date AS view_date, device_id FROM requests
WHERE customer_id <> 0 AND date {IN_STUDY_PERIOD}
"""

ENTITLED_REQUESTERS = f"""
WITH {ACTIVITY_CTES}
SELECT DISTINCT customer_id, date AS view_date FROM entitled_requests WHERE date {IN_STUDY_PERIOD}
"""

REJECTED_REQUESTS = f"""
WITH {CLASSIFIED_REQUESTS_CTES}
SELECT date, reason, count(*) AS requests, count(DISTINCT customer_id) AS customers
FROM judged WHERE reason <> 'accepted' AND date {IN_STUDY_PERIOD} GROUP BY ALL
"""

GHOST_ACCOUNTS = f"""
WITH {CLASSIFIED_REQUESTS_CTES}
SELECT customer_id, reason, count(*) AS requests, count(DISTINCT device_id) AS devices,
    count(DISTINCT date) AS active_days, min(date) AS first_day, max(date) AS last_day
FROM judged WHERE reason IN ('no_subscription', 'other_service') GROUP BY ALL
"""

ENTITLED_ASOF = f"""
WITH {ACTIVITY_CTES}
SELECT DISTINCT ON (customer_id, date) customer_id, date AS view_date, subscribed_on, service_id,
    date < subscribed_on + 30 AS within_term
FROM (SELECT DISTINCT customer_id, date FROM requests WHERE customer_id <> 0 AND date {IN_HISTORY_PERIOD})
JOIN (SELECT DISTINCT customer_id, service_id, subscribed_on FROM entitling) USING (customer_id)
WHERE subscribed_on <= date
ORDER BY customer_id, date, subscribed_on DESC, service_id
"""

ENTITLEMENT_OVERCOUNT = f"""
WITH {ACTIVITY_CTES}, terms AS (SELECT DISTINCT customer_id AS buyer, subscribed_on FROM entitling),
graded AS (
    SELECT customer_id, date, 4 AS grade FROM locked_views
    UNION ALL
    SELECT customer_id, date,
        CASE WHEN date - subscribed_on BETWEEN 0 AND 29 THEN 4 WHEN subscribed_on <= date THEN 3
             WHEN buyer IS NOT NULL THEN 2 ELSE 1 END
    FROM (SELECT DISTINCT customer_id, date FROM requests WHERE customer_id <> 0)
    LEFT JOIN terms ON buyer = customer_id
)
SELECT date, count(DISTINCT customer_id) AS keys_unchecked,
    count(DISTINCT customer_id) FILTER (grade >= 2) AS keys_ever,
    count(DISTINCT customer_id) FILTER (grade >= 3) AS keys_started,
    count(DISTINCT customer_id) FILTER (grade >= 4) AS keys_active
FROM graded WHERE date {IN_HISTORY_PERIOD} GROUP BY date
"""

DAILY_DEVICE_DEMAND = f"""
WITH {ACTIVITY_CTES}
SELECT date, count(DISTINCT device_id) AS devices, count(DISTINCT customer_id) AS customers
FROM entitled_requests WHERE date {IN_STUDY_PERIOD} GROUP BY date
"""

IDLE_KEY_RECLAIM = f"""
WITH {ACTIVITY_CTES}
SELECT device_id, min(date) AS first_day, max(date) AS last_day,
    count(DISTINCT date) AS active_days,
    first(customer_id ORDER BY date DESC, customer_id) AS last_customer_id,
    (DATE '2020-06-30' - last_day)::INT AS idle_days, idle_days >= 30 AS reclaim
FROM entitled_requests WHERE device_id IS NOT NULL AND date {IN_HISTORY_PERIOD} GROUP BY device_id
"""

ACCOUNT_DEVICE_CLUSTERS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT customer_id, device_id FROM key_requests
    WHERE customer_id <> 0 AND device_id NOT IN ('', '00:00:00:00:00:00')
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM pairs
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN pairs a ON a.customer_id = other JOIN pairs b USING (device_id)
), members AS (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY customer_id)
SELECT customer_id, cluster_id, cluster_customers, cluster_devices
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_customers,
        count(DISTINCT device_id) AS cluster_devices
    FROM members JOIN pairs USING (customer_id) GROUP BY cluster_id
) USING (cluster_id)
"""
