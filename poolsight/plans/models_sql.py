"""DuckDB SQL for the growth model and the weekly forecast."""

from poolsight.plans.series_sql import SERIES_CTES, IN_STUDY_PERIOD

_CONTRACTS_CTES = f"""{SERIES_CTES}, terms AS (
    SELECT customer_id, subscribed_on + i::INT AS date FROM entitling, range(30) t(i)
), base AS (
    SELECT calendar.date, count(terms.date) AS contracts, count(DISTINCT customer_id) AS subscribers
    FROM calendar LEFT JOIN terms ON calendar.date = terms.date GROUP BY ALL
), fit AS (
    SELECT count(*) AS n, covar_pop(y, contracts) / nullif(var_pop(contracts), 0) AS slope,
        avg(y) - slope * avg(contracts) AS intercept, n * var_pop(y) AS total_squares
    FROM history JOIN base USING (date)
)"""


def next_week_forecast_sql(table: str) -> str:
    """Build SQL that forecasts each `series` 1 to 7 days ahead. `table` must have no date gaps."""
    return f"""
    WITH changes AS (
        SELECT *, y - lag(y, 7) OVER w AS z, lag(y, 1) OVER w - lag(y, 8) OVER w AS x
        FROM {table} WINDOW w AS (PARTITION BY series ORDER BY date)
    ), fits AS (
        SELECT series, if(min(x) = max(x), 0, covar_pop(z, x) / var_pop(x)) AS phi,
            avg(z) - phi * avg(x) AS c, arg_max(z, date) AS last_z, max(date) AS origin
        FROM changes WHERE x IS NOT NULL GROUP BY series
    )
    SELECT series, date + 7 AS day, (day - origin)::INT AS step, phi, y AS week_before,
        y + pow(phi, step) * last_z + c * list_sum([pow(phi, k) FOR k IN range(step)]) AS forecast
    FROM fits JOIN {table} USING (series) WHERE date > origin - 7
    """


ACTIVE_CONTRACTS = f"""
WITH {_CONTRACTS_CTES}
SELECT *, (SELECT count(*) FROM entitling WHERE subscribed_on <= date) AS contracts_started
FROM base
"""

DEMAND_REGRESSION = f"""
WITH {_CONTRACTS_CTES}
SELECT n, slope, intercept,
    CASE WHEN slope IS NULL THEN NULL WHEN total_squares = 0 THEN 1 ELSE 1 - (
        SELECT sum(pow(y - intercept - slope * contracts, 2)) FROM history JOIN base USING (date)
    ) / total_squares END AS r2
FROM fit
"""

DEMAND_PROJECTION = f"""
WITH {_CONTRACTS_CTES}, grown AS (
    SELECT growth_pct, contracts * (1 + growth_pct / 100) AS contracts
    FROM base, (VALUES (0), (10), (25), (50), (100)) rates(growth_pct)
    WHERE date = DATE '2020-06-30'
)
SELECT grown.*, intercept + slope * contracts AS projected_keys FROM grown, fit
"""

DEMAND_FORECAST = f"""
WITH {SERIES_CTES}, dense AS (
    SELECT 1 AS series, date, coalesce(y, 0) AS y FROM calendar LEFT JOIN study USING (date)
    WHERE date {IN_STUDY_PERIOD}
)
SELECT day AS date, step, forecast FROM ({next_week_forecast_sql("dense")})
"""

FORECAST_BACKTEST = f"""
WITH {SERIES_CTES}, dense AS (
    SELECT DATE '2020-06-23' - 7 * i::INT AS series, date, coalesce(y, 0) AS y
    FROM calendar LEFT JOIN history USING (date), range(26) t(i) WHERE date <= series
)
SELECT series AS origin, avg(abs(forecast - coalesce(y, 0))) AS model_mae,
    avg(abs(week_before - coalesce(y, 0))) AS naive_mae
FROM ({next_week_forecast_sql("dense")}) LEFT JOIN history ON date = day GROUP BY series
"""
