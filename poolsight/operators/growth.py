"""Model and project key demand as a function of the subscriber base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from poolsight.functions.days import fill_missing_days, is_in_period
from poolsight.functions.masks import explode_mask
from poolsight.operators.activity import is_entitling_package
from poolsight.operators.demand import DEMAND_COL
from poolsight.operators.entitlement import build_subscription_term_masks
from poolsight.settings import RULES, Period, Rules

GROWTH_PCTS = (0, 10, 25, 50, 100)


def count_daily_contracts(
    subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Count active and cumulative contracts (entitling subscription rows) for each day."""
    lookback_period = period.extended_back(rules.term_days)
    # Contracts that expired before the period only affect the cumulative total, so clamp their
    # start dates to the first day of the lookback period.
    daily_starts = (
        subscriptions.filter(is_entitling_package(rules))
        .filter(f"subscribed_on <= DATE'{period.end}'")
        .groupBy(
            expr(f"greatest(subscribed_on, DATE'{lookback_period.start}') AS date")
        )
        .agg(expr("count(*) AS begun"))
    )
    running_totals = fill_missing_days(daily_starts, lookback_period).selectExpr(
        "date",
        f"sum(begun) OVER (ORDER BY date ROWS {rules.term_days - 1} PRECEDING) AS contracts",
        "sum(begun) OVER (ORDER BY date) AS contracts_started",
    )
    return running_totals.filter(is_in_period(period))


def count_active_contracts(
    subscriptions: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return `count_daily_contracts` plus the number of distinct active subscribers per day."""
    subscriber_counts = (
        explode_mask(
            build_subscription_term_masks(subscriptions, period, rules), "in_term"
        )
        .groupBy("date")
        .agg(expr("count(*) AS subscribers"))
    )
    return (
        count_daily_contracts(subscriptions, period, rules)
        .join(subscriber_counts, "date", "left")
        .selectExpr(
            "date",
            "contracts",
            "coalesce(subscribers, 0) AS subscribers",
            "contracts_started",
        )
    )


def fit_demand_regression(
    daily: DataFrame, contracts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of daily demand on contract count for each series.

    The fit is null if the contract count is constant. Otherwise, constant demand gives `r2` = 1.
    """
    fits = (
        daily.join(contracts, "date")
        .groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            expr(f"regr_slope({DEMAND_COL}, contracts) AS slope"),
            expr(f"regr_intercept({DEMAND_COL}, contracts) AS intercept"),
            expr(
                f"try_divide(var_pop(contracts), var_pop({DEMAND_COL})) AS variance_ratio"
            ),
        )
    )
    r2_expr = "IF(slope IS NULL, NULL, coalesce(slope * slope * variance_ratio, 1D))"
    return fits.selectExpr(*by, "n", "slope", "intercept", f"{r2_expr} AS r2")


def project_demand(
    fits: DataFrame,
    contracts: DataFrame,
    growth_pcts: Sequence[int] = GROWTH_PCTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Project key demand for each fit by applying each growth rate to the latest contract count."""
    latest_contract_count = contracts.selectExpr("max_by(contracts, date)").scalar()
    return (
        fits.withColumn("growth_pct", explode(lit(list(growth_pcts))))
        .withColumn("contracts", latest_contract_count * expr("1 + growth_pct / 100D"))
        .selectExpr(
            *by,
            "growth_pct",
            "contracts",
            "intercept + slope * contracts AS projected_keys",
        )
    )
