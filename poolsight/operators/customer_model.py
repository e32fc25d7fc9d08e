"""Predict whether a recently active customer needs a key on a day, from the previous four weeks.

An *example* is a customer-day with activity in the preceding 28 days. The features are small counts,
so any number of examples aggregates losslessly into a bounded table of feature combinations. A
weighted logistic regression on that table equals one on all examples, without rescanning them.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit

from poolsight.functions.days import DAYS_PER_WEEK
from poolsight.operators.customers import rolling_activity_masks
from poolsight.sources.files import checkpointed

LOOKBACK_DAYS = 4 * DAYS_PER_WEEK
RIDGE_PENALTY = 1e-4
MAX_LOG_ODDS = 12.0


def _active_days_sql(lags: range) -> str:
    return f"bit_count(recent & {sum(1 << (LOOKBACK_DAYS - lag) for lag in lags)})"


COUNT_EXPRESSIONS = {
    "yesterday": _active_days_sql(range(1, 2)),
    "last_week": _active_days_sql(range(1, DAYS_PER_WEEK + 1)),
    "last_fortnight": _active_days_sql(range(1, 2 * DAYS_PER_WEEK + 1)),
    "last_month": _active_days_sql(range(1, LOOKBACK_DAYS + 1)),
    "same_weekday": _active_days_sql(
        range(DAYS_PER_WEEK, LOOKBACK_DAYS + 1, DAYS_PER_WEEK)
    ),
    "weekday": f"pmod(unix_date(date), {DAYS_PER_WEEK})",
}
FEATURES = (
    "yesterday",
    "log1p(last_week)",
    "log1p(last_fortnight)",
    "log1p(last_month)",
    "last_month",
    "same_weekday",
    *(f"IF(weekday = {day}, 1, 0)" for day in range(1, DAYS_PER_WEEK)),
)


def build_customer_examples(masks: DataFrame) -> DataFrame:
    """Build examples labelled with `needed_key`, with activity counts from earlier days only."""
    return (
        rolling_activity_masks(masks, LOOKBACK_DAYS + 1)
        .selectExpr(
            "customer_id",
            "date",
            f"getbit(recent, {LOOKBACK_DAYS}) = 1 AS needed_key",
            *(f"{expr} AS {name}" for name, expr in COUNT_EXPRESSIONS.items()),
        )
        .filter("last_month > 0")
    )


def fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return the log odds of needing a key as a column expression on examples."""
    # Additive smoothing keeps the coefficients finite when all examples have the same label.
    smoothed_rate = "(count_if(needed_key) + 1e-4) / (count(*) + 2e-4)"
    grouped = examples.groupBy(*COUNT_EXPRESSIONS).agg(
        F.expr(f"{smoothed_rate} AS label"), F.expr("count(*) AS cases")
    )
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    training = checkpointed(
        grouped.select("label", "cases", features.alias("features"))
    )
    if training.isEmpty():
        return lit(0.0)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(training)
    weights = zip(model.coefficients.toArray().tolist(), FEATURES, strict=True)
    terms = " + ".join(f"{weight!r}D * {feature}" for weight, feature in weights)
    return F.expr(f"{model.intercept!r}D + {terms}")


def predict(examples: DataFrame, log_odds: Column) -> DataFrame:
    """Return each example's label and predicted `probability`, strictly between 0 and 1."""
    clipped_log_odds = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    probability = 1 / (1 + exp(-clipped_log_odds))
    return examples.select(
        "customer_id", "date", "needed_key", probability.alias("probability")
    )
