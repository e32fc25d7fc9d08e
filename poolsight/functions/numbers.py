"""Rounding, percentages and the pool sizing formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from poolsight.settings import Sizing

# Floating-point error in means and stddevs depends on row order. Ignore differences below this.
TOLERANCE_DIGITS = 9
TOLERANCE = 10.0**-TOLERANCE_DIGITS


def round_to_tolerance(value: Column | str) -> Column:
    """Round off floating-point error so that halves and whole numbers compare exactly."""
    return F.round(value, TOLERANCE_DIGITS)


def round_half_up(value: Column | str, digits: int = 0) -> Column:
    """Round to `digits` decimal places, with ties rounded away from zero."""
    return F.round(round_to_tolerance(value), digits)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `TOLERANCE` of zero with 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def percent(part: str, total: str | int) -> Column:
    """Return SQL expression `part` as a percentage of `total`, or null if `total` is 0."""
    return expr(f"try_divide(100D * ({part}), {total})")


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from SQL expression `base` to `value`, or null if `base` is 0."""
    return percent(f"({value}) - ({base})", base)


def sigma_upper(sizing: Sizing) -> Column:
    """Return the upper k-sigma bound, computed from the `mean_val` and `std_val` columns."""
    return expr(f"mean_val + {sizing.k_sigma}D * std_val")


def safe_ceiling(sizing: Sizing) -> Column:
    """Return the safe pool size: the upper sigma bound plus the safety buffer."""
    return sigma_upper(sizing) * (1 + sizing.buffer)
