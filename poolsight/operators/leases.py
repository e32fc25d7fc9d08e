"""Device key leases. A lease starts with a device's request and expires after an idle timeout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag

from poolsight.functions.masks import explode_mask
from poolsight.sources.schemas import BIGINT, DATE, STRING, build_schema

LEASE_SCHEMA = build_schema(
    device_id=STRING, issued_on=DATE, last_used_on=DATE, active_days=BIGINT
)


def extend_leases(
    existing_leases: DataFrame, masks: DataFrame, idle_days: int
) -> DataFrame:
    """Sessionize the usage dates in `masks`, extending existing leases or starting new ones.

    Usage dates must not precede an existing lease's `last_used_on`. Usage is deduplicated to one
    row per device and day, so window partition size is bounded by the number of days.
    """
    device_days = explode_mask(
        masks.groupBy("device_id", "block").agg(expr("bit_or(days) AS days"))
    )
    single_day_leases = device_days.selectExpr(
        "device_id", "date AS issued_on", "date AS last_used_on", "1L AS active_days"
    )
    device_window = Window.partitionBy("device_id").orderBy("last_used_on", "issued_on")
    lease_start = expr(f"IF(pause < {idle_days}, NULL, issued_on)")
    return (
        existing_leases.unionByName(single_day_leases)
        .withColumn(
            "pause", datediff("issued_on", lag("last_used_on").over(device_window))
        )
        .withColumn("lease", F.max(lease_start).over(device_window))
        .filter("pause IS DISTINCT FROM 0")
        .groupBy("device_id", expr("lease AS issued_on"))
        .agg(
            expr("max(last_used_on) AS last_used_on"),
            expr("sum(active_days) AS active_days"),
        )
    )


def open_leases(records: DataFrame, on: date, idle_days: int) -> DataFrame:
    """Return the latest record for each lease that is still open on the given date."""
    return (
        records.filter(is_lease_open(on, idle_days))
        .groupBy("device_id", "issued_on")
        .agg(
            expr("max(last_used_on) AS last_used_on"),
            expr("max(active_days) AS active_days"),
        )
    )


def is_lease_open(on: date, idle_days: int) -> Column:
    """Return a predicate matching leases idle for fewer than `idle_days` as of the given date."""
    return expr(f"datediff(DATE'{on}', last_used_on) < {idle_days}")
