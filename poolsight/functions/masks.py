"""Sets of days encoded as bitmasks.

The calendar is divided into 64-day blocks, starting at 1970-01-01. A BIGINT mask records which
days of a `block` had activity: bit `slot` represents day `block * 64 + slot`.

Grouping a log by customer and block with `bit_or` deduplicates like a DISTINCT over customer and
day, but shuffles one row instead of up to 64. Each task emits one row per customer and block,
however skewed the customer's activity is. Bitwise OR is idempotent, so replays are safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from poolsight.functions.frames import union_with_label
from poolsight.settings import Period

BLOCK_DAYS = 64
EPOCH = date(1970, 1, 1)


def blocks_in_period(period: Period) -> range:
    """Return the indices of the blocks that overlap the period."""
    first_block, last_block = (
        (day - EPOCH).days // BLOCK_DAYS for day in (period.start, period.end)
    )
    return range(first_block, last_block + 1)


def day_block(date_expr: str = "date") -> Column:
    """Return the index of the block that contains `date_expr`."""
    return expr(f"shiftright(unix_date({date_expr}), 6)")


def day_bit(date_expr: str = "date") -> Column:
    """Return a mask with only the bit for `date_expr` set."""
    return expr(f"shiftleft(1L, unix_date({date_expr}) & 63)")


def with_day_bit(rows: DataFrame) -> DataFrame:
    """Add the `block` index and single-day mask `bit` for each row's `date`."""
    return rows.withColumns({"block": day_block(), "bit": day_bit()})


def aggregate_day_masks(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate dates by `keys` and block into a `days` mask, `first_day` and `last_day`."""
    return (
        with_day_bit(rows)
        .groupBy(*keys, "block")
        .agg(
            expr("bit_or(bit) AS days"),
            expr("min(date) AS first_day"),
            expr("max(date) AS last_day"),
        )
    )


def mask_from_date(date_expr: str) -> Column:
    """Return the mask of the days in `block` on or after `date_expr`, or 0 if that is null."""
    slot = f"unix_date({date_expr}) - block * {BLOCK_DAYS}"
    return expr(f"IF({slot} < {BLOCK_DAYS}, shiftleft(-1L, greatest({slot}, 0)), 0L)")


def explode_block_days(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per day of its `block`, adding `slot` and `date`."""
    slots_df = rows.selectExpr("*", f"explode(sequence(0, {BLOCK_DAYS - 1})) AS slot")
    return slots_df.selectExpr(
        "*", f"date_from_unix_date(block * {BLOCK_DAYS} + slot) AS date"
    )


def explode_mask(rows: DataFrame, mask: str = "days") -> DataFrame:
    """Explode each row into one row per day set in `mask`, adding `slot` and `date`."""
    return explode_block_days(rows).filter(is_day_set(mask))


def is_day_set(mask: str) -> Column:
    """Return whether the bit at an exploded row's `slot` is set in the SQL expression `mask`."""
    return expr(f"getbit({mask}, slot) = 1")


def merged_masks(
    rows: DataFrame, keys: Sequence[str], masks: Sequence[str]
) -> DataFrame:
    """Group by `keys` and combine each column in `masks` with bitwise OR."""
    return rows.groupBy(*keys).agg(*(bit_or(mask).alias(mask) for mask in masks))


def find_new_bits(
    rows: DataFrame, known_df: DataFrame, keys: Sequence[str], masks: Sequence[str]
) -> DataFrame:
    """Return one row per `keys` group that has bits set in `rows` but not in `known_df`.

    Each column in `masks` holds only the new bits, and `known_<mask>` holds the existing ones.
    """
    known_exprs = {mask: f"bit_or(IF(side = 'known', {mask}, 0))" for mask in masks}
    return (
        union_with_label({"new": rows, "known": known_df}, "side")
        .groupBy(*keys)
        .agg(
            *(
                expr(f"bit_or({mask}) & ~{known_exprs[mask]} AS {mask}")
                for mask in masks
            ),
            *(expr(f"{known_exprs[mask]} AS known_{mask}") for mask in masks),
        )
        .filter(f"({' | '.join(masks)}) <> 0")
    )
