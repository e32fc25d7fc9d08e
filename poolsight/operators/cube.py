"""Cube of locked-title views by source, content type and country, including all subtotals.

Distinct counts are not additive, so each subtotal has to merge its customers' active days. To keep
that cheap, a customer's days for one content type and country are packed into a single row, with an
array of bitmasks per log. Only those rows are replicated for the subtotals.

Each array starts with an extra null block, whose single bit is set if the customer appears in the
log at all. That bit explodes to a null date, so counting it gives total customers in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, explode, expr, lit, posexplode

from poolsight.functions.days import is_in_period
from poolsight.functions.masks import (
    blocks_in_period,
    is_day_set,
    explode_mask,
    with_day_bit,
)
from poolsight.operators.activity import is_locked
from poolsight.settings import RULES, Period, Rules
from poolsight.sources.schemas import VIEW_LOGS

SUBTOTAL_LABEL = "ALL"
DIMENSION_COLUMNS = ("content_type", "country")

# Target number of input views per task when aggregating the per-customer subtotals.
VIEWS_PER_TASK = 1_000_000

Blocks = Sequence[int | None]


def demand_cube(
    views: DataFrame, titles: DataFrame, period: Period, rules: Rules = RULES
) -> DataFrame:
    """Return distinct customers, customer-days and peak daily demand for each cube cell.

    `views` holds the views of all logs, with a `date` column. A view counts under every country in
    its title's locked rows. The views are counted up front so that a larger input increases the
    number of partitions rather than their size.
    """
    countries = (
        titles.filter(is_locked(rules))
        .select("content_id", _normalize_dimension("country"))
        .distinct()
    )
    valid_views = views.filter(is_in_period(period)).filter("customer_id IS NOT NULL")
    blocks = [None, *blocks_in_period(period)]
    customer_masks = _customer_masks(valid_views.join(countries, "content_id"), blocks)
    parallelism = views.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(views.count() / VIEWS_PER_TASK))
    return (
        _count_customers_per_day(
            _with_subtotals(customer_masks, blocks, num_partitions), blocks
        )
        .groupBy("source", *DIMENSION_COLUMNS)
        .agg(
            expr("sum(keys) FILTER (WHERE date IS NULL) AS customers"),
            expr("sum(keys) FILTER (WHERE date IS NOT NULL) AS customer_days"),
            expr("max(keys) FILTER (WHERE date IS NOT NULL) AS peak_keys"),
        )
        .filter("customers > 0")
    )


def _normalize_dimension(col_name: str) -> Column:
    return expr(
        f"coalesce(nullif(lower(trim({col_name})), ''), 'unknown') AS {col_name}"
    )


def _customer_masks(views: DataFrame, blocks: Blocks) -> DataFrame:
    """Build an array of per-block masks for each log, by customer, content type and country."""

    def aggregate_mask(log: str, block: int | None) -> Column:
        bit_expr = "1L" if block is None else f"IF(block = {block}, bit, 0L)"
        return expr(f"bit_or(IF(source = '{log}', {bit_expr}, 0L))")

    mask_arrays = (
        array(*(aggregate_mask(log, block) for block in blocks)).alias(log)
        for log in VIEW_LOGS
    )
    customer_masks = (
        with_day_bit(views).groupBy("customer_id", *DIMENSION_COLUMNS).agg(*mask_arrays)
    )
    return customer_masks.withColumn(
        "content_type", _normalize_dimension("content_type")
    )


def _with_subtotals(
    customer_masks: DataFrame, blocks: Blocks, num_partitions: int
) -> DataFrame:
    """Add per-customer subtotal rows across content types, across countries and across both."""
    # Repartition before exploding to avoid shuffling 4x the rows. Without an explicit count, Spark
    # would size partitions by the compressed rows, which are far smaller than the exploded rows
    # in memory.
    expanded = customer_masks.repartition(num_partitions, "customer_id")
    for dimension in DIMENSION_COLUMNS:
        expanded = expanded.withColumn(
            dimension, explode(array(dimension, lit(SUBTOTAL_LABEL)))
        )
    merged_masks = (
        array(*(expr(f"bit_or({log}[{i}])") for i in range(len(blocks)))).alias(log)
        for log in VIEW_LOGS
    )
    return expanded.groupBy("customer_id", *DIMENSION_COLUMNS).agg(*merged_masks)


def _count_customers_per_day(customer_masks: DataFrame, blocks: Blocks) -> DataFrame:
    """Count customers, as `keys`, per source, content type, country and date."""
    combined_mask = " | ".join(VIEW_LOGS)
    source_masks = {**{log: log for log in VIEW_LOGS}, SUBTOTAL_LABEL: combined_mask}
    masks = (
        customer_masks.select(
            "*", posexplode(lit(list(blocks))).alias("position", "block")
        )
        .selectExpr(
            *DIMENSION_COLUMNS,
            "block",
            *(f"{log}[position] AS {log}" for log in VIEW_LOGS),
        )
        .filter(f"{combined_mask} <> 0")
    )
    return (
        explode_mask(masks, combined_mask)
        .groupBy(*DIMENSION_COLUMNS, "date")
        .agg(
            *(
                count_if(is_day_set(mask)).alias(source)
                for source, mask in source_masks.items()
            )
        )
        .unpivot([*DIMENSION_COLUMNS, "date"], list(source_masks), "source", "keys")
    )
