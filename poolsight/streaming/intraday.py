"""Cumulative hourly key demand for each day, updated incrementally from the view logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from poolsight.functions.frames import cached
from poolsight.functions.masks import day_block, merged_masks, find_new_bits
from poolsight.operators.activity import get_locked_views
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.ledger import Ledger, compute_bucket_id
from poolsight.sources.schemas import BIGINT, DATE, INT, VIEW_LOGS, build_schema
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.sources.upserts import VersionedTable
from poolsight.streaming.runner import (
    build_idempotent_writer,
    run_stream,
    load_tables_with_streams,
)

INTRADAY_TABLE = "live_intraday_demand"
INTRADAY_SCHEMA = build_schema(
    date=DATE, hour=INT, viewers=BIGINT, new_keys=BIGINT, keys_so_far=BIGINT
)

_MASKS_SCHEMA = build_schema(customer_id=BIGINT, date=DATE, hours=INT)
_MASK_KEYS = ("customer_id", "date")


def build_hour_masks(views_df: DataFrame) -> DataFrame:
    """Aggregate views per non-null customer and date into `hours`, a bitmask of active hours."""
    return (
        views_df.filter("customer_id IS NOT NULL")
        .groupBy(*_MASK_KEYS)
        .agg(expr("bit_or(shiftleft(1, hour(viewed_at))) AS hours"))
    )


def update_hourly_demand(hourly_df: DataFrame, masks: DataFrame) -> DataFrame:
    """Update the hourly table with the new `hours` that customers added to their `known_hours`.

    A customer's key is attributed to their first active hour (the lowest set bit), so an earlier
    view reassigns it.
    """

    def is_first_hour(mask: str) -> str:
        return f"getbit(({mask}) & -({mask}), hour)"

    deltas_df = masks.selectExpr("*", "explode(sequence(0, 23)) AS hour").selectExpr(
        "date",
        "hour",
        "bigint(getbit(hours, hour)) AS viewers",
        f"bigint({is_first_hour('hours | known_hours')} - {is_first_hour('known_hours')}) AS new_keys",
    )
    return (
        deltas_df.filter("viewers <> 0 OR new_keys <> 0")
        .union(hourly_df.select(*deltas_df.columns))
        .groupBy("date", "hour")
        .agg(expr("sum(viewers) AS viewers"), expr("sum(new_keys) AS new_keys"))
        .selectExpr(
            "*", "sum(new_keys) OVER (PARTITION BY date ORDER BY hour) AS keys_so_far"
        )
    )


def stream_intraday_demand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Incrementally update `live_intraday_demand`. A late view may move a key to an earlier hour.

    Each micro-batch looks up its customers' hours in a state table and applies only the deltas.
    """
    store = store or Store(spark)
    bucket = day_block() * settings.buckets + compute_bucket_id(
        "customer_id", settings.buckets
    )
    state_table = Ledger(store, INTRADAY_TABLE, _MASKS_SCHEMA, _MASK_KEYS, bucket)
    demand_table = VersionedTable(store, INTRADAY_TABLE, INTRADAY_SCHEMA)
    merge_fn = partial(merged_masks, keys=_MASK_KEYS, masks=["hours"])

    def process_batch(batch_df: DataFrame, run: int) -> None:
        incoming_df = build_hour_masks(batch_df)
        with (
            state_table.lookup(incoming_df, run) as (existing_df, buckets),
            cached(
                find_new_bits(incoming_df, existing_df, _MASK_KEYS, ["hours"])
            ) as new_hours_df,
        ):
            state_table.add(new_hours_df, run, buckets, merge_fn)
            demand_table.write(
                update_hourly_demand(demand_table.read(run - 1), new_hours_df), run
            )

    tables = load_tables_with_streams(
        TableFolder(spark, data_dir), VIEW_LOGS, settings.feed.max_files
    )
    views_df = get_locked_views(tables, settings.history, settings.rules)
    writer = build_idempotent_writer(
        views_df.select("customer_id", "date", "viewed_at"), process_batch, demand_table
    )
    run_stream(INTRADAY_TABLE, writer, store, settings)
    return demand_table.read()
