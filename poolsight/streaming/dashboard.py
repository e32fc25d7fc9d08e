"""Live daily key demand and capacity utilization under each drawdown plan.

Rows are counted however late they arrive, so a watermark could never evict state. Instead, the
customer-days seen so far are stored in a bucketed state table, and each micro-batch looks up only
its own customers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from poolsight.jobs.series import RUN_COLUMNS, DemandSeries
from poolsight.operators import capacity
from poolsight.operators.activity import (
    apply_entitlements,
    build_event_masks,
    get_key_events,
)
from poolsight.settings import DEFAULTS, Period, Settings
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    LOGS,
    STRING,
    build_schema,
)
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.sources.upserts import VersionedTable
from poolsight.streaming.runner import (
    Subscriptions,
    BatchHandler,
    build_idempotent_writer,
    run_stream,
    load_tables_with_streams,
)

DAILY_TABLE = "live_daily_demand"
UTILIZATION_TABLE = "live_utilization"
UTILIZATION_SCHEMA = build_schema(
    plan_name=STRING,
    date=DATE,
    holding=BIGINT,
    drm_keys_needed=BIGINT,
    utilization_pct=DOUBLE,
    headroom=BIGINT,
    alert=BOOLEAN,
)


@contextmanager
def _build_activity_stream(
    folder: TableFolder,
    period: Period,
    settings: Settings,
    take: BatchHandler,
    table: VersionedTable,
) -> Iterator[DataStreamWriter]:
    """Yield a stream writer over the three logs.

    Each micro-batch's activity bitmasks are passed to the `take` handler, which updates `table`.
    """
    tables = load_tables_with_streams(folder, LOGS, settings.feed.max_files)
    events_df = get_key_events(tables, period, settings.rules).select(
        "source", "customer_id", "date"
    )
    with Scratch(events_df.sparkSession) as scratch:
        subscriptions = Subscriptions(folder["subscriptions"], scratch, settings)

        def process_batch(batch_df: DataFrame, run: int) -> None:
            masks = build_event_masks(batch_df)
            with subscriptions.of(masks) as subscriptions_df:
                take(apply_entitlements(masks, subscriptions_df, settings.rules), run)

        yield build_idempotent_writer(events_df, process_batch, table)


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Incrementally update the study window's daily counts in `live_daily_demand`."""
    store = store or Store(spark)
    folder = TableFolder(spark, data_dir)
    series = DemandSeries(store, DAILY_TABLE, settings.buckets)
    with _build_activity_stream(
        folder, settings.study, settings, series.fold, series.table
    ) as writer:
        run_stream(DAILY_TABLE, writer, store, settings)
    return series.table.read().drop(*RUN_COLUMNS).orderBy("date")


def stream_utilization(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Upsert daily demand against each plan's key capacity, with alerts, in `live_utilization`."""
    store = store or Store(spark)
    folder = TableFolder(spark, data_dir)
    series = DemandSeries(store, f"{UTILIZATION_TABLE}_demand", settings.buckets)
    utilization_table = VersionedTable(store, UTILIZATION_TABLE, UTILIZATION_SCHEMA)
    holdings_df = capacity.get_daily_holdings(folder["holding_plans"], settings.history)

    def upsert_utilization(masks: DataFrame, run: int) -> None:
        series.fold(masks, run)
        changed_days_df = series.table.read(run).filter(f"last_changed_run = {run}")
        updates_df = capacity.compute_utilization(
            changed_days_df, holdings_df, settings.sizing
        )
        utilization_table.upsert(updates_df, ["plan_name", "date"], run)

    with _build_activity_stream(
        folder, settings.history, settings, upsert_utilization, utilization_table
    ) as writer:
        run_stream(
            UTILIZATION_TABLE, writer, store, settings, settings.sizing.alert_pct
        )
    return utilization_table.read()
