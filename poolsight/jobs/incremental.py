"""Incrementally update the historical daily demand series as log rows and uploads arrive."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from poolsight.functions.days import is_in_dates
from poolsight.functions.frames import cached
from poolsight.functions.masks import aggregate_day_masks
from poolsight.jobs.series import RUN_COLUMNS, DemandSeries
from poolsight.jobs.uploads import (
    UPLOADED_PREFIX,
    load_uploaded,
    quarantine,
    read_uploaded_rows,
)
from poolsight.operators.activity import (
    build_activity_masks,
    get_customer_requests,
    filter_to_subscribers,
)
from poolsight.operators.deliveries import changed_deliveries, count_rows_by_load_date
from poolsight.operators.demand import DEMAND_COL
from poolsight.session import run_concurrently
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources import uploads
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import (
    BIGINT,
    DATE,
    LOGS,
    REQUEST_LOG,
    STRING,
    build_schema,
)
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder, Tables, select_tables
from poolsight.sources.upserts import VersionedTable

SERIES_TABLE = "maintained_daily_demand"
DELIVERIES_TABLE = "maintained_deliveries"
DELIVERIES_SCHEMA = build_schema(tbl=STRING, loaded_on=DATE, rows=BIGINT)

# Demand computed from the logs alone, excluding all uploads.
LOGGED_KEYS = "keys_without_uploads"
UPLOADABLE_TABLES = (*LOGS, "subscriptions")


class IncrementalSeries:
    """Maintains the stored demand series and tracks the row count of each processed delivery.

    A delivery is one table's rows for one load date; uploads are tracked as separate tables. Any
    delivery that is new or has grown is merged in full. Merging is idempotent, so one log may lag
    behind the others and a day's data may arrive in several files.
    """

    def __init__(self, store: Store, tables: Tables, settings: Settings) -> None:
        store.pin(SERIES_TABLE, settings.history, settings.rules, settings.buckets)
        self._series = DemandSeries(
            store, SERIES_TABLE, settings.buckets, {LOGGED_KEYS: "logged"}
        )
        self._done = VersionedTable(store, DELIVERIES_TABLE, DELIVERIES_SCHEMA)
        uploaded_tables = {
            UPLOADED_PREFIX + name: read_uploaded_rows(store, name)
            for name in UPLOADABLE_TABLES
        }
        self._sources = {**select_tables(tables, LOGS), **uploaded_tables}
        self._tables = tables
        self._period = settings.history
        self._rules = settings.rules

    def catch_up(self, cutoff_dates: Sequence[date] = ()) -> DataFrame:
        """Merge all pending deliveries, ending a run after each cutoff date; return the series."""
        # With `coalesce`, one task would build a hash table per source and shuffle partition.
        with cached(
            count_rows_by_load_date(self._sources).repartition(1)
        ) as row_counts_df:
            pending = changed_deliveries(row_counts_df, self._done.read())
            for prev_cutoff, cutoff in pairwise(
                [date.min, *sorted(cutoff_dates), date.max]
            ):
                new = {
                    name: self._sources[name].filter(
                        is_in_dates(batch_dates, "loaded_on")
                    )
                    for name, load_dates in pending.items()
                    if (
                        batch_dates := [
                            day for day in load_dates if prev_cutoff < day <= cutoff
                        ]
                    )
                }
                if new:
                    run_id = self._done.latest_version() + 1
                    self._series.fold(
                        reduce(DataFrame.union, self._activity(new)), run_id
                    )
                    processed_df = row_counts_df.filter(col("loaded_on") <= cutoff)
                    self._done.upsert(processed_df, ["tbl", "loaded_on"], run_id)
        return self._series.table.read()

    def _activity(self, new: Tables) -> Iterator[DataFrame]:
        """Yield activity masks for new rows: `days` covers all sources, `logged` excludes uploads."""
        columns = ("customer_id", "block", "days")
        for prefix, logged_expr in (("", "days"), (UPLOADED_PREFIX, "0L")):
            if any(prefix + log_name in new for log_name in LOGS):
                logs = {
                    log_name: new.get(
                        prefix + log_name, self._tables[log_name].limit(0)
                    )
                    for log_name in LOGS
                }
                masks_df = build_activity_masks(
                    ChainMap(logs, self._tables), self._period, self._rules
                )
                yield masks_df.selectExpr(*columns, f"{logged_expr} AS logged")

        # An uploaded subscription applies to its customer's requests regardless of arrival order.
        subscriptions_table = UPLOADED_PREFIX + "subscriptions"
        affected_sources = self._sources if subscriptions_table in new else new
        for log_name in affected_sources.keys() & {
            REQUEST_LOG,
            UPLOADED_PREFIX + REQUEST_LOG,
        }:
            requests_df = get_customer_requests(
                affected_sources[log_name], self._period, self._rules
            )
            masks_df = aggregate_day_masks(requests_df, "customer_id").selectExpr(
                *columns, "0L AS logged"
            )
            yield filter_to_subscribers(
                masks_df, self._sources[subscriptions_table], self._rules
            )


def daily_demand_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Update the stored demand series from unprocessed deliveries, and return it.

    There is one run for each date in `settings.deliveries` with pending rows, and one for the rest.
    The job can be scheduled at any time, even while a day is still loading. Rows are evaluated
    against the titles and subscriptions available when they are processed.
    """
    series = IncrementalSeries(
        store or Store(spark), TableFolder(spark, data_dir), settings
    )
    return series.catch_up(settings.deliveries).select("date", DEMAND_COL, *RUN_COLUMNS)


def daily_demand_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Backfill the stored series with uploaded log rows and subscriptions; return the daily delta.

    Uploaded lines are stored in `uploaded_<table>`, and pending log rows are processed too. The
    result compares current demand with and without all uploads to date, regardless of how they were
    split across calls. Title uploads are ignored.
    """
    store = store or Store(spark)
    tables = TableFolder(spark, data_dir)
    with Scratch(spark) as scratch:
        lines_df = tables["upload_lines"].filter("table_name <> 'titles'")
        routed_lines = uploads.partition_by_destination(
            uploads.validate_lines(lines_df), scratch
        )
        load_steps = {
            table: partial(load_uploaded, routed_lines, store, table)
            for table in UPLOADABLE_TABLES
        }
        run_concurrently(
            spark,
            {**load_steps, "quarantine": partial(quarantine, routed_lines, store)},
        )
    return (
        IncrementalSeries(store, tables, settings)
        .catch_up()
        .selectExpr(
            "date", f"{LOGGED_KEYS} AS keys_before", f"{DEMAND_COL} AS keys_after"
        )
        .selectExpr("*", "keys_after - coalesce(keys_before, 0) AS added_keys")
    )
