"""Finalized daily counts, each published once and never updated.

A day closes once on-time activity exists `late_days + 2` days after it. Only on-time rows advance
this watermark, so a device with clock skew cannot close a day. Spark's built-in watermark is not
suitable: it silently drops late rows, which must be quarantined, and it disables skew handling
for hot keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull, lit, when
from pyspark.sql.types import StructType

from poolsight.functions.days import with_event_date
from poolsight.functions.frames import (
    cached,
    repeat_rows,
    allow_skew_join,
    union_with_label,
)
from poolsight.jobs.series import DemandSeries
from poolsight.operators.activity import (
    apply_entitlements,
    build_event_masks,
    is_locked,
)
from poolsight.operators.demand import DEMAND_COL
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import (
    DATE,
    LOG_ROW_SCHEMA,
    LOGS,
    REQUEST_LOG,
    STRING,
    build_schema,
)
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.sources.upserts import VersionedTable
from poolsight.streaming.runner import (
    Subscriptions,
    build_idempotent_writer,
    run_stream,
)

CLOSED_DAYS_TABLE = "closed_days"
QUARANTINE_TABLE = "closed_days_set_aside"
QUARANTINE_SCHEMA = StructType(
    [*LOG_ROW_SCHEMA, *build_schema(source=STRING, date=DATE, reason=STRING)]
)
PROGRESS_TABLE = "closed_days_progress"


def get_quarantine_reason(late_days: int, closed_through: date | None) -> Column:
    """Return the reason a log row is excluded from the final counts, or null if it is valid."""
    return (
        when(isnull("date"), "undated")
        .when(expr("loaded_on < date"), "future_dated")
        .when(datediff("loaded_on", "date") > late_days, "late")
        .when(col("date") <= lit(closed_through), "day_closed")
    )


def preaggregate_batch(
    rows: DataFrame, locked_titles_df: DataFrame, reason: Column
) -> DataFrame:
    """Pre-aggregate a micro-batch of all logs in a single pass.

    Rows with a quarantine `reason` are preserved in the `set_aside` struct; the rest are aggregated
    into event bitmasks. Each output row also has its max load date per log, as `<log>_loaded_on`.
    """
    locked_ids_df = allow_skew_join(
        locked_titles_df.selectExpr("content_id", "true AS locked").distinct()
    )
    is_counted = f"reason IS NULL AND (source = '{REQUEST_LOG}' OR locked)"
    events_df = (
        rows.withColumn("reason", reason)
        .join(locked_ids_df, "content_id", "left")
        .selectExpr(
            "source",
            "loaded_on",
            f"IF({is_counted}, customer_id, NULL) AS customer_id",
            f"IF({is_counted}, date, NULL) AS date",
            f"nvl2(reason, struct({', '.join(QUARANTINE_SCHEMA.names)}), NULL) AS set_aside",
        )
    )
    progress_exprs = [
        f"max(IF(source = '{log}', loaded_on, NULL)) AS {log}_loaded_on" for log in LOGS
    ]
    return build_event_masks(
        events_df, ["set_aside"], map(expr, ["count(*) AS copies", *progress_exprs])
    )


class _ClosedDaysState:
    """Job state: running counts of on-time activity, per-log progress and the published days."""

    def __init__(
        self,
        store: Store,
        titles: DataFrame,
        subscriptions: Subscriptions,
        settings: Settings,
    ) -> None:
        self._store = store
        self._locked = titles.filter(is_locked(settings.rules))
        self._subscriptions = subscriptions
        self._rules = settings.rules
        self._feed = settings.feed
        self._series = DemandSeries(
            store, f"{CLOSED_DAYS_TABLE}_running", settings.buckets
        )
        progress_schema = build_schema(**{f"{log}_loaded_on": DATE for log in LOGS})
        self.progress = VersionedTable(store, PROGRESS_TABLE, progress_schema)

    def take(self, rows: DataFrame, run: int) -> None:
        """Count a micro-batch's on-time activity, quarantine other rows and publish closed days."""
        published_df = self._store.appended(CLOSED_DAYS_TABLE, build_schema(date=DATE))
        reason = get_quarantine_reason(
            self._feed.late_days, published_df.agg(F.max("date")).first()[0]
        )
        with cached(preaggregate_batch(rows, self._locked, reason)) as batch_df:
            quarantined_df = batch_df.filter("set_aside IS NOT NULL").select(
                "set_aside.*", "copies"
            )
            if not quarantined_df.isEmpty():
                expanded_df = repeat_rows(quarantined_df, "copies").hint("rebalance")
                self._store.save_part(QUARANTINE_TABLE, expanded_df, f"run{run}")
            masks = batch_df.filter(f"({' | '.join(LOGS)}) <> 0").select(
                "customer_id", "block", *LOGS
            )
            with self._subscriptions.of(masks) as subscriptions_df:
                self._series.fold(
                    apply_entitlements(masks, subscriptions_df, self._rules), run
                )
            prev_progress_df = self.progress.read(run - 1)
            progress_df = prev_progress_df.union(
                batch_df.select(*prev_progress_df.columns)
            )
            self.progress.write(
                progress_df.agg(*(F.max(c).alias(c) for c in progress_df.columns)), run
            )
        self.publish(caught_up=self._feed.max_files is None)

    def publish(self, caught_up: bool) -> None:
        """Append newly closed days. Unless `caught_up`, the slowest log must have passed them."""
        series_df = self._series.table.read()
        late_days = self._feed.late_days
        max_date = series_df.select(F.max("date")).scalar()
        closed_df = series_df.filter(datediff(max_date, "date") >= late_days + 2)
        if not caught_up:
            min_load_date = min(
                day or date.min for day in self.progress.read().first() or [None]
            )
            closed_df = closed_df.filter(
                f"datediff(DATE'{min_load_date}', date) > {late_days}"
            )
        self._store.append_missing(
            CLOSED_DAYS_TABLE, closed_df.select("date", DEMAND_COL), ["date"]
        )


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Append final daily counts to `closed_days` and quarantined rows to `closed_days_set_aside`.

    Each log must arrive in `loaded_on` order. With `max_files`, one log can run ahead of the
    others, so a day also stays open until all logs have passed it or the job catches up and stops.
    An on-time row that arrives after its day was published is quarantined as `day_closed`.
    """
    store = store or Store(spark)
    folder = TableFolder(spark, data_dir)
    log_streams = {
        name: with_event_date(folder.stream(name, settings.feed.max_files))
        for name in LOGS
    }
    store.declare(QUARANTINE_TABLE, QUARANTINE_SCHEMA, nested=True)
    with Scratch(spark) as scratch:
        subscriptions = Subscriptions(folder["subscriptions"], scratch, settings)
        state = _ClosedDaysState(store, folder["titles"], subscriptions, settings)
        writer = build_idempotent_writer(
            union_with_label(log_streams, "source"), state.take, state.progress
        )
        run_stream(CLOSED_DAYS_TABLE, writer, store, settings)
    state.publish(caught_up=settings.feed.interval is None)
    return store.table(CLOSED_DAYS_TABLE)
