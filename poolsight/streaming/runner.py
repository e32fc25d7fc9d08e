"""Helpers for running checkpointed streaming queries and sharing data across micro-batches."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from poolsight.functions.frames import cached
from poolsight.operators.activity import get_package_holders
from poolsight.session import session_config
from poolsight.settings import Settings
from poolsight.sources.files import PARTITIONED_WRITE_CONFIG, Scratch
from poolsight.sources.ledger import compute_bucket_id, collect_bucket_ids
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder, Tables
from poolsight.sources.upserts import VersionedTable

# Callback that processes one micro-batch, given its DataFrame and 1-based run number.
BatchHandler = Callable[[DataFrame, int], None]


def load_tables_with_streams(
    folder: TableFolder, log_names: Sequence[str], max_files: int | None
) -> Tables:
    """Return the folder's tables, with the named logs as streams and all others static."""
    return ChainMap(
        {name: folder.stream(name, max_files) for name in log_names}, folder
    )


class Subscriptions:
    """Provides the static subscriptions table to the micro-batches of one stream.

    The first batch, which is often the only one, reads the source table directly. For later batches
    it is deduplicated and bucketed by customer once, and each reads only its customers' buckets.
    """

    def __init__(
        self, subscriptions_df: DataFrame, scratch: Scratch, settings: Settings
    ) -> None:
        self._table = subscriptions_df
        self._scratch = scratch
        self._rules = settings.rules
        self._bucket = compute_bucket_id("customer_id", settings.buckets)
        self._batches = count(1)

    @contextmanager
    def of(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield subscriptions covering the customers in `df`. May cache `df` within the context."""
        if next(self._batches) == 1:
            yield self._table
            return
        with cached(df):
            yield self._bucketed.filter(
                col("bucket").isin(collect_bucket_ids(df, self._bucket))
            )

    @cached_property
    def _bucketed(self) -> DataFrame:
        holders_df = get_package_holders(self._table, self._rules).withColumn(
            "bucket", self._bucket
        )
        return self._scratch.table(holders_df.hint("rebalance", "bucket"), ["bucket"])


def build_idempotent_writer(
    stream_df: DataFrame, handler: BatchHandler, commit_table: VersionedTable
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `handler`, which must write `commit_table` last.

    Spark replays uncommitted micro-batches, so a batch whose version already exists is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commit_table.latest_version() <= batch_id:
            handler(batch_df, batch_id + 1)

    return stream_df.writeStream.foreachBatch(process_batch)


def run_stream(
    name: str,
    writer: DataStreamWriter,
    store: Store,
    settings: Settings,
    *extra_pinned_values: object,
) -> None:
    """Run the query until it has caught up, or indefinitely if the feed has a trigger interval.

    The checkpoint is saved in the store under `name`. The query refuses to resume if the settings
    or `extra_pinned_values` have changed in a way that is incompatible with its stored state.
    """
    feed = settings.feed
    periods = settings.study, settings.history
    store.pin(
        name,
        *periods,
        settings.rules,
        settings.buckets,
        feed.late_days,
        *extra_pinned_values,
    )
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = writer.queryName(store.qualified(name)).trigger(**trigger)
    with session_config(store.spark, PARTITIONED_WRITE_CONFIG):
        query = writer.start(checkpointLocation=store.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
