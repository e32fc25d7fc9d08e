"""Streaming jobs that issue permanent or leased keys to devices as their requests arrive.

Both jobs use `loaded_on` as the request date and require files to arrive in that order. State is
bucketed by device, and each micro-batch looks up only its own devices.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr
from pyspark.sql.types import StructType

from poolsight.functions.masks import day_block
from poolsight.operators import devices
from poolsight.operators.activity import filter_to_subscribers
from poolsight.operators.leases import (
    LEASE_SCHEMA,
    extend_leases,
    is_lease_open,
    open_leases,
)
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.files import Scratch
from poolsight.sources.ledger import Ledger, compute_bucket_id
from poolsight.sources.schemas import BIGINT, DATE, REQUEST_LOG, STRING, build_schema
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.sources.upserts import VersionedTable
from poolsight.streaming.runner import (
    Subscriptions,
    BatchHandler,
    build_idempotent_writer,
    run_stream,
)

KEY_REGISTER_TABLE = "key_register"
KEY_REGISTER_SCHEMA = build_schema(device_id=STRING, loaded_on=DATE)
KEYS_ISSUED_TABLE = "live_keys_issued"
ENDED_LEASES_TABLE = "ended_leases"
ENDED_LEASES_SCHEMA = StructType([*LEASE_SCHEMA, *build_schema(released_on=DATE)])


def stream_keys_issued(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Record each subscriber device once in `key_register` and return keys issued per load date.

    The job fails on an out-of-order request that predates the key already issued to its device.
    """
    store = store or Store(spark)
    device_bucket = compute_bucket_id("device_id", settings.buckets)
    register_table = Ledger(
        store, KEY_REGISTER_TABLE, KEY_REGISTER_SCHEMA, ["device_id"], device_bucket
    )
    issued_table = VersionedTable(
        store, KEYS_ISSUED_TABLE, build_schema(loaded_on=DATE, new_keys=BIGINT)
    )

    def issue_keys(masks: DataFrame, run: int) -> None:
        with register_table.lookup(masks, run) as (existing_df, buckets):
            new_devices_df = register_table.add(
                devices.find_unregistered_devices(masks, existing_df), run, buckets
            )
        register_table.publish(run)
        counts_df = issued_table.read(run - 1).union(
            new_devices_df.selectExpr("loaded_on", "1L AS new_keys")
        )
        issued_table.write(
            counts_df.groupBy("loaded_on").agg(expr("sum(new_keys) AS new_keys")), run
        )

    _run_device_stream(
        KEY_REGISTER_TABLE,
        TableFolder(spark, data_dir),
        issue_keys,
        issued_table,
        store,
        settings,
    )
    return devices.add_issued_key_totals(issued_table.read(), settings.sizing)


def stream_key_leases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Lease a key to each subscriber device, expire idle leases and return all leases.

    A lease expires `settings.rules.idle_days` after its last use, whether or not the device is seen
    again, and is then written to `ended_leases`. Open leases have a null `released_on`. The job
    fails if a micro-batch contains a load date earlier than the latest one already processed.
    """
    store = store or Store(spark)
    state = _LeaseState(store, settings)
    folder = TableFolder(spark, data_dir)
    _run_device_stream(
        ENDED_LEASES_TABLE, folder, state.lend, state.clock, store, settings
    )
    return state.leases()


class _LeaseState:
    """Job state: open leases, ended leases and the latest load date processed."""

    def __init__(self, store: Store, settings: Settings) -> None:
        device_bucket = compute_bucket_id("device_id", settings.buckets)
        release_bucket = day_block("released_on")
        self._records = Ledger(
            store, "open_leases", LEASE_SCHEMA, ["device_id"], device_bucket
        )
        self._ended = Ledger(
            store,
            ENDED_LEASES_TABLE,
            ENDED_LEASES_SCHEMA,
            ["released_on"],
            release_bucket,
        )
        self._idle_days = settings.rules.idle_days
        self.clock = VersionedTable(store, "lease_clock", build_schema(today=DATE))

    def lend(self, masks: DataFrame, run: int) -> None:
        """Create or extend leases for a micro-batch's devices, and end all expired leases."""
        prev_date = self._today(run - 1)
        filter_open = partial(open_leases, on=prev_date, idle_days=self._idle_days)
        with self._records.lookup(masks, run) as (existing_df, buckets):
            if run > 1 and (
                late_row := masks.filter(f"first_day < DATE'{prev_date}'").first()
            ):
                raise ValueError(
                    f"a request of {late_row.first_day} came after one of {prev_date}"
                )
            leases_df = extend_leases(filter_open(existing_df), masks, self._idle_days)
            updated_df = self._records.add(leases_df, run, buckets, filter_open)
        today = updated_df.agg(F.max("last_used_on")).first()[0] or prev_date
        # Leases expire only when the date advances, so all buckets are scanned at most once a day.
        if today > prev_date:
            expired_df = filter_open(self._records.read(run)).filter(
                ~is_lease_open(today, self._idle_days)
            )
            released_on = date_add("last_used_on", self._idle_days)
            self._ended.add(expired_df.withColumn("released_on", released_on), run)
            self._ended.publish(run)
        self.clock.write(masks.sparkSession.sql(f"SELECT DATE'{today}' AS today"), run)

    def leases(self) -> DataFrame:
        """Return all leases, both ended and open."""
        run = self.clock.latest_version()
        open_df = open_leases(
            self._records.read(run), self._today(run), self._idle_days
        )
        return self._ended.read(run).unionByName(open_df, allowMissingColumns=True)

    def _today(self, run: int) -> date:
        return self.clock.read(run).first().today if run else date.min


def _run_device_stream(
    name: str,
    folder: TableFolder,
    handler: BatchHandler,
    commit_table: VersionedTable,
    store: Store,
    settings: Settings,
) -> None:
    """Stream the request log, passing subscriber devices' load-date bitmasks to `handler`."""
    with Scratch(store.spark) as scratch:
        subscriptions = Subscriptions(folder["subscriptions"], scratch, settings)

        def process_batch(batch_df: DataFrame, run: int) -> None:
            masks = devices.build_load_day_masks(batch_df, settings.rules)
            with subscriptions.of(masks) as subscriptions_df:
                handler(
                    filter_to_subscribers(masks, subscriptions_df, settings.rules), run
                )

        requests_df = folder.stream(REQUEST_LOG, settings.feed.max_files).drop(
            "requested_on"
        )
        run_stream(
            name,
            build_idempotent_writer(requests_df, process_batch, commit_table),
            store,
            settings,
        )
