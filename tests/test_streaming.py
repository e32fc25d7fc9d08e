"""Streams give the same tables whatever the batching, and whenever they are stopped."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from poolsight import Feed, Sizing
from poolsight.plans import demand_sql
from poolsight.settings import DEFAULTS
from poolsight.sources.files import Scratch
from poolsight.sources.ledger import MAX_SEGMENTS, Ledger
from poolsight.sources.schemas import LOGS
from poolsight.sources.upserts import MAX_RETAINED_VERSIONS, VersionedTable
from poolsight.streaming import (
    closed_days,
    dashboard,
    device_keys,
    intraday,
    live_requests,
    streaming_sql,
)
from poolsight.streaming.runner import Subscriptions
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    day,
    append_table_files,
    fail_once,
    make_input_df,
    request,
    collect_sorted_rows,
    make_subscription,
    make_title,
    view,
    write_tables,
)

STREAM_TO_EXPECTED_SQL = {
    dashboard.stream_daily_demand: demand_sql.DAILY_DEMAND,
    dashboard.stream_utilization: streaming_sql.UTILIZATION,
    closed_days.stream_closed_days: streaming_sql.CLOSED_DAYS,
    intraday.stream_intraday_demand: streaming_sql.INTRADAY_DEMAND,
    device_keys.stream_keys_issued: streaming_sql.KEYS_ISSUED,
    device_keys.stream_key_leases: streaming_sql.KEY_LEASES,
    live_requests.stream_request_validation: streaming_sql.REQUEST_VALIDATION,
}
ONE_FILE_PER_TRIGGER_CONFIG = replace(DEFAULTS, feed=Feed(max_files=1))


def delete_last_checkpoint_commits(store):
    """Leave each checkpoint as if its query had died after writing a batch but before noting it."""
    for commits in Path(store.folder[len("file:") :]).glob("checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "stream", STREAM_TO_EXPECTED_SQL, ids=lambda stream: stream.__name__
)
def test_restarts_and_replayed_batches_change_nothing(spark, tmp_path, store, stream):
    tables = make_edge_case_tables()
    split = day("2020-04-15")
    early = {log: [row for row in tables[log] if row[-1] <= split] for log in LOGS}
    data_dir = write_tables(tmp_path / "data", **{**tables, **early})
    assert_matches_sql(
        stream(spark, data_dir, store=store), data_dir, STREAM_TO_EXPECTED_SQL[stream]
    )

    delete_last_checkpoint_commits(store)
    append_table_files(
        data_dir,
        **{log: [row for row in tables[log] if row[-1] >= split] for log in LOGS},
    )
    assert_matches_sql(
        stream(spark, data_dir, store=store), data_dir, STREAM_TO_EXPECTED_SQL[stream]
    )


def test_a_late_view_moves_the_key_though_its_batch_fails_once(
    spark, tmp_path, store, monkeypatch
):
    data_dir = tmp_path / "data"
    append_table_files(data_dir, titles=[make_title(1, 1)], views_b=[])
    append_table_files(
        data_dir,
        views_a=[view(1, 1, "2020-04-03 20:00"), view(2, 1, "2020-04-04 08:00")],
    )
    append_table_files(
        data_dir, views_a=[view(1, 1, "2020-04-03 09:00", loaded="2020-05-20")]
    )

    fail_once(
        monkeypatch, VersionedTable, "write", lambda _, rows, version: version == 2
    )
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        intraday.stream_intraday_demand(
            spark, data_dir, ONE_FILE_PER_TRIGGER_CONFIG, store
        )
    intraday.stream_intraday_demand(spark, data_dir, ONE_FILE_PER_TRIGGER_CONFIG, store)
    assert set(store.table(intraday.INTRADAY_TABLE).collect()) == {
        (day("2020-04-03"), 9, 1, 1, 1),
        (day("2020-04-03"), 20, 1, 0, 1),
        (day("2020-04-04"), 8, 1, 1, 1),
    }


def test_a_day_closes_once_and_only_by_timely_activity(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        titles=[make_title(1, 1), make_title(2, 0)],
        views_a=[
            view(1, 1, "2020-04-01 10:00"),
            view(2, 1, "2020-04-01 10:00", loaded="2020-04-02"),
            view(3, 1, "2036-01-01 10:00", loaded="2020-04-02"),
            view(1, 1, "2020-04-03 23:59"),
            view(1, 2, "2020-04-04 10:00"),
        ],
        key_requests=[
            request(9, "m", "2020-04-04"),
            request(9, "m", None, loaded="2020-04-04"),
        ],
    )
    assert closed_days.stream_closed_days(spark, data_dir, store=store).isEmpty()

    late = view(4, 1, "2020-04-01 10:00", loaded="2020-04-04")
    append_table_files(data_dir, views_b=[late, view(None, 1, "2020-04-04 00:00")])
    closed_days.stream_closed_days(spark, data_dir, store=store)
    assert collect_sorted_rows(store.table(closed_days.CLOSED_DAYS_TABLE)) == [
        (day("2020-04-01"), 2)
    ]
    set_aside = collect_sorted_rows(
        store.table(closed_days.QUARANTINE_TABLE), "customer_id", "reason"
    )
    assert set_aside == [(3, "future_dated"), (4, "late"), (9, "undated")]

    append_table_files(data_dir, views_a=[view(5, 1, "2020-04-01 10:00")] * 2)
    closed = closed_days.stream_closed_days(spark, data_dir, store=store)
    assert collect_sorted_rows(closed) == [(day("2020-04-01"), 2)]
    set_aside = store.table(closed_days.QUARANTINE_TABLE).filter(
        "reason = 'day_closed'"
    )
    assert collect_sorted_rows(set_aside, "customer_id") == [(5,), (5,)]


def test_a_log_that_runs_ahead_in_small_batches_closes_no_day_early(
    spark, tmp_path, store
):
    ahead = [view(1, 1, f"2020-04-0{on}") for on in (1, 2, 9)]
    data_dir = write_tables(tmp_path / "data", titles=[make_title(1, 1)], views_a=ahead)
    for on in (1, 2):
        append_table_files(data_dir, views_b=[view(2, 1, f"2020-04-0{on}")])
    closed = closed_days.stream_closed_days(
        spark, data_dir, ONE_FILE_PER_TRIGGER_CONFIG, store
    )
    assert collect_sorted_rows(closed) == [
        (day("2020-04-01"), 2),
        (day("2020-04-02"), 2),
    ]
    assert store.table(closed_days.QUARANTINE_TABLE).isEmpty()
    assert len(list(tmp_path.glob("store/checkpoints/*/commits/[0-9]*"))) == 3


@pytest.mark.parametrize(
    "stream",
    [
        dashboard.stream_daily_demand,
        intraday.stream_intraday_demand,
        device_keys.stream_keys_issued,
        device_keys.stream_key_leases,
    ],
    ids=lambda stream: stream.__name__,
)
def test_a_batch_of_one_customer_opens_one_bucket(
    spark, tmp_path, store, monkeypatch, stream
):
    def logs(customers, days):
        return {
            "views_a": [view(n, 1, on) for n in customers for on in days],
            "key_requests": [request(n, f"d{n}", on) for n in customers for on in days],
        }

    def spy(ledger, pieces, original=Ledger._open):
        opened.update(piece.bucket for piece in pieces)
        return original(ledger, pieces)

    everyone, opened = range(1, 100), set()
    static = {
        "titles": [make_title(1, 1)],
        "subscriptions": [make_subscription(n, 60) for n in range(101)],
    }
    backlog = logs(everyone, ["2020-04-05", "2020-05-05"])
    data_dir = write_tables(tmp_path / "data", **static, **backlog)
    stream(spark, data_dir, store=store)
    append_table_files(data_dir, **logs([100], ["2020-05-05"]))
    monkeypatch.setattr(Ledger, "_open", spy)
    fail_once(monkeypatch, VersionedTable, "write")
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        stream(spark, data_dir, store=store)
    assert len(opened) == 1
    assert_matches_sql(
        stream(spark, data_dir, store=store), data_dir, STREAM_TO_EXPECTED_SQL[stream]
    )


def test_later_batches_read_only_their_bucket_of_the_subscriptions(spark):
    table = make_input_df(
        spark, "subscriptions", [make_subscription(n, 60) for n in range(1, 801)] * 2
    )
    with Scratch(spark) as scratch:
        subscriptions = Subscriptions(table, scratch, DEFAULTS)
        for _ in range(2):
            with subscriptions.of(spark.range(7, 8).toDF("customer_id")) as bought:
                customers = [row.customer_id for row in bought.collect()]
    assert 7 in customers
    assert len(customers) == pytest.approx(800 / DEFAULTS.buckets, rel=0.3)


def test_leases_end_once_and_state_does_not_pile_up_over_many_batches(
    spark, tmp_path, store
):
    def on(offset):
        return day("2020-01-01") + timedelta(offset)

    uses = {
        "steady": range(0, 72, 6),
        "gone": [0, 0],
        "just in time": [1, 30],
        "back": [0, 30],
    }
    data_dir = write_tables(tmp_path / "data", subscriptions=[make_subscription(1, 60)])
    for offset in [0, *sorted({offset for days in uses.values() for offset in days})]:
        asking = [device for device, days in uses.items() if offset in days]
        append_table_files(
            data_dir,
            key_requests=[request(1, name, str(on(offset))) for name in asking],
        )
    settings = replace(ONE_FILE_PER_TRIGGER_CONFIG, buckets=1)
    leases = device_keys.stream_key_leases(spark, data_dir, settings, store)
    ended = [
        ("back", on(0), on(0), 1, on(30)),
        ("back", on(30), on(30), 1, on(60)),
        ("gone", on(0), on(0), 1, on(30)),
        ("just in time", on(1), on(30), 2, on(60)),
    ]
    assert collect_sorted_rows(leases) == [*ended, ("steady", on(0), on(66), 12, None)]
    assert collect_sorted_rows(store.table(device_keys.ENDED_LEASES_TABLE)) == ended
    assert (
        len(list(tmp_path.glob("store/open_leases_ledger/**/*.parquet")))
        <= MAX_SEGMENTS
    )
    assert len(list(tmp_path.glob("store/lease_clock/v*"))) == MAX_RETAINED_VERSIONS


@pytest.mark.parametrize(
    "stream", [device_keys.stream_keys_issued, device_keys.stream_key_leases]
)
def test_requests_out_of_order_stop_the_job(spark, tmp_path, store, stream):
    data_dir = write_tables(
        tmp_path / "data",
        subscriptions=[make_subscription(1, 60)],
        key_requests=[request(1, "m", "2020-04-09")],
    )
    append_table_files(data_dir, key_requests=[request(1, "m", "2020-04-03")])
    with pytest.raises(
        StreamingQueryException, match="2020-04-03 came after one of 2020-04-09"
    ):
        stream(spark, data_dir, ONE_FILE_PER_TRIGGER_CONFIG, store)


def test_the_dashboard_refuses_to_resume_with_another_alert_level(
    spark, empty_dir, store
):
    dashboard.stream_utilization(spark, empty_dir, store=store)
    stricter = replace(DEFAULTS, sizing=Sizing(alert_pct=50))
    with pytest.raises(ValueError, match="other inputs or settings"):
        dashboard.stream_utilization(spark, empty_dir, stricter, store)


def test_reading_one_day_of_accepted_requests_opens_no_other(spark, tmp_path, store):
    rows = [request(who, "m", f"2020-04-0{on}") for who, on in ((1, 3), (1, 4), (2, 4))]
    tables = {"subscriptions": [make_subscription(1, 60)], "key_requests": rows}
    data_dir = write_tables(tmp_path / "data", **tables)
    live_requests.stream_request_validation(spark, data_dir, store=store)
    # The other files are corrupted on purpose: reading them would fail the query.
    for path in tmp_path.glob("store/validated_requests/*/*/*.parquet"):
        if "status=accepted/date=2020-04-04" not in str(path):
            path.write_text("corrupted")
    one_day = store.table("accepted_requests").filter("date = '2020-04-04'")
    assert collect_sorted_rows(one_day, "customer_id") == [(1,)]


def test_requests_are_accepted_with_their_day_or_quarantined(spark, tmp_path, store):
    data_dir = write_tables(tmp_path / "data", subscriptions=[make_subscription(1, 60)])
    rows = [request(1, "m", "2020-04-03T10:00"), request(2, "m", "2020-04-03")]
    for arrived in (1, 2):
        append_table_files(data_dir, key_requests=rows)
        live_requests.stream_request_validation(spark, data_dir, store=store)
        accepted = collect_sorted_rows(
            store.table("accepted_requests"), "customer_id", "date"
        )
        assert accepted == [(1, day("2020-04-03"))] * arrived
        quarantined = collect_sorted_rows(
            store.table("quarantined_requests"), "customer_id", "outcome"
        )
        assert quarantined == [(2, "no_subscription")] * arrived
