"""Test peak key concurrency against a brute-force count of active customers over time."""

import random
from datetime import datetime, time, timedelta

from poolsight import Period
from poolsight.functions.days import with_event_date
from poolsight.operators.concurrency import peak_concurrent_keys
from tests.support import day, make_input_df, collect_sorted_rows, make_title, view

PERIOD = Period(day("2020-04-03"), day("2020-04-05"))
TITLE_DURATIONS_MIN = {1: 1, 2: 60, 3: 600}


def collect_peak_concurrency(spark, views):
    titles_df = make_input_df(
        spark,
        "titles",
        [
            make_title(content_id, 1, TITLE_DURATIONS_MIN[content_id])
            for content_id in TITLE_DURATIONS_MIN
        ],
    )
    return collect_sorted_rows(
        peak_concurrent_keys(
            with_event_date(make_input_df(spark, "views_a", views)), titles_df, PERIOD
        )
    )


def test_view_interval_end_is_exclusive(spark):
    views = [
        view(1, 2, "2020-04-02 23:30"),
        view(1, 1, "2020-04-03 00:10"),
        view(2, 2, "2020-04-03 00:30"),
        view(3, 2, "2020-04-03 23:00"),
    ]
    assert collect_peak_concurrency(spark, views) == [
        (PERIOD.start, 1, datetime(2020, 4, 3), 3)
    ]


def test_random_views_match_brute_force(spark):
    rng = random.Random(3)
    views, intervals = [], []
    for _ in range(600):
        customer_id, content_id = rng.randrange(80), rng.choice([1, 1, 2, 2, 2, 3])
        start = datetime(2020, 4, 2) + timedelta(
            seconds=20 * rng.randrange(4 * 24 * 180)
        )
        views.append(view(customer_id, content_id, str(start)))
        intervals.append(
            (
                customer_id,
                start,
                start + timedelta(minutes=TITLE_DURATIONS_MIN[content_id]),
            )
        )

    def get_active_customers(ts):
        return {
            customer_id for customer_id, start, end in intervals if start <= ts < end
        }

    expected = []
    for report_date in (
        PERIOD.start + timedelta(offset) for offset in range(PERIOD.days)
    ):
        start_times = sorted(
            start for _, start, _ in intervals if start.date() == report_date
        )
        customers_by_ts = {
            ts: get_active_customers(ts)
            for ts in [datetime.combine(report_date, time.min), *start_times]
        }
        peak_ts = max(customers_by_ts, key=lambda ts: len(customers_by_ts[ts]))
        expected.append(
            (
                report_date,
                len(customers_by_ts[peak_ts]),
                peak_ts,
                len(set.union(*customers_by_ts.values())),
            )
        )
    assert collect_peak_concurrency(spark, views) == expected
