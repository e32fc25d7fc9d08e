"""Test the demand counting rules on a dataset where each row exercises one rule."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import explode, expr

from poolsight import Period, Rules
from poolsight.functions.days import with_event_date
from poolsight.operators import customers, demand, devices, entitlement, quality
from poolsight.operators.activity import build_activity_masks
from poolsight.operators.demand import DEMAND_COL
from poolsight.settings import DEFAULTS
from poolsight.sources.schemas import LOGS
from tests.support import (
    day,
    make_input_df,
    request,
    collect_sorted_rows,
    make_subscription,
    make_title,
    view,
)

STUDY = DEFAULTS.study
APRIL_3 = date(2020, 4, 3)
APRIL_4 = date(2020, 4, 4)
APRIL_6 = date(2020, 4, 6)
JUNE_1 = date(2020, 6, 1)

ROWS = {
    "titles": [
        make_title(1, 1),
        make_title(2, 0),
        make_title(3, 1),
        make_title(3, 1),
        make_title(4, None),
    ],
    "subscriptions": [
        make_subscription(10, 60),
        make_subscription(10, 89, "2020-02-01"),
        make_subscription(11, 999),
        make_subscription(12, 154, "2020-12-01"),
        make_subscription(0, 60),
    ],
    "views_a": [
        view(10, 1, "2020-04-03 00:00:00"),
        view(10, 3, "2020-04-03 21:00:00"),
        view(20, 2, "2020-04-03 10:00:00"),
        view(21, 4, "2020-04-03 10:00:00"),
        view(22, 99, "2020-04-03 10:00:00"),
        view(0, 1, "2020-04-04 08:00:00"),
        view(23, 1, "2020-04-02 23:59:59"),
        view(None, 1, "2020-04-06 12:00:00"),
    ],
    "views_b": [
        view(10, 1, "2020-04-03 12:00:00"),
        view(24, 3, "2020-04-03 13:00:00"),
        view(25, 1, "2020-06-01 23:59:59"),
        view(26, 1, "2020-06-02 00:00:00"),
    ],
    "key_requests": [
        request(10, "m1", "2020-04-03"),
        request(10, "m2", "2020-04-03"),
        request(11, "m3", "2020-04-03"),
        request(13, "m4", "2020-04-03"),
        request(0, "m5", "2020-04-03"),
        request(12, "m6", "2020-04-04 09:30:00"),
        request(None, "m7", "2020-04-04"),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: make_input_df(spark, name, rows) for name, rows in ROWS.items()}


def collect_demand_by_day(tables, period=STUDY, rules=DEFAULTS.rules):
    return dict(
        collect_sorted_rows(
            demand.compute_daily_demand(build_activity_masks(tables, period, rules)),
            "date",
            DEMAND_COL,
        )
    )


def test_deduplicates_customers_per_day_across_logs(tables):
    assert collect_demand_by_day(tables) == {
        APRIL_3: 2,
        APRIL_4: 2,
        APRIL_6: 0,
        JUNE_1: 1,
    }


def test_rules_are_configurable(tables):
    rules = Rules(service_ids=(60, 999), locked_value=0, sentinel=10)
    customer_days_df = demand.get_active_customer_days(
        build_activity_masks(tables, STUDY, rules)
    )
    assert collect_sorted_rows(customer_days_df, "customer_id", "in_requests") == [
        (0, True),
        (11, True),
        (20, False),
    ]


def test_rejected_requests_get_first_matching_reason(tables):
    rejected_df = entitlement.summarize_rejected_requests(
        tables["key_requests"], tables["subscriptions"], STUDY
    )
    assert collect_sorted_rows(rejected_df) == [
        (APRIL_3, "no_subscription", 1, 1),
        (APRIL_3, "other_service", 1, 1),
        (APRIL_3, "sentinel", 1, 1),
        (APRIL_4, "null_id", 1, 0),
    ]


def test_later_subscription_counts_as_entitled_except_in_asof_join(tables):
    inputs = tables["key_requests"], tables["subscriptions"], STUDY
    assert collect_sorted_rows(entitlement.get_entitled_requesters(*inputs)) == [
        (10, APRIL_3),
        (12, APRIL_4),
    ]
    asof_df = entitlement.join_subscriptions_asof(*inputs)
    assert collect_sorted_rows(asof_df) == [(10, APRIL_3, day("2020-02-01"), 89, False)]


def test_device_demand_counts_devices_and_customers(tables):
    masks_df = devices.build_device_masks(
        tables["key_requests"], tables["subscriptions"], STUDY
    )
    assert collect_sorted_rows(devices.compute_daily_device_demand(masks_df)) == [
        (APRIL_3, 2, 1),
        (APRIL_4, 1, 1),
    ]


def test_profiling_includes_all_rows(tables):
    assert collect_sorted_rows(quality.log_profile(tables["key_requests"])) == [
        (APRIL_3, APRIL_4, 2, 5, 7)
    ]
    distribution = collect_sorted_rows(quality.flag_share(tables["titles"]))
    assert distribution == [(0, 1, 20.0), (1, 3, 60.0), (None, 1, 20.0)]


def test_event_date_requires_valid_iso_date_prefix(spark):
    # The malformed date strings are synthetic.
    invalid_dates = [
        None,
        "",
        "n/a",
        "2020-4-3",
        "2020-04-3 ",
        "2020-04",
        "2020-02-30",
        "0000-01-01",
    ]
    valid_dates = ["2020-04-03", " 2020-04-03  ", "2020-04-03T23:30:00-11:00"]
    rows = [
        request(1, "m", date_str, "2020-04-03")
        for date_str in invalid_dates + valid_dates
    ]
    requests_df = make_input_df(spark, "key_requests", rows)
    expected = {**dict.fromkeys(invalid_dates), **dict.fromkeys(valid_dates, APRIL_3)}
    assert (
        dict(collect_sorted_rows(with_event_date(requests_df), "requested_on", "date"))
        == expected
    )
    assert collect_sorted_rows(quality.count_undated_rows({"log": requests_df})) == [
        ("log", len(invalid_dates))
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable request date"):
        with_event_date(requests_df, STUDY, strict=True).collect()


def test_demand_is_computed_per_grouping_key(tables):
    region_col = explode(
        expr("IF(customer_id = 10, array('north', 'south'), array('south'))")
    )
    regional_tables = {
        **tables,
        **{
            log_name: tables[log_name].withColumn("region", region_col)
            for log_name in LOGS
        },
    }
    daily_df = demand.compute_daily_demand(
        build_activity_masks(regional_tables, STUDY, by=["region"]), by=["region"]
    )
    assert collect_sorted_rows(
        daily_df.filter("region = 'north'"), "date", DEMAND_COL
    ) == [(APRIL_3, 1)]
    assert dict(
        collect_sorted_rows(daily_df.filter("region = 'south'"), "date", DEMAND_COL)
    ) == collect_demand_by_day(tables)


def test_fills_missing_dates_with_zeros(tables):
    filled_df = demand.fill_missing_dates(
        demand.compute_daily_demand(build_activity_masks(tables, STUDY)), STUDY
    )
    zeros = {STUDY.start + timedelta(offset): 0 for offset in range(STUDY.days)}
    assert dict(collect_sorted_rows(filled_df, "date", DEMAND_COL)) == {
        **zeros,
        **collect_demand_by_day(tables),
    }


# The period spans several bitmask blocks and covers both sides of their origin, the epoch.
PERIOD_AROUND_EPOCH = Period(date(1969, 10, 20), date(1970, 3, 20))
DATE_STRATEGY = st.dates(PERIOD_AROUND_EPOCH.start, PERIOD_AROUND_EPOCH.end)
ACTIVITY_STRATEGY = st.lists(
    st.tuples(st.integers(1, 4), DATE_STRATEGY, st.sampled_from(LOGS)), min_size=20
)


@settings(max_examples=5, deadline=None, database=None)
@given(ACTIVITY_STRATEGY)
def test_bitmask_counts_match_distinct_counts_with_duplicates(spark, events):
    def make_log_row(customer_id, event_date, log_name):
        row_factory = request if log_name == "key_requests" else view
        return row_factory(
            customer_id, "m" if log_name == "key_requests" else 1, str(event_date)
        )

    rows = {
        log_name: [
            make_log_row(*event)
            for event in events + events[::2]
            if event[2] == log_name
        ]
        for log_name in LOGS
    }
    rows |= {
        "titles": [make_title(1, 1)],
        "subscriptions": [make_subscription(n, 60) for n in range(5)],
    }
    masks_df = build_activity_masks(
        {name: make_input_df(spark, name, rows[name]) for name in rows},
        PERIOD_AROUND_EPOCH,
    )
    retention_windows = (1, 10, 64)
    for report_date, *counts in collect_sorted_rows(
        customers.key_retention_demand(masks_df, PERIOD_AROUND_EPOCH, retention_windows)
    ):
        active_customers = [
            {
                customer_id
                for customer_id, event_date, _ in events
                if 0 <= (report_date - event_date).days < window_days
            }
            for window_days in retention_windows
        ]
        assert counts == list(map(len, active_customers))
