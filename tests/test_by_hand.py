"""Test query edge cases on small inputs with hand-computed expected results."""

import pytest

from poolsight.jobs import gate
from poolsight.plans import capacity, demand, models, outliers, quality, requests
from poolsight.streaming import dashboard
from tests.support import (
    assert_same_rows,
    day,
    request,
    collect_sorted_rows,
    make_subscription,
    make_title,
    view,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. `titles` defaults to locked titles 1-12."""

    def run_query(query, **tables):
        locked_titles = [make_title(content_id, 1) for content_id in range(1, 13)]
        return query(
            spark, write_tables(tmp_path, **{"titles": locked_titles, **tables})
        )

    return run_query


def make_views(viewer_counts):
    """Build view rows for title 1 from a mapping of ISO date to number of customers."""
    return [
        view(customer_id, 1, view_date)
        for view_date, count in viewer_counts.items()
        for customer_id in range(count)
    ]


BASELINE_VIEWER_COUNTS = {
    f"2020-04-{day_of_month:02}": 2 for day_of_month in range(3, 11)
}


def test_cube_subtotals_are_distinct_counts(run):
    cube_df = run(
        demand.demand_cube,
        titles=[
            make_title(1, 1, country=" Éa "),
            make_title(1, 1, country=""),
            make_title(1, 0, country="free"),
        ],
        views_a=[
            view(0, 1, "2020-04-03", kind=" Movie "),
            view(0, 1, "2020-04-04", kind=None),
        ]
        * 2,
        views_b=[view(customer_id, 1, "2020-04-03") for customer_id in (0, 5, None)]
        + [view(6, 1, "2020-07-01")],
    )
    cells = {row[:3]: row[3:] for row in collect_sorted_rows(cube_df)}
    assert cells["ALL", "ALL", "ALL"] == cells["ALL", "ALL", "éa"] == (2, 3, 2)
    assert cells["views_a", "ALL", "unknown"] == (1, 2, 1)
    assert cells["ALL", "movie", "ALL"] == (2, 2, 2)
    assert cells["views_a", "unknown", "éa"] == (1, 1, 1)
    assert len(cells) == 8 * 3


def test_each_stricter_entitlement_check_excludes_one_more_requester(run):
    purchase_dates = {
        1: "2020-03-06",
        2: "2020-03-05",
        3: "2020-04-05",
        0: "2020-04-04",
    }
    counts_df = run(
        requests.entitlement_overcount,
        subscriptions=[
            make_subscription(customer_id, 60, purchase_date)
            for customer_id, purchase_date in purchase_dates.items()
        ],
        key_requests=[
            request(customer_id, "m", "2020-04-04")
            for customer_id in (None, 0, 1, 2, 3, 4, 9)
        ]
        + [request(4, "m", "2020-04-09")],
        views_a=[view(9, 1, "2020-04-04")],
    )
    assert collect_sorted_rows(counts_df) == [
        (day("2020-04-04"), 5, 4, 3, 2),
        (day("2020-04-09"), 1, 0, 0, 0),
    ]


def test_unentitled_accounts_count_duplicate_undated_and_out_of_period_requests(run):
    unentitled_df = run(
        requests.ghost_accounts,
        subscriptions=[
            make_subscription(1, 60, None),
            make_subscription(2, 7),
            make_subscription(2, None),
        ],
        key_requests=[
            *(
                request(customer_id, "m", "2020-04-03")
                for customer_id in (None, 0, 1, 2, 2)
            ),
            request(2, "M", "1970-01-01"),
            request(3, None, "n/a", "2020-04-03"),
        ],
    )
    assert collect_sorted_rows(unentitled_df) == [
        (2, "other_service", 3, 2, 2, day("1970-01-01"), day("2020-04-03")),
        (3, "no_subscription", 1, 0, 0, None, None),
    ]


def test_key_is_reclaimable_after_30_idle_days(run):
    devices_df = run(
        requests.idle_key_reclaim,
        subscriptions=[make_subscription(customer_id, 60) for customer_id in (1, 2, 3)],
        key_requests=[
            request(1, "m", "2020-05-01"),
            *(request(customer_id, "m", "2020-05-31") for customer_id in (3, 2, 2)),
            request(4, "m", "2020-06-20"),
            request(1, "m", "2020-07-01"),
            *(request(1, device, "2020-06-01") for device in ("", None)),
        ],
    )
    assert collect_sorted_rows(devices_df) == [
        ("", day("2020-06-01"), day("2020-06-01"), 1, 1, 29, False),
        ("m", day("2020-05-01"), day("2020-05-31"), 2, 2, 30, True),
    ]


def test_event_uplift_uses_preceding_28_days_as_baseline(run):
    fair_dates = (day("2020-03-30"), day("2020-04-01"))
    later_dates = (day("2020-06-01"), day("2020-06-01"))
    uplift_df = run(
        outliers.event_uplift,
        views_a=make_views(
            {"2020-03-01": 9, "2020-03-02": 2, "2020-03-30": 2, "2020-04-01": 4}
        ),
        event_calendar=[
            *[("Fair", *fair_dates)] * 2,
            ("Later", *later_dates),
            ("Reversed", *fair_dates[::-1]),
        ],
    )
    assert collect_sorted_rows(uplift_df) == [
        ("Fair", *fair_dates, 2, 3.0, 4, 2.0, 50.0),
        ("Later", *later_dates, 0, None, None, None, None),
    ]


def test_root_causes_are_sorted_labels_of_overlapping_events(run):
    spike_date = day("2020-04-20")
    previous_date = day("2020-04-19")
    context_df = run(
        outliers.outlier_context,
        views_a=make_views(
            {**BASELINE_VIEWER_COUNTS, "2020-04-12": 1, "2020-04-20": 20}
        ),
        event_calendar=[
            *((label, previous_date, spike_date) for label in ("b ", "Z", "Z", None)),
            *(
                ("Reversed", spike_date, previous_date),
                ("Open", spike_date, None),
                ("Over", previous_date, previous_date),
            ),
        ],
    )
    assert collect_sorted_rows(context_df) == [
        (day("2020-04-12"), 1, "Normal", "LOW", None),
        (spike_date, 20, "HIGH", "HIGH", "Z; b "),
    ]


def test_outlier_drivers_rank_by_excess_then_content_id(run):
    premiere_views = [
        view(100 + content_id, content_id, "2020-04-20") for content_id in range(2, 13)
    ]
    drivers_df = run(
        outliers.outlier_day_drivers,
        views_a=make_views({**BASELINE_VIEWER_COUNTS, "2020-04-20": 2})
        + premiere_views,
        views_b=[view(customer_id, 12, "2020-04-20") for customer_id in (112, 7, None)],
    )
    expected = [(1, 12, 2, 16 / 9), *((rank, rank, 1, 8 / 9) for rank in range(2, 11))]
    assert_same_rows(
        collect_sorted_rows(drivers_df), [(day("2020-04-20"), *row) for row in expected]
    )


def test_customer_flow_counts_new_retained_reactivated_and_churned(run):
    active_months = {1: [5, 6, 7], 2: [6, 8], None: [6]}
    views = [
        view(customer_id, 1, f"2019-0{month}-15")
        for customer_id in active_months
        for month in active_months[customer_id]
    ]
    monthly_counts = [
        row[1:]
        for row in collect_sorted_rows(run(demand.monthly_customer_flow, views_a=views))
    ]
    assert monthly_counts == [
        *((2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (1, 0, 0, 1, 1), (0, 0, 0, 0, 1)),
        *[(0, 0, 0, 0, 0)] * 9,
    ]


def test_arrival_lag_uses_earliest_load_per_customer_day(run):
    def make_loaded_views(*loads):
        return [
            view(customer_id, 1, "2020-04-03", f"2020-04-0{load_day}")
            for customer_id, load_day in loads
        ]

    profile_df = run(
        quality.late_arrival_profile,
        views_a=make_loaded_views((1, 9), (2, 2), (3, 3), (3, 8), (4, 5), (None, 7)),
        views_b=make_loaded_views((1, 3)),
    )
    assert collect_sorted_rows(profile_df) == [
        (-1, 1, 25.0),
        (0, 2, 75.0),
        (2, 1, 100.0),
    ]


def test_contract_is_active_for_30_days(run):
    purchases = [
        (0, "2019-05-03"),
        (0, "2019-05-03"),
        (None, "2019-06-02"),
        (1, "2019-05-02"),
    ]
    ignored_rows = [
        make_subscription(2, 60, None),
        make_subscription(3, 7, "2019-06-01"),
    ]
    rows = [
        make_subscription(customer_id, 60, purchase_date)
        for customer_id, purchase_date in purchases
    ] + ignored_rows
    daily_counts = [
        row[1:]
        for row in collect_sorted_rows(run(models.active_contracts, subscriptions=rows))
    ]
    assert daily_counts == [(2, 1, 3), *[(1, 0, 4)] * 30, *[(0, 0, 4)] * 365]


def test_utilization_alert_fires_at_80_percent_of_keys_held(run):
    plan_steps = [(1, "2020-04-02", 9), (2, "2020-04-02", 5)]
    plan_steps += [(3, "2020-04-04", 0), (4, "2020-04-05", 32)]
    demand_by_day = {
        f"2020-04-0{day_of_month}": count
        for day_of_month, count in enumerate([1, 4, 3, 1, 1], start=1)
    }
    utilization_df = run(
        dashboard.stream_utilization,
        views_a=make_views(demand_by_day),
        holding_plans=[
            ("cut", step, day(effective_date), keys_held)
            for step, effective_date, keys_held in plan_steps
        ],
    )
    assert [row[2:] for row in collect_sorted_rows(utilization_df)] == [
        (5, 4, 80.0, 1, True),
        (5, 3, 60.0, 2, False),
        (0, 1, None, -1, True),
        (32, 1, 3.13, 31, False),
    ]


def test_key_is_attributed_equally_to_titles_and_requests(run):
    allocation_df = run(
        capacity.key_budget_allocation,
        subscriptions=[make_subscription(1, 60)],
        views_a=[view(customer_id, 1, "2020-04-03") for customer_id in (0, 1, None)]
        + [view(1, 2, "2020-04-03")],
        views_b=[view(1, 1, "2020-04-03 20:00")],
        key_requests=[
            request(customer_id, device, "2020-04-03")
            for customer_id in (0, 1, 2)
            for device in "mn"
        ],
    )
    expected = [
        (1, 2, 1, 4 / 3, 200 / 3),
        (2, 1, 0, 1 / 3, 50 / 3),
        (None, 1, 0, 1 / 3, 50 / 3),
    ]
    assert_same_rows(
        collect_sorted_rows(allocation_df),
        [(day("2020-04-01"), *row) for row in expected],
    )


def test_cohort_is_tracked_from_first_purchase_month(run):
    purchases = [
        (1, "2020-05-31"),
        (1, "2020-06-02"),
        (1, "2020-06-09"),
        (2, "2020-05-01"),
    ]
    purchases += [(0, "2020-05-01"), (3, None), (4, "2020-07-01")]
    view_events = [
        (1, "2020-04-30"),
        (1, "2020-06-01"),
        (2, "2020-06-01"),
        (2, "2020-06-30"),
    ]
    cohorts_df = run(
        demand.subscriber_cohort_demand,
        subscriptions=[
            make_subscription(customer_id, 60, purchase_date)
            for customer_id, purchase_date in purchases
        ]
        + [make_subscription(2, 7)],
        views_a=[
            view(customer_id, 1, view_date)
            for customer_id, view_date in [
                *view_events,
                *view_events,
                (3, "2020-06-01"),
            ]
        ],
    )
    may, june = day("2020-05-01"), day("2020-06-01")
    assert collect_sorted_rows(cohorts_df) == [
        (may, may, 0, 2, 2, 0, 0, 0),
        (may, june, 1, 2, 1, 2, 3, 2),
    ]


def test_quality_gate_flags_missing_short_and_ready_deliveries(run):
    view_dates = [None, None, "2020-04-02", "2020-03-31", "2020-03-30"]
    first_delivery = [
        view(1, 1, view_date, "2020-04-01") for view_date in view_dates
    ] + make_views({"2020-04-01": 10})
    findings_df = run(
        gate.delivery_quality_gate,
        views_a=[*first_delivery, view(1, 1, None, "2020-04-08")],
        views_b=make_views({"2020-04-01": 14, "2020-04-08": 1}),
        key_requests=[request(1, "m", "2020-04-01")],
    )
    assert [
        (table_name, load_date.day, *rest)
        for table_name, load_date, *rest in collect_sorted_rows(findings_df)
    ] == [
        ("key_requests", 1, 1, 0, 0, 0, 0, "ok", True),
        ("key_requests", 8, 0, 0, 0, 0, 0, "missing", False),
        ("views_a", 1, 15, 2, 1, 1, 0, "ok", True),
        ("views_a", 8, 1, 1, 0, 0, 1, "short", False),
        ("views_b", 1, 14, 0, 0, 0, 0, "ok", True),
        ("views_b", 8, 1, 0, 0, 0, 0, "ok", False),
    ]
