"""Tests for batch job outputs, idempotency and recovery from partial failures."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from poolsight import Sizing, Store, TableFolder
from poolsight.jobs import (
    by_day,
    full_run,
    gate,
    incremental,
    jobs_sql,
    loading,
    reports,
    uploads,
)
from poolsight.jobs.series import RUN_COLUMNS
from poolsight.operators.demand import DEMAND_COL
from poolsight.plans import demand, demand_sql, outliers_sql, quality_sql, trends_sql
from poolsight.settings import DEFAULTS
from poolsight.sources.csv_files import write_csv
from poolsight.sources.schemas import INPUT_TABLES, LOGS, SCHEMAS
from poolsight.sources.store import Journal
from poolsight.sources.upserts import VersionedTable
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    append_table_files,
    fail_once,
    request,
    collect_sorted_rows,
    make_title,
    make_upload_rows,
    view,
    write_tables,
)

# Synthetic strings that are often corrupted by a CSV round trip.
CSV_EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#note",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\t",
        "\0",
        "\N{BOM}mark",
        "\N{CLAPPER BOARD}",
    ),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
]


def test_csv_load_is_lossless_and_idempotent(spark, tmp_path, store):
    tables = make_edge_case_tables()
    tables["titles"] = [
        make_title(1, 1, name=text, country=text) for text in CSV_EDGE_CASE_STRINGS
    ]
    tables["titles"] += [
        make_title(None, None, minutes) for minutes in (None, float("nan"), 1e308, 0.1)
    ]
    tables["subscriptions"].append((None, None, None, None))
    source_tables = TableFolder(spark, write_tables(tmp_path / "originals", **tables))
    for name in INPUT_TABLES:
        write_csv(source_tables[name], str(tmp_path / "csv" / f"{name}.csv"))

    for _ in range(2):
        profile_df = loading.load_and_validate(
            spark, str(tmp_path / "csv"), store=store
        )
    row_counts = dict(collect_sorted_rows(profile_df, "tbl", "rows"))
    for name in INPUT_TABLES:
        assert row_counts[name] == len(tables[name])
        assert_same_rows(collect_sorted_rows(store.table(name)), tables[name])
    assert ("views_a", "viewed_at", "timestamp_ntz") in collect_sorted_rows(
        store.table("table_columns")
    )
    assert_matches_sql(
        store.table("flag_share"), tmp_path / "originals", quality_sql.FLAG_SHARE
    )
    assert_matches_sql(
        store.table("log_profile"), tmp_path / "originals", quality_sql.LOG_PROFILE
    )


def test_load_fails_on_row_count_mismatch(spark, awkward_dir, store):
    with pytest.raises(
        loading.RowCountMismatch, match="titles holds 12 rows, expected 13"
    ):
        loading.load_and_validate(
            spark, awkward_dir, store=store, expected_rows={"titles": 13}
        )


def test_load_computes_row_counts_and_profile_in_single_scan(
    spark, awkward_dir, store, monkeypatch
):
    input_files, original_save = {}, store.save

    def save_spy(name, df):
        input_files[name] = df.inputFiles()
        return original_save(name, df)

    monkeypatch.setattr(store, "save", save_spy)
    profile_df = loading.load_and_validate(spark, awkward_dir, store=store)
    assert input_files["table_row_counts"] == profile_df.inputFiles() == []
    assert set(input_files["flag_share"]) == set(store.table("titles").inputFiles())
    assert_matches_sql(
        store.table("table_row_counts"), awkward_dir, quality_sql.TABLE_ROW_COUNTS
    )


def test_load_profiles_nulls_duplicates_and_empty_tables(spark, tmp_path, store):
    titles = [make_title(1, 1, name="ab", country="")] * 2 + [make_title(None, None)]
    data_dir = write_tables(tmp_path / "in", titles=titles, subscriptions=[(None,) * 4])
    profile_df = loading.load_and_validate(spark, data_dir, store=store)
    expected = [
        ("titles", 3, 22, 4),
        ("subscriptions", 1, 4, 0),
        *((log, 0, 0, 0) for log in LOGS),
    ]
    assert_same_rows(collect_sorted_rows(profile_df), expected)
    assert_same_rows(
        collect_sorted_rows(store.table("table_row_counts")),
        [row[:2] for row in expected],
    )


def test_daily_demand_overwrites_table_registers_view_and_logs_undated_rows(
    spark, sample_dir, awkward_dir, store, caplog
):
    reports.daily_key_demand(spark, sample_dir, store=store)
    daily_df = reports.daily_key_demand(spark, awkward_dir, store=store)
    dates = [row.date for row in daily_df.collect()]
    assert dates == sorted(dates)
    for name in (store.qualified(reports.SERIES_TABLE), reports.SERIES_VIEW):
        assert_matches_sql(spark.table(name), awkward_dir, demand_sql.DAILY_DEMAND)
    assert "views_a: 1 rows have no readable day" in caplog.text
    assert "key_requests: 9 rows have no readable day" in caplog.text
    undated_counts = dict(collect_sorted_rows(store.table(reports.UNDATED_TABLE)))
    assert undated_counts == {"views_a": 1, "views_b": 0, "key_requests": 9}


@pytest.mark.parametrize(
    ("job", "beside"),
    [
        (
            reports.descriptive_stats_report,
            {
                "weekday_profile": trends_sql.WEEKDAY_PROFILE,
                "monthly_trend": trends_sql.MONTHLY_TREND,
                "day_type_split": trends_sql.DAY_TYPE_SPLIT,
            },
        ),
        (reports.outlier_report, {"outlier_summary": outliers_sql.OUTLIER_SUMMARY}),
        (
            reports.trend_and_budget_report,
            {
                "rolling_average": trends_sql.ROLLING_AVERAGE,
                "period_comparison": trends_sql.PERIOD_COMPARISON,
            },
        ),
    ],
)
def test_reports_write_auxiliary_tables(spark, awkward_dir, store, job, beside):
    job(spark, awkward_dir, store=store)
    for name, sql in beside.items():
        assert_matches_sql(store.table(name), awkward_dir, sql)


def test_failed_full_run_resumes_from_store_directory(
    spark, awkward_dir, store, monkeypatch, caplog
):
    fail_once(
        monkeypatch, Journal, "record", lambda _, step: step == "report_monthly_trend"
    )
    with pytest.raises(RuntimeError, match="simulated stop"):
        full_run.full_analysis_run(spark, awkward_dir, store=store)

    store_without_catalog = Store(spark, folder=store.folder)
    with caplog.at_level(logging.INFO, full_run.__name__):
        summary_df = full_run.full_analysis_run(
            spark, awkward_dir, store=store_without_catalog
        )
    stage_messages = [
        message for message in caplog.messages if message.startswith("running stage")
    ]
    assert stage_messages == ["running stage report_monthly_trend"]
    assert_matches_sql(summary_df, awkward_dir, jobs_sql.FULL_ANALYSIS_RUN)
    recomputed_df = store_without_catalog.table("monthly_trend")
    assert_matches_sql(recomputed_df, awkward_dir, trends_sql.MONTHLY_TREND)

    changed_settings = replace(DEFAULTS, sizing=Sizing(held=9))
    with pytest.raises(ValueError, match="other inputs or settings"):
        full_run.full_analysis_run(spark, awkward_dir, changed_settings, store)


def test_ingest_deduplicates_lines_and_preserves_earlier_uploads(
    spark, tmp_path, store
):
    # The malformed lines are synthetic test data.
    first_upload = make_upload_rows(
        "a.csv", "subscriptions", ['"7",60,,2020-01-02', "7,60", "x,60,1,2020-01-02"]
    )
    second_upload = make_upload_rows("b.csv", "subscriptions", ["8,89,-1.5,"])
    for run, lines in enumerate([first_upload * 2, first_upload, second_upload]):
        data_dir = write_tables(tmp_path / str(run), upload_lines=lines)
        uploads.csv_ingest(spark, data_dir, store=store)
    assert collect_sorted_rows(
        store.table("uploaded_subscriptions"), *SCHEMAS["subscriptions"].names
    ) == [
        (7, 60, None, day("2020-01-02")),
        (8, 89, -1.5, None),
    ]
    quarantine_df = store.table(uploads.QUARANTINE_TABLE)
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "line_text", "reason"
    ) == [
        ("a.csv", 3, "7,60", "bad_shape"),
        ("a.csv", 4, "x,60,1,2020-01-02", "bad_value"),
    ]


def test_catalog_upsert_is_idempotent(spark, awkward_dir, store):
    first_run_df = uploads.catalog_upload_upsert(spark, awkward_dir, store=store)
    uploads.catalog_upload_upsert(spark, awkward_dir, store=store)
    assert_same_rows(
        collect_sorted_rows(store.table(uploads.CATALOG_TABLE), *first_run_df.columns),
        collect_sorted_rows(first_run_df),
    )
    assert collect_sorted_rows(store.table(uploads.QUARANTINE_TABLE), "reason") == [
        ("bad_shape",),
        ("no_id",),
    ]


@pytest.mark.parametrize("order", [("old", "new", "old"), ("new", "old")], ids="-".join)
def test_catalog_upsert_keeps_latest_upload_regardless_of_arrival_order(
    spark, tmp_path, store, order
):
    upload_files = {
        "old": make_upload_rows(
            "z.csv", "titles", ["1,old,,,,,,,,0", "2,old,,,,,,,,0", "3,old,,,,,,,,0"]
        ),
        "new": make_upload_rows(
            "a.csv", "titles", ["1,new,,,,,,,,1", "2,new,,,,,,,,1"], on="2020-07-09"
        ),
    }
    titles = [make_title(1, 0), make_title(1, 2), make_title(4, 1), make_title(4, 1)]
    for run, name in enumerate(order):
        data_dir = write_tables(
            tmp_path / str(run), titles=titles, upload_lines=upload_files[name]
        )
        catalog_df = uploads.catalog_upload_upsert(spark, data_dir, store=store)
    assert collect_sorted_rows(
        catalog_df, "content_id", "title", "is_locked", "action"
    ) == [
        (1, "new", 1, "updated"),
        (2, "new", 1, "inserted"),
        (3, "old", 0, "inserted"),
        *[(4, None, 1, "kept")] * 2,
    ]


def get_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.folder[len("file:") :]).rglob("*")
    }


@pytest.mark.parametrize(
    "column", [DEMAND_COL, "rows"], ids=["before the series", "before the record"]
)
def test_incremental_run_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, store, monkeypatch, column
):
    def should_fail(_, df, version):
        return version == 2 and column in df.columns

    fail_once(monkeypatch, VersionedTable, "write", should_fail)
    with pytest.raises(RuntimeError, match="simulated stop"):
        incremental.daily_demand_incremental(spark, awkward_dir, store=store)
    incremental.daily_demand_incremental(spark, awkward_dir, store=store)
    mtimes_before_rerun = get_file_mtimes(store)
    incremental.daily_demand_incremental(spark, awkward_dir, store=store)
    assert get_file_mtimes(store) == mtimes_before_rerun
    series_df = store.table(incremental.SERIES_TABLE).select(
        "date", DEMAND_COL, *RUN_COLUMNS
    )
    assert_matches_sql(series_df, awkward_dir, jobs_sql.DAILY_DEMAND_INCREMENTAL)


def test_backfill_is_idempotent_and_its_subscriptions_persist(spark, tmp_path, store):
    april_3 = day("2020-04-03")
    april_4 = day("2020-04-04")
    data_dir = write_tables(
        tmp_path / "data",
        titles=[make_title(1, 1)],
        views_a=[view(1, 1, "2020-04-03 10:00")],
        key_requests=[request(2, "m", "2020-04-03")],
        upload_lines=make_upload_rows(
            "s.csv", "subscriptions", ["2,60,1,2020-01-01", "cut short"]
        ),
    )
    for _ in range(2):
        changes_df = incremental.daily_demand_backfill(spark, data_dir, store=store)
        assert collect_sorted_rows(changes_df) == [(april_3, 1, 2, 1)]
    assert store.table(uploads.QUARANTINE_TABLE).count() == 1

    append_table_files(data_dir, key_requests=[request(2, "m", "2020-04-04")])
    series_df = incremental.daily_demand_incremental(spark, data_dir, store=store)
    assert collect_sorted_rows(series_df, "date", DEMAND_COL) == [
        (april_3, 2),
        (april_4, 1),
    ]


@pytest.mark.parametrize(
    "order", ["rs", "sr"], ids=["request first", "subscription first"]
)
def test_backfill_is_independent_of_upload_batching(spark, tmp_path, store, order):
    upload_files = {
        "r": make_upload_rows(
            "r.csv", "key_requests", ["2,2020-04-03,m", "2,2020-04-04,m"]
        ),
        "s": make_upload_rows("s.csv", "subscriptions", ["2,60,1,2020-01-01"]),
    }
    views = [view(1, 1, "2020-04-03 10:00")]
    data_dir = write_tables(tmp_path / "data", titles=[make_title(1, 1)], views_a=views)
    for name in order:
        append_table_files(data_dir, upload_lines=upload_files[name])
        changes_df = incremental.daily_demand_backfill(spark, data_dir, store=store)
    assert collect_sorted_rows(changes_df) == [
        (day("2020-04-03"), 1, 2, 1),
        (day("2020-04-04"), None, 1, 1),
    ]


def test_backfill_rerun_returns_current_demand_and_skips_writes_without_new_data(
    spark, tmp_path, store
):
    lines = make_upload_rows(
        "v.csv", "views_b", ["2,1,,2020-04-03 10:00:00", "3,1,,2020-04-03 10:00:00"]
    )
    data_dir = write_tables(
        tmp_path / "data", titles=[make_title(1, 1)], upload_lines=lines
    )
    incremental.daily_demand_backfill(spark, data_dir, store=store)
    mtimes_before_rerun = get_file_mtimes(store)
    incremental.daily_demand_backfill(spark, data_dir, store=store)
    assert get_file_mtimes(store) == mtimes_before_rerun

    append_table_files(
        data_dir,
        views_a=[
            view(customer_id, 1, f"2020-04-0{day_of_month}")
            for customer_id, day_of_month in ((1, 3), (2, 3), (1, 5))
        ],
    )
    changes_df = incremental.daily_demand_backfill(spark, data_dir, store=store)
    assert collect_sorted_rows(changes_df) == [
        (day("2020-04-03"), 2, 3, 1),
        (day("2020-04-05"), 1, 1, 0),
    ]


def test_incremental_run_picks_up_late_log_and_second_file_for_same_day(
    spark, tmp_path, store
):
    initial_views = [view(1, 1, "2020-05-03"), view(1, 1, "2020-05-04")]
    data_dir = write_tables(
        tmp_path / "data", titles=[make_title(1, 1)], views_a=initial_views
    )
    incremental.daily_demand_incremental(spark, data_dir, store=store)
    for customer_id, log in ((2, "views_b"), (3, "views_a")):
        append_table_files(
            data_dir,
            **{log: [view(customer_id, 1, "2020-05-03"), view(1, 1, "2020-05-03")]},
        )
        series_df = incremental.daily_demand_incremental(spark, data_dir, store=store)
    assert collect_sorted_rows(series_df) == [
        (day("2020-05-03"), 3, 1, 1, 3),
        (day("2020-05-04"), 1, 1, 1, 1),
    ]


def test_quality_gate_recomputes_findings_for_late_arriving_data(
    spark, tmp_path, store
):
    tables = make_edge_case_tables()
    cutoff_date = day("2020-04-04")
    late_rows = {
        log: [row for row in tables[log][::2] if row[-1] > cutoff_date] for log in LOGS
    }
    late_rows["views_b"] = tables["views_b"]
    initial_rows = {
        log: [*(Counter(tables[log]) - Counter(late_rows[log])).elements()]
        for log in LOGS
    }
    data_dir = write_tables(tmp_path / "data", **initial_rows)
    gate.delivery_quality_gate(spark, data_dir, store=store)
    append_table_files(data_dir, **late_rows)
    gate.delivery_quality_gate(spark, data_dir, store=store)
    mtimes_before_rerun = get_file_mtimes(store)
    gate.delivery_quality_gate(spark, data_dir, store=store)
    assert get_file_mtimes(store) == mtimes_before_rerun

    assert_matches_sql(
        store.table(gate.FINDINGS_TABLE), data_dir, jobs_sql.DELIVERY_FINDINGS
    )
    assert collect_sorted_rows(
        store.table(gate.UNDATED_TABLE).groupBy("tbl", "loaded_on").count()
    ) == [
        ("key_requests", day("2020-04-05"), 9),
        ("views_a", day("2020-04-05"), 1),
    ]


def test_run_ahead_of_available_data_does_not_skip_later_deliveries(
    spark, tmp_path, store
):
    data_dir = write_tables(tmp_path / "data", titles=[make_title(1, 1)])
    for customer_id, loaded_on in enumerate(["2020-01-05", "2020-01-06"]):
        append_table_files(
            data_dir, views_a=[view(customer_id, 1, "2020-01-05 10:00", loaded_on)]
        )
        series_df = incremental.daily_demand_incremental(spark, data_dir, store=store)
    assert collect_sorted_rows(series_df) == [(day("2020-01-05"), 2, 1, 1, 2)]


def test_date_partitions_are_overwritten_and_pruned_on_read(spark, tmp_path, store):
    old_views = [
        view(1, 1, "2020-04-03"),
        view(1, 1, "2019-01-01"),
        view(1, 1, None, "2020-04-03"),
    ]
    new_views = [view(2, 1, "2020-04-03 11:00"), view(3, 1, "2020-04-03 11:00")] * 2
    for name, views in {"old": old_views, "new": new_views}.items():
        data_dir = write_tables(
            tmp_path / name, views_a=views, titles=[make_title(1, 1)]
        )
        by_day.store_logs_by_day(spark, data_dir, store=store)
    stored_df = TableFolder(spark, store.folder)["views_a"]
    assert_same_rows(
        collect_sorted_rows(stored_df, *SCHEMAS["views_a"].names),
        new_views + old_views[1:],
    )
    assert stored_df.filter("status = 'quarantine'").count() == 1

    for name in ("titles", "subscriptions"):
        store.save(name, TableFolder(spark, data_dir)[name])
    # Corrupt a file outside the study window so the query fails unless its partition is pruned.
    next(tmp_path.glob("store/views_a_by_day/*/date=2019-01-01/*.parquet")).write_text(
        "corrupted"
    )
    daily_df = demand.daily_demand(spark, store.folder)
    assert collect_sorted_rows(daily_df, "date", DEMAND_COL) == [(day("2020-04-03"), 2)]
