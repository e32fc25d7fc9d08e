"""Data quality checks for the input tables. Run these before relying on downstream metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, isnotnull, when

from poolsight.functions.days import (
    build_calendar,
    with_event_date,
    count_rows_per_day,
    filter_undated_rows,
    is_in_period,
)
from poolsight.functions.frames import allow_skew_join, union_with_label
from poolsight.functions.numbers import percent, round_half_up
from poolsight.operators.activity import (
    is_locked,
    is_real_customer,
    with_subscribed_flag,
)
from poolsight.settings import RULES, Period, Rules
from poolsight.sources.schemas import REQUEST_LOG
from poolsight.sources.tables import Tables


def table_row_counts(
    tables: Tables,
    build_extra_aggs: Callable[[DataFrame], list[str]] = lambda table: [],
) -> DataFrame:
    """Count the rows in each table, computing any extra SQL aggregates in the same pass."""
    counts = {
        name: table.selectExpr("count(*) AS rows", *build_extra_aggs(table))
        for name, table in tables.items()
    }
    return union_with_label(counts, "tbl")


def compute_content_metrics(tables: Tables) -> DataFrame:
    """Count rows, null cells and string bytes per table, to reconcile a copy with its source."""

    def build_metric_exprs(table: DataFrame) -> list[str]:
        null_exprs = [f"count_if({name} IS NULL)" for name in table.columns]
        string_cols = [name for name, dtype in table.dtypes if dtype == "string"]
        size_exprs = [
            f"coalesce(sum(octet_length({name})), 0L)" for name in string_cols
        ]
        return [
            f"{' + '.join(null_exprs)} AS null_cells",
            f"{' + '.join(size_exprs) or '0L'} AS text_bytes",
        ]

    return table_row_counts(tables, build_metric_exprs)


def flag_share(titles: DataFrame, flag_col: str = "is_locked") -> DataFrame:
    """Compute the count and percentage of catalog rows for each flag value, including null."""
    counts = titles.groupBy(flag_col).agg(expr("count(*) AS content_count"))
    pct_of_total = percent("content_count", "sum(content_count) OVER ()")
    return counts.withColumn("pct", round_half_up(pct_of_total, 1))


def log_profile(requests: DataFrame) -> DataFrame:
    """Return the unfiltered log's date range and exact distinct day, customer and device counts."""
    return with_event_date(requests).selectExpr(
        "min(date) AS earliest",
        "max(date) AS latest",
        "count(DISTINCT date) AS distinct_days",
        "count(DISTINCT customer_id) AS unique_customers",
        "count(DISTINCT device_id) AS unique_devices",
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Count the nulls in every column, scanning each table once."""

    def count_column_nulls(table: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{name}', count_if({name} IS NULL)" for name in table.columns
        )
        counts = table.selectExpr(
            f"map({map_entries}) AS nulls", "count(*) AS total_rows"
        )
        return counts.selectExpr("explode(nulls) AS (column, null_rows)", "total_rows")

    return union_with_label(
        {name: count_column_nulls(table) for name, table in tables.items()}, "tbl"
    )


def count_undated_rows(logs: Tables) -> DataFrame:
    """Count the rows with a missing or unparseable date in each log."""

    def count_undated(log: DataFrame) -> DataFrame:
        # For the request log, it is cheaper to aggregate by the raw date string before parsing.
        candidates = log if "requested_on" in log.columns else filter_undated_rows(log)
        undated_counts = count_rows_per_day(candidates).filter("date IS NULL")
        return undated_counts.selectExpr("coalesce(sum(rows), 0) AS rows")

    return union_with_label(
        {name: count_undated(log) for name, log in logs.items()}, "tbl"
    )


def find_outage_days(logs: Tables, period: Period) -> DataFrame:
    """Return the dates in the period on which no log has a row with a non-null `customer_id`."""
    counts_by_log = {
        name: count_rows_per_day(log.filter("customer_id IS NOT NULL"))
        for name, log in logs.items()
    }
    active_days = union_with_label(counts_by_log, "tbl")
    return build_calendar(active_days.sparkSession, period).join(
        active_days, "date", "left_anti"
    )


def compute_date_coverage(logs: Tables, period: Period) -> DataFrame:
    """Count each log's covered and missing days in the period, and out-of-range and undated rows."""

    def compute_log_coverage(log: DataFrame) -> DataFrame:
        usable_days_expr = "count(DISTINCT IF(inside, date, NULL))"
        daily_counts = count_rows_per_day(log).withColumn(
            "inside", is_in_period(period)
        )
        return daily_counts.selectExpr(
            f"{usable_days_expr} AS usable_days",
            f"{period.days} - {usable_days_expr} AS missing_days",
            "coalesce(sum(rows) FILTER (WHERE NOT inside), 0) AS outside_rows",
            "coalesce(sum(rows) FILTER (WHERE date IS NULL), 0) AS invalid_rows",
        )

    return union_with_label(
        {name: compute_log_coverage(log) for name, log in logs.items()}, "tbl"
    )


def compute_devices_per_customer(
    requests: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute the device-to-customer ratio and count multi-device customers and shared devices."""
    pairs = requests.select("customer_id", "device_id").distinct()
    links = pairs.withColumn("linked", is_real_customer(rules) & isnotnull("device_id"))
    link_counts = links.groupingSets(
        [["customer_id"], ["device_id"]], "customer_id", "device_id"
    ).agg(expr("count_if(linked) AS partners"))
    return link_counts.agg(
        expr("count(device_id) AS unique_devices"),
        expr("count(customer_id) AS unique_customers"),
        round_half_up(
            expr("try_divide(count(device_id), count(customer_id))"), 2
        ).alias("ratio"),
        expr(
            "count(customer_id) FILTER (WHERE partners > 1) AS multi_device_customers"
        ),
        expr("count(device_id) FILTER (WHERE partners > 1) AS shared_devices"),
    )


def count_duplicates(tables: Tables) -> DataFrame:
    """Count the duplicate rows in each table, comparing all columns except `loaded_on`."""

    def count_table_duplicates(table: DataFrame) -> DataFrame:
        compare_cols = [name for name in table.columns if name != "loaded_on"]
        row_counts = table.groupBy(*compare_cols).agg(expr("count(*) AS copies"))
        return row_counts.selectExpr(
            "coalesce(sum(copies), 0) AS total_rows",
            "count(*) AS distinct_rows",
            "coalesce(sum(copies), 0) - count(*) AS surplus_rows",
            "coalesce(max(copies), 0) AS max_copies",
        )

    return union_with_label(
        {name: count_table_duplicates(table) for name, table in tables.items()}, "tbl"
    )


def audit_catalog_join(
    view_logs: Tables, titles: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Count the views in each log that the catalog join keeps or drops, grouped by reason."""
    title_flags = titles.groupBy("content_id").agg(
        when(bool_or(is_locked(rules)), "locked")
        .when(expr("bool_or(is_locked = 0)"), "free")
        .otherwise("unflagged")
        .alias("flag")
    )
    outcome = expr("IF(content_id IS NULL, 'null_id', coalesce(flag, 'unknown_title'))")
    counts = (
        union_with_label(view_logs, "tbl")
        .join(allow_skew_join(title_flags), "content_id", "left")
        .groupBy("tbl", outcome.alias("outcome"))
        .agg(
            expr("count(*) AS views"),
            expr("count(DISTINCT content_id) AS titles"),
            expr("count(DISTINCT customer_id) AS customers"),
        )
    )
    pct_of_views = percent("views", "sum(views) OVER (PARTITION BY tbl)")
    return counts.withColumn("pct", round_half_up(pct_of_views, 1))


def profile_late_arrivals(
    events: DataFrame, subscriptions: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Count customer-days from `get_key_events` by first-arrival lag, with a cumulative percentage."""
    first_arrivals = (
        events.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "date")
        .agg(
            expr(f"min(loaded_on) FILTER (WHERE source <> '{REQUEST_LOG}') AS viewed"),
            expr(
                f"min(loaded_on) FILTER (WHERE source = '{REQUEST_LOG}') AS requested"
            ),
        )
    )
    lag_counts = (
        with_subscribed_flag(first_arrivals, subscriptions, rules)
        .selectExpr(
            "datediff(least(viewed, IF(subscribed, requested, NULL)), date) AS lag_days"
        )
        .filter("lag_days IS NOT NULL")
        .groupBy("lag_days")
        .agg(expr("count(*) AS customer_days"))
    )
    cumulative_pct = percent(
        "sum(customer_days) OVER (ORDER BY lag_days)", "sum(customer_days) OVER ()"
    )
    return lag_counts.withColumn("cumulative_pct", cumulative_pct)
