"""Event date parsing for log rows, and calendar expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from poolsight.settings import Period

# Spark's cast also accepts "2020-4-5" and "2020-04", so the format is validated first.
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAYS_PER_WEEK = 7

_REQUEST_DATE_SQL = "substring(ltrim(requested_on), 1, 10)"


def is_in_period(period: Period, date_expr: str = "date") -> Column:
    """Return whether `date_expr` falls within the period, bounds included."""
    return expr(
        f"{date_expr} >= DATE'{period.start}' AND {date_expr} <= DATE'{period.end}'"
    )


def is_in_dates(dates: Iterable[date], date_expr: str = "date") -> Column:
    """Return whether `date_expr` is one of `dates`, which must not be empty."""
    return expr(f"{date_expr} IN ({', '.join(f"DATE'{day}'" for day in dates)})")


def parse_request_date(strict: bool = False) -> Column:
    """Parse the yyyy-MM-dd prefix of `requested_on`, ignoring any trailing time or time zone.

    Malformed values return null, or fail the job if `strict` is set.
    """
    has_iso_prefix = f"requested_on RLIKE '^ *{ISO_DATE}'"
    parsed_date = expr(
        f"CASE WHEN {has_iso_prefix} THEN try_cast({_REQUEST_DATE_SQL} AS DATE) END"
    )
    if not strict:
        return parsed_date
    parse_error = raise_error(expr("concat('unreadable request date: ', requested_on)"))
    return coalesce(parsed_date, when(isnotnull("requested_on"), parse_error))


def with_event_date(
    log_df: DataFrame, period: Period | None = None, strict: bool = False
) -> DataFrame:
    """Add the event `date` to a viewing or request log, and filter to `period` if given.

    Without a period, undated rows are kept with a null date. A log that is already partitioned by
    day keeps its `date` column, so the period filter benefits from partition pruning.
    """
    if "date" not in log_df.columns:
        if "viewed_at" in log_df.columns:
            log_df = log_df.selectExpr("*", "CAST(viewed_at AS DATE) AS date")
        else:
            log_df = _with_request_date(log_df, period, strict)
    return log_df.filter(is_in_period(period)) if period else log_df


def _with_request_date(
    requests_df: DataFrame, period: Period | None, strict: bool
) -> DataFrame:
    if period and not strict:
        # ISO dates sort lexicographically, so rows outside the period can be dropped unparsed.
        raw_date = "ltrim(requested_on)"
        start = period.start
        end = period.end
        requests_df = requests_df.filter(
            f"{raw_date} >= '{start}' AND ({raw_date} < '{end}' OR startswith({raw_date}, '{end}'))"
        )
    # Catalyst would inline a projected parse into every downstream filter; explode runs it once.
    return requests_df.withColumn("date", explode(array(parse_request_date(strict))))


def filter_undated_rows(log_df: DataFrame) -> DataFrame:
    """Return rows with no valid date. For viewing logs, Parquet skips row groups without nulls."""
    if "date" in log_df.columns:
        return log_df.filter("date IS NULL")
    return log_df.filter(
        isnull("viewed_at" if "viewed_at" in log_df.columns else parse_request_date())
    )


def count_rows_per_day(log_df: DataFrame) -> DataFrame:
    """Count a log's `rows` by `date`. Undated rows may be split across several null-date groups."""
    row_count = expr("count(*) AS rows")
    if "date" in log_df.columns or "viewed_at" in log_df.columns:
        return with_event_date(log_df).groupBy("date").agg(row_count)
    # Aggregate first so that only one string per day has to be parsed.
    return with_event_date(
        log_df.groupBy(expr(f"{_REQUEST_DATE_SQL} AS requested_on")).agg(row_count)
    )


def with_calendar_labels(df: DataFrame) -> DataFrame:
    """Add the weekday (Sunday is 1) and month of `date`, as numbers and English names."""
    return df.selectExpr(
        "*",
        "dayofweek(date) AS day_of_week_num",
        "date_format(date, 'EEEE') AS day_of_week_name",
        "month(date) AS month_num",
        "date_format(date, 'MMMM') AS month_name",
    )


def month_start() -> Column:
    """Truncate `date` to the first day of its month, aliased as `month_start`."""
    return expr("trunc(date, 'month') AS month_start")


def date_range_in_period(first_expr: str, last_expr: str, period: Period) -> Column:
    """Return an array of the period's dates from `first_expr` to `last_expr`, or null if none."""
    start = f"DATE'{period.start}'"
    end = f"DATE'{period.end}'"
    return expr(
        f"CASE WHEN {first_expr} <= {last_expr} AND {first_expr} <= {end} AND {last_expr} >= {start} "
        f"THEN sequence(greatest({first_expr}, {start}), least({last_expr}, {end})) END"
    )


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date spine with one `date` row per day of the period."""
    offsets_df = spark.range(0, period.days, numPartitions=1)
    return offsets_df.selectExpr(
        f"date_add(DATE'{period.start}', CAST(id AS INT)) AS date"
    )


def fill_missing_days(counts_df: DataFrame, period: Period) -> DataFrame:
    """Zero-fill counts for the period's missing dates, and drop dates outside the period."""
    return (
        build_calendar(counts_df.sparkSession, period)
        .join(counts_df, "date", "left")
        .fillna(0)
    )
