"""Helpers for building test tables and comparing results."""

import math
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from poolsight.functions.days import with_calendar_labels
from poolsight.sources.schemas import SCHEMAS

day = date.fromisoformat

_FIRST_DELIVERY_TIMESTAMP = datetime(2020, 7, 1).timestamp()


def view(customer, content, at, loaded=None, kind="movie"):
    """Build a view log row. The load date defaults to the event date."""
    viewed_at = at and datetime.fromisoformat(at)
    return customer, content, kind, viewed_at, day(loaded or at[:10])


def request(customer, device, on, loaded=None):
    """Build a key request row. The load date defaults to the event date."""
    return customer, on, device, day(loaded or on[:10])


def make_subscription(customer, service_id, on="2020-01-01"):
    """Build a subscription row."""
    return customer, service_id, 1.0, on and day(on)


def make_title(content, locked, minutes=None, country=None, name=None):
    """Build a title catalog row."""
    return content, name, None, None, None, None, None, country, minutes, locked


def make_upload_rows(file_name, table_name, lines, on="2020-07-06"):
    """Build the rows of one uploaded file: a header followed by the given lines."""
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        (file_name, line_number, table_name, day(on), text)
        for line_number, text in numbered_lines
    ]


def _to_arrow_table(name, rows):
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_table_files(folder, **tables):
    """Append one Parquet file to each named table's directory."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_number:04}.parquet"
        pq.write_table(_to_arrow_table(name, rows), path)
        # The streaming file source orders files by modification time, so avoid ties.
        os.utime(path, (_FIRST_DELIVERY_TIMESTAMP + part_number,) * 2)


def write_tables(folder, **tables):
    """Write every input table, empty unless rows are given, and return the directory path."""
    append_table_files(folder, **{name: tables.get(name, []) for name in SCHEMAS})
    return str(folder)


def make_input_df(spark, name, rows):
    """Create a DataFrame from `rows` with the schema of input table `name`."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def series(spark, values, start="2020-04-03"):
    """Build a demand time series from a list of consecutive daily values or a dict keyed by ISO date."""
    if isinstance(values, dict):
        dates, values = list(map(day, values)), list(values.values())
    else:
        dates = [day(start) + timedelta(offset) for offset in range(len(values))]
    columns = {
        "date": pa.array(dates, pa.date32()),
        "drm_keys_needed": pa.array(values, pa.int64()),
    }
    return with_calendar_labels(spark.createDataFrame(pa.table(columns)))


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as deterministically sorted tuples, optionally selecting `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return the relation."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, sql).to_arrow_table()
    assert result_df.columns == expected.schema.names
    assert to_arrow_schema(result_df.schema).types == expected.schema.types
    assert_same_rows(
        collect_sorted_rows(result_df),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def fail_once(monkeypatch, target, method_name, when=lambda *args: True):
    """Patch a method to raise on its first matching call, simulating a job crash just before it."""
    original = getattr(target, method_name)
    pending_errors = [RuntimeError("simulated stop")]

    def flaky(*args, **kwargs):
        if pending_errors and when(*args):
            raise pending_errors.pop()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, flaky)
