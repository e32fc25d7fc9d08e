"""Load the five inputs into typed tables and validate them before analysis."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from poolsight.functions.frames import union_with_label
from poolsight.operators import quality
from poolsight.operators.activity import is_locked
from poolsight.session import run_for_each_table
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import INPUT_TABLES, SCHEMAS
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder, Tables, select_tables

log = logging.getLogger(__name__)


class RowCountMismatch(ValueError):
    """Raised when a loaded table's row count differs from the expected count."""


def create_tables(store: Store) -> None:
    """Create the five typed input tables if they do not exist."""
    for name in INPUT_TABLES:
        store.declare(name, SCHEMAS[name])


def table_columns(store: Store) -> DataFrame:
    """Return the column names and types of the five input tables from the Spark catalog."""
    schema_dfs = {
        name: store.spark.sql(f"DESCRIBE {store.qualified(name)}")
        for name in INPUT_TABLES
    }
    return union_with_label(schema_dfs, "tbl").selectExpr(
        "tbl", "col_name AS column", "data_type AS type"
    )


def overwrite_table(store: Store, name: str, rows: DataFrame) -> None:
    """Overwrite an existing table, so that reloading it is idempotent."""
    rows.selectExpr(*SCHEMAS[name].names).write.insertInto(
        store.qualified(name), overwrite=True
    )


def read_input_tables(store: Store) -> dict[str, DataFrame]:
    """Read the five input tables from the store."""
    return {name: store.table(name) for name in INPUT_TABLES}


def count_input_rows(tables: Tables) -> dict[str, int]:
    """Return the row count of each of the five input tables."""
    return dict(quality.table_row_counts(select_tables(tables, INPUT_TABLES)).collect())


def validate(
    store: Store,
    expected_rows: Mapping[str, int],
    settings: Settings,
    metrics_df: DataFrame | None = None,
) -> None:
    """Validate the loaded tables and save `table_row_counts`, `flag_share` and `log_profile`.

    Raises `RowCountMismatch` on unexpected row counts. A catalog with no locked titles, or a
    request log that does not cover the study window, is valid but suspicious and logs a warning.
    If `metrics_df` is given, its precomputed row counts are used instead of recounting the tables.
    """
    tables = read_input_tables(store)
    counts_df = quality.table_row_counts(tables) if metrics_df is None else metrics_df
    checks = store.save_all(
        {
            "table_row_counts": counts_df.select("tbl", "rows"),
            "flag_share": quality.flag_share(tables["titles"]),
            "log_profile": quality.log_profile(tables["key_requests"]),
        }
    )
    loaded_rows = dict(checks["table_row_counts"].collect())
    for name, expected in expected_rows.items():
        if loaded_rows[name] != expected:
            raise RowCountMismatch(
                f"{name} holds {loaded_rows[name]} rows, expected {expected}"
            )
    if checks["flag_share"].filter(is_locked(settings.rules)).isEmpty():
        log.warning("no title is locked, so no view will count as demand")
    profile = checks["log_profile"].first()
    study = settings.study
    if (
        profile.earliest is None
        or profile.earliest > study.start
        or profile.latest < study.end
    ):
        log.warning(
            "requests run from %s to %s, short of the study window", *profile[:2]
        )


def load_and_validate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
    expected_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load the five inputs, such as uploaded CSV files, into typed tables and validate the load.

    Also saves `table_columns` and the tables written by `validate`. `expected_rows` holds the
    source system's row count per table; if omitted, the counts come from the input files. Returns
    the row count, null count and text size in bytes of each stored table.
    """
    store = store or Store(spark)
    inputs = TableFolder(spark, data_dir)
    create_tables(store)
    store.save("table_columns", table_columns(store).hint("rebalance"))
    run_for_each_table(
        spark, INPUT_TABLES, lambda name: overwrite_table(store, name, inputs[name])
    )
    lazy_metrics_df = quality.compute_content_metrics(read_input_tables(store))
    # Collect these five rows once, since both the validation and the return value use them.
    metrics_df = spark.createDataFrame(
        lazy_metrics_df.toArrow(), lazy_metrics_df.schema
    ).coalesce(1)
    validate(store, expected_rows or count_input_rows(inputs), settings, metrics_df)
    return metrics_df
