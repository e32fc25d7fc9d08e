"""Jobs that ingest uploaded CSV lines and quarantine the invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from poolsight.operators.catalog import (
    CATALOG_SCHEMA,
    LINEAGE_SCHEMA,
    build_initial_catalog,
    upsert_titles,
)
from poolsight.session import run_concurrently
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources import uploads
from poolsight.sources.files import Scratch, checkpointed
from poolsight.sources.schemas import DATE, INPUT_TABLES, SCHEMAS, build_schema
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder
from poolsight.sources.upserts import VersionedTable

QUARANTINE_TABLE = "upload_quarantine"
CATALOG_TABLE = "catalog"
UPLOADED_PREFIX = "uploaded_"


def quarantine(routed: DataFrame, store: Store) -> None:
    """Append invalid lines to the quarantine table, skipping those already present."""
    store.append_missing(
        QUARANTINE_TABLE, uploads.get_quarantined_lines(routed), uploads.LINE_KEY
    )


def load_uploaded(routed: DataFrame, store: Store, table: str) -> None:
    """Append the valid rows for `table` to `uploaded_<table>`, skipping those already present."""
    store.append_missing(
        UPLOADED_PREFIX + table, uploads.get_typed_rows(routed, table), uploads.LINE_KEY
    )


def read_uploaded_rows(store: Store, table: str) -> DataFrame:
    """Read all rows uploaded for `table`, using the upload date as `loaded_on`."""
    schema = StructType([*SCHEMAS[table], *build_schema(uploaded_on=DATE)])
    uploaded_df = store.appended(UPLOADED_PREFIX + table, schema)
    return uploaded_df.drop("loaded_on").withColumnRenamed("uploaded_on", "loaded_on")


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Load uploaded lines into the typed `uploaded_<table>` tables and return counts per file.

    Rows are keyed by file name and line number, so resent or reprocessed lines load only once.
    """
    store = store or Store(spark)
    lines_df = uploads.validate_lines(TableFolder(spark, data_dir)["upload_lines"])
    with Scratch(spark) as scratch:
        routed = uploads.partition_by_destination(lines_df, scratch)
        steps = {
            **{
                table: partial(load_uploaded, routed, store, table)
                for table in INPUT_TABLES
            },
            "quarantine": partial(quarantine, routed, store),
            "summary": partial(checkpointed, uploads.summarize_load(routed)),
        }
        return run_concurrently(spark, steps)["summary"]


def catalog_upload_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Upsert uploaded titles into the stored catalog, which is initialized from `titles`.

    Invalid lines and lines without an id are quarantined. Resending an old file never overwrites
    data from a newer one. Returns the merged catalog.
    """
    store = store or Store(spark)
    tables = TableFolder(spark, data_dir)
    lines_df = uploads.validate_lines(
        tables["upload_lines"].filter("table_name = 'titles'")
    )
    reject_reason = expr("coalesce(reason, IF(fields[0] IS NULL, 'no_id', NULL))")
    catalog = VersionedTable(store, CATALOG_TABLE, CATALOG_SCHEMA)
    latest_version = catalog.latest_version()
    current_df = (
        catalog.read(latest_version)
        if latest_version
        else build_initial_catalog(tables["titles"])
    )
    with Scratch(spark) as scratch:
        routed = uploads.partition_by_destination(
            lines_df.withColumn("reason", reject_reason), scratch
        )
        quarantine(routed, store)
        catalog.write(
            upsert_titles(current_df, uploads.get_typed_rows(routed, "titles")),
            latest_version + 1,
        )
    return catalog.read().drop(*LINEAGE_SCHEMA.names)
