"""Partition the raw logs by date so that downstream jobs read only the days they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from poolsight.functions.days import with_event_date
from poolsight.functions.frames import union_with_label
from poolsight.session import run_for_each_table, session_config
from poolsight.settings import DEFAULTS, Settings
from poolsight.sources.schemas import LOGS
from poolsight.sources.store import Store
from poolsight.sources.tables import BY_DAY_SUFFIX, TableFolder

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitioned_by_day(log: DataFrame, path: str) -> DataFrame:
    """Write a log to `status=dated/date=<day>` and `status=quarantine` in one pass; read it back.

    Uses dynamic partition overwrite: dates present in `log` replace their existing partitions, and
    any undated rows replace the quarantine partition. Other partitions are left unchanged.
    """
    df = with_event_date(log).withColumn(
        "status", expr("IF(date IS NULL, 'quarantine', 'dated')")
    )
    # Rebalance so that a small partition is written as one file and a large one is split over tasks.
    writer = df.hint("rebalance", "date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=["status", "date"])
    return log.sparkSession.read.schema(df.schema).parquet(path)


def store_logs_by_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store: Store | None = None,
) -> DataFrame:
    """Write each log to `<log>_by_day`; return row and distinct customer counts per log and date.

    Quarantined rows, which have no valid date, are counted under a null date.
    """
    store = store or Store(spark)
    tables = TableFolder(spark, data_dir)
    # Cap partition discovery, which would otherwise launch one listing task per date partition.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with session_config(spark, {LISTING_TASKS_SETTING: listing_parallelism}):
        partitioned_logs = run_for_each_table(
            spark,
            LOGS,
            lambda name: write_partitioned_by_day(
                tables[name], store.path(name + BY_DAY_SUFFIX)
            ),
        )
    return (
        union_with_label(partitioned_logs, "tbl")
        .groupBy("tbl", "date")
        .agg(expr("count(*) AS rows"), expr("count(DISTINCT customer_id) AS customers"))
    )
