"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MAX_PARTITIONS = 2**31 - 1
_REPEAT_CHUNK_SIZE = 1 << 16


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, tagging each row with its source name in a leading `label_col`.

    Columns are matched by name, and missing columns are filled with null.
    """
    labelled_dfs = (
        df.selectExpr(f"{name!r} AS {label_col}", "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def allow_skew_join(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, without a shuffle, to enable skew joins.

    Adaptive query execution (AQE) splits a skewed key only if both join sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Apply this to a join input
    that was grouped by the join key, and to a join result that will be. A side that is small enough
    is still broadcast.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column."""
    chunk_size = _REPEAT_CHUNK_SIZE
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {chunk_size})) AS first_copy"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_copy, least(first_copy + {chunk_size - 1}, {count_col})))",
        )
        .select(*rows.drop(count_col).columns)
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
