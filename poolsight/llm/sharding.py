"""Stratified sharding: assign rows to shuffled shards that preserve the corpus's source mix.

Rows are ranked within each source in a seeded random order, and the rank is divided by the source's
row count. Sorting all rows by that fraction interleaves the sources proportionally, so any
contiguous range has the overall source mix. The sorted rows are then split into equal-sized shards.

Both rankings use only DataFrame functions and avoid sending a whole source to a single task: rows
are numbered within narrow range buckets of the sort key, then offset by cumulative bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from poolsight.llm.frames import materialize

_RANGES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Add a 0-based `shard` and `slot`, the row's consecutive position within its shard.

    Existing columns with these names are replaced. Shard row counts differ by at most one; some
    shards are empty if there are fewer rows than shards. The result depends on the seed, sources
    and keys, not on the input partitioning. Null sources and keys are treated as ordinary values.
    Rows with the same source and key, including duplicate rows, get distinct slots in an
    unspecified order. Empty input produces empty output.

    All columns are shuffled twice, so select only the required columns first.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    seed_lit = lit(seed).cast("long")
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(seed_lit, source_col).alias("stratum"),
        xxhash64(seed_lit, key_col).alias("draw"),
    )
    ranked_df = _with_group_rank(
        hashed_df, ["stratum"], _hash_to_unit_interval("draw"), "draw"
    )
    # Add a per-source offset; otherwise rows from all tiny sources would cluster in the middle.
    fraction = (col("rank") + _hash_to_unit_interval("stratum")) / col("total")
    fractions_df = materialize(
        ranked_df.select("row", "stratum", fraction.alias("fraction"))
    )

    sharded_df = _with_group_rank(
        fractions_df, [], col("fraction"), "stratum"
    ).selectExpr("*", f"rank * {num_shards} DIV total AS shard")
    slot = expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}")
    output_row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=<n>`.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_group_rank(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column, tiebreaker: str
) -> DataFrame:
    """Add each row's 0-based `rank` within its group and the group's `total` row count.

    Rows are ordered by `sort_key`, which must be uniform between 0 and 1, then by `tiebreaker`.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn(
        "range", floor(sort_key * num_partitions * _RANGES_PER_PARTITION)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "range")
        .count()
        .select(
            *group_cols,
            "range",
            (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    row_num = row_number().over(
        Window.partitionBy(*group_cols, "range").orderBy(sort_key, tiebreaker)
    )
    return bucketed_df.join(offsets_df, [*group_cols, "range"]).withColumn(
        "rank", col("before") + row_num - 1
    )


def _hash_to_unit_interval(hash_col: str) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)
