"""DataFrame helpers for corpus operators: materialization, size-checked broadcasts, anti joins."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from poolsight.session import session_config
from poolsight.sources.files import Scratch, checkpointed

MAX_BROADCAST_KEYS = 1_000_000
MAX_TOKENIZER_BYTES = 128 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep row groups small: a single row can be several megabytes, and readers load whole row groups.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark clean up its shuffle files."""
    with session_config(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpointed(rows)


def stored(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Write large rows to the scratch directory and let Spark clean up their shuffle files.

    Call `materialize` on any result that must outlive the scratch directory.
    """
    with session_config(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.table(rows, **_TABLE_OPTIONS)


def null_safe_anti_join(
    rows: DataFrame,
    excluded_df: DataFrame,
    keys: Mapping[str, Column],
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose join keys have no match in `excluded_df`, using null-safe equality.

    `keys` maps numeric columns of `excluded_df` to expressions over `rows`. If there are at most
    `max_broadcast` distinct excluded keys, they are broadcast to avoid shuffling the text.
    Otherwise a shuffle join is used, in which adaptive query execution can split skewed keys.
    """
    excluded_keys = materialize(excluded_df.select(*keys).distinct())
    right_df = (
        broadcast(excluded_keys)
        if excluded_keys.count() <= max_broadcast
        else excluded_keys
    )
    left_keys = [key.alias(f"own_{name}") for name, key in keys.items()]
    join_conditions = [col(f"own_{name}").eqNullSafe(col(name)) for name in keys]
    left_df = rows.select(struct("*").alias("row"), *left_keys)
    return left_df.join(right_df, join_conditions, "left_anti").select("row.*")


def sanitized_text() -> Column:
    """Return `text` ready for tokenization: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file from the driver, rejecting files over `MAX_TOKENIZER_BYTES`."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
