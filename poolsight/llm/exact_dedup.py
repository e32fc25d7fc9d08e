"""Exact deduplication with salted aggregation to handle skew, using only DataFrame functions.

Duplicates are aggregated in three stages. Each stage groups by the full text as well as its digest,
so the digest only affects partitioning and hash collisions never merge different texts.

1. Map-side: duplicates within a task share a salt, so partial aggregation emits one row for them.
2. By salted digest: a digest with n rows is spread over about sqrt(n) salts.
3. Global: the per-salt results for each digest are merged. Unsalted digests are complete after
   stage 2, so nearly all text is shuffled only once.

Texts are compared without normalization, and null equals the empty string. The row with the largest
`doc_id` is kept, with null ids ranking lowest. Exactly one of any identical rows is kept. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from poolsight.llm.frames import materialize


@dataclass(frozen=True)
class SaltingConfig:
    """Controls how duplicates are distributed across tasks. Does not affect results.

    Attributes:
        min_rows: Minimum row count for a digest to be salted.
        max_digests: Maximum number of most frequent digests to salt, which bounds the broadcast
            size. Any digest beyond this limit has less than 1 / `max_digests` of all rows.
        digest: Hash function used to partition texts.
    """

    min_rows: int = 32
    max_digests: int = 100_000
    digest: Callable[[Column], Column] = xxhash64


DEFAULT_SALTING = SaltingConfig()


def exact_copies(
    docs_df: DataFrame, salting: SaltingConfig = DEFAULT_SALTING
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Columns other than `doc_id` and `text` are ignored.
    """
    salted_df = _with_salted_digest(docs_df, struct("doc_id"), salting)
    members_df = salted_df.groupBy("digest", "salt", "content").agg(
        sort_array(collect_list("row"), asc=False).alias("members")
    )
    groups_df = materialize(
        members_df.select(
            "digest",
            "salt",
            when(col("salt").isNotNull(), col("content")).alias("content"),
            sha2("content", 256).alias("text_sha256"),
            col("members.doc_id").alias("members"),
            col("members")[0]["doc_id"].alias("keep_id"),
            size("members").cast("long").alias("group_size"),
        )
    )
    unsalted_df = groups_df.filter("salt IS NULL").withColumn("wins", lit(True))
    partial_df = groups_df.filter("salt IS NOT NULL")

    text_window = Window.partitionBy("digest", "content")
    global_stats_df = partial_df.select(
        "digest",
        "salt",
        "content",
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (row_number().over(text_window.orderBy(desc("keep_id"), "salt")) == 1).alias(
            "wins"
        ),
    )
    merged_df = partial_df.drop("keep_id", "group_size").join(
        global_stats_df, ["digest", "salt", "content"]
    )
    return (
        unsalted_df.unionByName(merged_df)
        .select("*", posexplode("members").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "wins AND place = 0 AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs_df: DataFrame, salting: SaltingConfig = DEFAULT_SALTING
) -> DataFrame:
    """Return one row per distinct text, with all columns unchanged.

    The aggregations carry the full row, which avoids a join back to the input. If duplicates also
    tie on `doc_id`, an arbitrary one is kept.
    """
    # Blank the row's text but preserve nulls, so the text is shuffled only once, as the grouping key.
    row_without_text = struct("*").withField("text", substring("text", 1, 0))
    salted_df = _with_salted_digest(docs_df, row_without_text, salting)
    max_id_row = max_by("row", struct("row.doc_id")).alias("row")

    unsalted_df = (
        salted_df.filter("salt IS NULL").groupBy("digest", "content").agg(max_id_row)
    )
    partial_df = (
        salted_df.filter("salt IS NOT NULL")
        .groupBy("digest", "salt", "content")
        .agg(max_id_row)
    )
    deduplicated_df = unsalted_df.unionByName(
        partial_df.groupBy("digest", "content").agg(max_id_row)
    )
    restored_row = col("row").withField("text", concat("row.text", "content"))
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")


def _with_salted_digest(
    docs_df: DataFrame, row: Column, salting: SaltingConfig
) -> DataFrame:
    """Return each document's `row`, `content`, `digest` and `salt` (null for infrequent digests)."""
    content = coalesce("text", lit(""))
    keyed_df = docs_df.select(
        row.alias("row"),
        content.alias("content"),
        salting.digest(content).alias("digest"),
    )
    hot_keys_df = materialize(
        keyed_df.groupBy("digest")
        .count()
        .filter(col("count") >= salting.min_rows)
        .orderBy(desc("count"), "digest")
        .limit(salting.max_digests)
        .select("digest", ceil(sqrt("count")).alias("salts"))
    )
    return keyed_df.join(broadcast(hot_keys_df), "digest", "left").select(
        "row", "content", "digest", (spark_partition_id() % col("salts")).alias("salt")
    )
