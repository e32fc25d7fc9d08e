"""Queries that run each corpus operator with production settings on full tables.

The data directory contains Parquet tables named `documents`, `labels`, `benchmark` and `pages`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from poolsight.llm import (
    decontamination,
    exact_dedup,
    language_model,
    near_dedup,
    personal_data,
    pieces,
    quality,
    sharding,
    token_counts,
    url_filter,
)
from poolsight.llm.frames import resolve_tokenizer_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NUM_SHARDS = 16

# PII kinds that each get their own count column.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# Per-site crawl policy, as (host, path, verdict).
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Fallback rules for URLs that match no site rule, as (pattern, host_only, verdict).
WILDCARD_RULES = (
    ("adult", True, "block"),
    ("adult-education", True, "allow"),
    ("bets", True, "block"),
    ("betting", True, "block"),
    ("casino", True, "block"),
    ("poker", True, "block"),
    ("porn", True, "block"),
    ("xxx", True, "block"),
    ("*-pills", False, "block"),
    ("/cart/", False, "block"),
    ("/checkout/", False, "block"),
    ("/wp-login.php", False, "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def trained_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    train_labels_df = table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(
        table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    model = trained_quality_model(spark, data_dir)
    return quality.score_quality(table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return near_dedup.find_near_duplicates(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return language_model.stupid_backoff_scores(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching site `rule` or fallback `pattern`."""
    sites_df = _literal_table(spark, SITE_RULES, "host", "path", "verdict")
    wildcards_df = _literal_table(
        spark, WILDCARD_RULES, "pattern", "host_only", "verdict"
    )
    rules_df = url_filter.build_site_rules(sites_df).unionByName(
        url_filter.build_wildcard_rules(wildcards_df)
    )
    return url_filter.classify_urls(
        table(spark, data_dir, "pages"), rules_df
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(rule_kind = 'site', rule, NULL) AS rule",
        "verdict",
        "IF(rule_kind = 'wildcard', rule, NULL) AS pattern",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode(table(spark, data_dir, "documents"), model_file)
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document kept."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and the location of its longest match."""
    docs_df = table(spark, data_dir, "documents")
    benchmark_df = table(spark, data_dir, "benchmark")
    max_length = array_max("matches.length")
    first_longest = get(
        F.filter("matches", lambda match: match["length"] == col("longest")), 0
    )
    return (
        decontamination.find_benchmark_matches(docs_df, benchmark_df)
        .withColumn("longest", coalesce(max_length, lit(0)))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
            col("longest").alias("longest_match"),
            first_longest["start"].alias("longest_start"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the base PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return personal_data.find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    tokenizer_file = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum to verify written shards.

    The balancing strategy (`law`) is `rows`: shard row counts differ by at most one. Adding a shard
    moves every shard boundary, so `grown_shard` is always null.
    """
    manifest_df = table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals, so executors can read it without a Python worker."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(values)).toDF(*columns)
