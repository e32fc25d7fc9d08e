"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. All stages but the last return a
subset of their input rows with every column unchanged, regardless of column names. Null text is
treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolsight.llm import (
    cli,
    decontamination,
    exact_dedup,
    near_dedup,
    pieces,
    quality,
    queries,
)
from poolsight.llm.frames import stored, resolve_tokenizer_path
from poolsight.sources.files import Scratch, stage_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`; a no-op without labels."""
    return quality.drop_low_quality(docs, queries.trained_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even if whole rows are repeated."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id in each near-duplicate cluster. Null ids are kept."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps with the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids`, `n_tokens` and a `round_trip` check."""
    return pieces.encode(
        docs, resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    ).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the tokenized corpus.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only
    recomputes part of one stage. Only the final output is retained.
    """
    *filters, (_, encode) = STAGES
    docs = queries.table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filters:
            docs = stored(stage(spark, docs, sf_dir), scratch)
        return stage_as_parquet(encode(spark, docs, sf_dir))


if __name__ == "__main__":
    cli.main(run)
