"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF word shingles.

1. Remove exact duplicates, so that each distinct text is counted and compared once. They are
   identified by SHA-256 hash, which avoids shuffling the texts.
2. Compute each shingle's document frequency over the whole corpus and derive its weight.
3. Compute signatures by consistent weighted sampling and hash each band to an LSH bucket. A text
   that shares less than `threshold` of its weight with all other texts combined cannot reach the
   threshold with any one of them, so it is pruned without computing a signature.
4. Select a pivot per bucket. Buckets with the same pivot form its neighbourhood. Members are
   compared with the pivot by exact weighted Jaccard similarity, and only those below the threshold
   are also compared with the other members. A large group of near duplicates therefore takes linear
   time, without losing connectivity within a bucket. Comparisons run in tiles of bounded size,
   which emit spanning edges rather than all pairs.
5. Compute the clusters as the connected components of the similarity graph.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from poolsight.functions.frames import allow_skew_join
from poolsight.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from poolsight.llm.exact_dedup import exact_copies
from poolsight.llm.frames import materialize, stored, null_safe_anti_join
from poolsight.llm.ngram_counts import BLOCK_BYTES, DocumentBlock, Corpus
from poolsight.llm.weighted_minhash import lsh_band_keys, consistent_weighted_samples
from poolsight.llm.words import ngram_hashes, word_positions
from poolsight.operators.clusters import connected_components
from poolsight.sources.files import Scratch

_PROFILES_SCHEMA = (
    "doc_id long, weight double, shared double, buckets array<long>, "
    "n_shared long, shingles array<long>, weights array<float>"
)
_EDGES_SCHEMA = "pivot long, probe long, doc_id long"

# Allow for floating-point error, so that a similarity equal to the threshold still passes.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    A shingle's weight is `(1 + ln tf) * (1 + log_n(n / df))` for n distinct texts. With log base n,
    the rarest shingle has twice the weight of the most common one, so a text keeps enough weight
    for its variants to be detected even if they make up a third of the corpus.

    Attributes:
        threshold: minimum weighted Jaccard similarity for two texts to be near duplicates.
        shingle_words: words per shingle. A shorter text is treated as a single shingle.
        bands, rows: number of LSH bands and samples per band. The defaults miss one pair in
            20,000 at a similarity of 0.8, and one in five billion at 0.9.
        seed: random seed for sampling.
        tile_docs, tile_shingles: approximate size limits for each side of a comparison tile.
        block_bytes: bytes of text that a task shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    seed: int = 0
    tile_docs: int = 128
    tile_shingles: int = 250_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must lie in (0, 1]")


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: `doc_id`, `class_id` (the cluster's largest id) and a `kept` flag.

    Texts without words, including nulls, match only their exact duplicates. Rows that share an id
    each produce an output row, but are clustered as one document with several texts. Rows with a
    null id are dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    fingerprints = valid_docs.withColumn("text", sha2(coalesce("text", lit("")), 256))
    exact_matches = exact_copies(materialize(fingerprints))
    duplicate_ids = (
        exact_matches.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_docs = null_safe_anti_join(
            valid_docs, duplicate_ids, {"doc_id": col("doc_id")}
        )
        similar_pairs = _find_similarity_edges(
            _build_profiles(unique_docs, similarity, scratch), similarity
        )

    # Components are labelled by their smallest node, so invert the id bits to select the largest.
    edges = similar_pairs.selectExpr(
        "~least(probe, doc_id) AS high", "~greatest(probe, doc_id) AS low"
    )
    roots = connected_components(edges).selectExpr("~high AS keep_id", "~low AS root")
    return exact_matches.join(roots, "keep_id", "left").selectExpr(
        "doc_id", "coalesce(root, keep_id) AS class_id", "kept AND root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the largest id in each cluster, with all columns unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, similarity)
    duplicate_ids = (
        clusters.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept")
    )
    return null_safe_anti_join(docs, duplicate_ids, {"doc_id": col("doc_id")})


def _build_profiles(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compute shingle weights and LSH buckets for every text that could have a near duplicate."""
    with Scratch(docs.sparkSession) as counts_scratch:
        corpus = Corpus(docs, counts_scratch, similarity.block_bytes)
        extract_shingles = partial(_distinct_shingles, words=similarity.shingle_words)
        frequencies = corpus.join(corpus.count_table(extract_shingles, own_use=True))
        profile_fn = partial(
            _profile_block, n_texts=corpus.n_docs, similarity=similarity
        )
        return stored(
            corpus.map_blocks([frequencies], profile_fn, _PROFILES_SCHEMA), scratch
        )


def _term_frequencies(
    block: DocumentBlock, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct (shingle, document index) pairs and their counts."""
    doc_indices = offsets_to_parent_indices(block.offsets)
    first_shingle_end = np.minimum(np.diff(block.offsets), words) - 1
    is_shingle_end = word_positions(block.offsets) >= first_shingle_end[doc_indices]
    shingles = ngram_hashes(block.words, block.offsets, words)[is_shingle_end]
    sort_indices = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_indices]
    doc_indices = doc_indices[is_shingle_end][sort_indices]
    pair_offsets = run_offsets(shingles, doc_indices)
    return (
        shingles[pair_offsets[:-1]],
        doc_indices[pair_offsets[:-1]],
        np.diff(pair_offsets),
    )


def _distinct_shingles(block: DocumentBlock, words: int) -> np.ndarray:
    return _term_frequencies(block, words)[0]


def _profile_block(
    block: DocumentBlock,
    frequencies: list[np.ndarray],
    n_texts: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Compute a block's TF-IDF weights, and LSH buckets for texts with enough shared weight."""
    shingles, doc_indices, tf = _term_frequencies(block, similarity.shingle_words)
    doc_freq = np.repeat(frequencies[0], np.diff(run_offsets(shingles)))
    idf = 1 + np.log(n_texts / doc_freq) / np.log(max(n_texts, 2))
    weights = ((1 + np.log(tf)) * idf).astype(np.float32)

    sum_per_doc = partial(np.bincount, minlength=len(block.doc_ids))
    total_weight = sum_per_doc(doc_indices, weights)
    shared_weight = sum_per_doc(doc_indices, weights * (doc_freq > 1))
    is_candidate = (total_weight > 0) & (
        shared_weight >= total_weight * similarity.threshold * _TOLERANCE_FACTOR
    )

    candidate_indices = np.flatnonzero(is_candidate[doc_indices])
    candidate_indices = candidate_indices[
        np.argsort(doc_indices[candidate_indices], kind="stable")
    ]
    signatures = consistent_weighted_samples(
        lengths_to_offsets(sum_per_doc(doc_indices[candidate_indices])[is_candidate]),
        shingles[candidate_indices],
        weights[candidate_indices],
        similarity.bands * similarity.rows,
        similarity.seed,
    )
    buckets = lsh_band_keys(signatures, similarity.bands).view(np.int64)

    # A shingle unique to one text is in no intersection, so it only counts towards the total.
    shared_indices = candidate_indices[doc_freq[candidate_indices] > 1]
    n_shared = sum_per_doc(doc_indices[shared_indices])[is_candidate]
    return pa.table(
        {
            "doc_id": block.doc_ids.filter(is_candidate),
            "weight": pa.array(total_weight[is_candidate], pa.float64()),
            "shared": shared_weight[is_candidate] / total_weight[is_candidate],
            "buckets": to_list_array(
                np.arange(len(buckets) + 1) * similarity.bands, buckets.ravel()
            ),
            "n_shared": n_shared,
            "shingles": to_list_array(
                lengths_to_offsets(n_shared), shingles[shared_indices].view(np.int64)
            ),
            "weights": to_list_array(
                lengths_to_offsets(n_shared), weights[shared_indices]
            ),
        }
    )


def _find_similarity_edges(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges with the same connectivity as all similar pairs within the buckets."""
    neighbourhoods = materialize(_build_neighbourhoods(profiles, similarity.threshold))
    singletons = neighbourhoods.withColumn("group", col("doc_id"))
    pivots = singletons.filter("doc_id = pivot")
    non_pivots = singletons.filter("doc_id <> pivot")
    pivot_edges = materialize(
        _compare_candidates(pivots, non_pivots, profiles, similarity)
    )

    matched_df = pivot_edges.select(
        "pivot", "doc_id", lit(True).alias("close")
    ).distinct()
    members = materialize(
        non_pivots.join(matched_df, ["pivot", "doc_id"], "left").selectExpr(
            "pivot", "doc_id", "n_shared", "IF(close, pivot, doc_id) AS group"
        )
    )
    unmatched_df = members.filter("group <> pivot")
    return pivot_edges.unionByName(
        materialize(_compare_candidates(unmatched_df, members, profiles, similarity))
    )


def _build_neighbourhoods(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and distinct pivot of its buckets.

    A bucket's pivot is the text with the highest fraction of shared weight. The similarity of two
    texts is at most `1 / (1 / shared + 1 / shared' - 1)`. If this upper bound is below the threshold
    for a text and the pivot, the text cannot match any other member either and is pruned. This
    avoids comparing large groups of texts that only have a long passage in common.
    """
    bucket_entries = profiles.select(
        "doc_id", "shared", "n_shared", explode("buckets").alias("bucket")
    )
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(F.max(struct("shared", "doc_id")).alias("best"), count("*").alias("texts"))
        .filter("texts > 1")
        .select(
            "bucket",
            col("best.doc_id").alias("pivot"),
            col("best.shared").alias("most"),
        )
    )
    can_match_pivot = (
        expr("1 / (1 / shared + 1 / most - 1)") >= threshold * _TOLERANCE_FACTOR
    )
    members = bucket_entries.join(allow_skew_join(pivots), "bucket").filter(
        can_match_pivot
    )
    return members.select("pivot", "doc_id", "n_shared").distinct()


def _compare_candidates(
    probes: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges from probes to similar members of their neighbourhood, in tiles of bounded size.

    Probes are hash-partitioned across the rows of the tile grid, and members across its columns.
    """
    candidates = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    is_probe = col("is_probe")
    doc_cost = greatest(
        "n_shared", lit(-(-similarity.tile_shingles // similarity.tile_docs))
    )

    def count_partitions(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, doc_cost)) / similarity.tile_shingles)

    def assign_partitions(side_filter: Column, count_col: str) -> Column:
        hash_partition = array(pmod(xxhash64("doc_id"), count_col))
        return explode(
            when(side_filter, hash_partition).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    grid_sizes = candidates.groupBy("pivot").agg(
        count_partitions(is_probe).alias("rows"),
        count_partitions(~is_probe).alias("columns"),
    )
    tiles = (
        candidates.join(allow_skew_join(grid_sizes.dropna()), "pivot")
        .withColumn("row", assign_partitions(is_probe, "rows"))
        .withColumn("column", assign_partitions(~is_probe, "columns"))
        # Repartition first, so that the skewed join replicating a large neighbourhood's pivot
        # to all its tiles can also be split.
        .repartition("pivot", "row", "column")
        .join(profiles.select("doc_id", "weight", "shingles", "weights"), "doc_id")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity.threshold)

    return tiles.groupBy("pivot", "row", "column").applyInArrow(
        find_edges, _EDGES_SCHEMA
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with all members and emit one edge per matching group it is not yet in."""
    doc_ids = tile["doc_id"].to_numpy()
    total_weight = tile["weight"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    shingles = tile["shingles"].combine_chunks()
    offsets = shingles.offsets.to_numpy()
    codes = shingles.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    weights = tile["weights"].combine_chunks().flatten().to_numpy().astype(np.float64)

    edges = []
    probe_weights = np.zeros(len(codes))
    for probe in np.flatnonzero(is_probe):
        in_other_group = ~is_probe & (groups != groups[probe])
        if not in_other_group.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[codes], weights), offsets[:-1]
        )
        probe_weights[codes[probe_slice]] = 0
        jaccard = intersection / (total_weight[probe] + total_weight - intersection)
        match_indices = np.flatnonzero(
            in_other_group & (jaccard >= threshold * _TOLERANCE_FACTOR)
        )
        matched_groups, first_indices = np.unique(
            groups[match_indices], return_index=True
        )
        edges += [
            (doc_ids[probe], doc_id) for doc_id in doc_ids[match_indices[first_indices]]
        ]
        groups[np.isin(groups, matched_groups)] = groups[probe]

    probe_ids, member_ids = np.array(edges, np.int64).reshape(-1, 2).T
    pivots = pa.repeat(tile["pivot"][0], len(edges))
    return pa.table({"pivot": pivots, "probe": probe_ids, "doc_id": member_ids})
