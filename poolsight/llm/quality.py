"""A k-nearest-neighbours classifier for document quality.

Latent semantic analysis (Deerwester et al., 1990) is fitted on a bounded sample of labelled texts:
their TF-IDF vectors are projected onto the top singular vectors. The resulting embeddings are
broadcast. Each document is embedded the same way and compared with every training example by exact
cosine similarity, computed in blocks. Its score is the similarity-weighted mean label of its
nearest neighbours. Scoring depends only on the text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, xxhash64

from poolsight.llm import terms
from poolsight.llm.arrays import batched_udf, to_list_array

MAX_EXAMPLES = 8192
NUM_DIMENSIONS = 64
NUM_NEIGHBOURS = 25
SHARPNESS = 16
QUALITY_THRESHOLD = 0.7

_BATCH_BYTES = 2 << 20
_PRODUCTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted classifier. Its size depends on the hyperparameters, not on the corpus size.

    Attributes:
        idf: the inverse document frequency of each term.
        basis: the projection matrix from term space to the latent space.
        vectors: the L2-normalized embeddings of the training examples.
        labels: the training labels, between 0 and 1.
        neighbours: the number of nearest neighbours that vote.
        sharpness: the exponent applied to cosine similarity to weight each vote.
    """

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text."""
        return _l2_normalize(
            _tf_idf(terms.term_frequencies(texts), self.idf) @ self.basis
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return pa.array(np.ones(len(texts)))
        vectors = self.embed(texts)
        num_blocks = -(-len(vectors) * len(self.labels) // _PRODUCTS_PER_BLOCK)
        return pa.array(
            np.concatenate(list(map(self._vote, np.array_split(vectors, num_blocks))))
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
        top_similarities = np.take_along_axis(similarities, nearest, axis=1)
        weights = np.maximum(top_similarities, 0) ** self.sharpness
        votes = (weights * self.labels[nearest]).sum(axis=1)
        total = weights.sum(axis=1)
        return np.divide(
            votes, total, out=np.full(len(total), self.labels.mean()), where=total > 0
        )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = NUM_DIMENSIONS,
    neighbours: int = NUM_NEIGHBOURS,
    sharpness: float = SHARPNESS,
) -> QualityModel:
    """Fit the classifier on the documents labelled in `labels_df` (`doc_id`, `quality` 0 or 1).

    At most `max_examples` documents are sampled, by a hash of their id. This bounds the data
    collected to the driver (4 kB per example) and broadcast (8 bytes per dimension per example).
    Null ids and null labels are ignored. Examples are deduplicated by id and then by text, and the
    labels of duplicates are averaged.
    """
    counts, mean_labels = _collect_training_examples(docs_df, labels_df, max_examples)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _tf_idf(counts, idf)
    _, singular_vectors = np.linalg.eigh(tfidf.T @ tfidf)
    basis = np.ascontiguousarray(
        singular_vectors[:, ::-1][:, : min(dimensions, len(counts))]
    )
    return QualityModel(
        idf, basis, _l2_normalize(tfidf @ basis), mean_labels, neighbours, sharpness
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column from 0 to 1 (higher is better), replacing any existing one.

    Null text is scored as an empty string. A text with no similar example gets the mean training
    label. A model with no examples scores every text 1, so nothing is filtered out. Ties for the
    k-th nearest neighbour depend on the order of the examples in the model. Rows are scored
    independently, so duplicate rows and other columns are preserved. Empty input produces empty
    output.
    """
    return docs_df.withColumn("score", _build_score_column(docs_df.sparkSession, model))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `threshold`, with all columns unchanged."""
    return docs_df.filter(_build_score_column(docs_df.sparkSession, model) >= threshold)


def _collect_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term frequencies and mean label of each distinct text in the labelled sample."""
    sampled_labels_df = (
        labels_df.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    tf_udf = batched_udf(lambda: _term_frequency_lists, "array<float>", _BATCH_BYTES)
    examples = (
        docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            xxhash64("text").alias("text_hash"), "label", tf_udf("text").alias("terms")
        )
        .toArrow()
    )
    _, first_indices, text_ids = np.unique(
        examples["text_hash"], return_index=True, return_inverse=True
    )
    mean_labels = np.bincount(text_ids, examples["label"].to_numpy()) / np.bincount(
        text_ids
    )
    counts = examples["terms"].take(first_indices).combine_chunks().flatten().to_numpy()
    return counts.reshape(-1, terms.NUM_FEATURES), mean_labels


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    score_udf = batched_udf(
        lambda: QualityModel(**broadcast_model.value).score, "double", _BATCH_BYTES
    )
    return score_udf(col("text").cast("string"))


def _term_frequency_lists(texts: pa.Array) -> pa.ListArray:
    offsets = np.arange(len(texts) + 1) * terms.NUM_FEATURES
    return to_list_array(offsets, terms.term_frequencies(texts).ravel())


def _tf_idf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalizing each feature group."""
    tfidf = np.sqrt(frequencies, dtype=np.float64)
    tfidf *= idf
    for feature_group in terms.FEATURE_GROUPS:
        _l2_normalize(tfidf[:, feature_group])
    return tfidf


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
