"""Stupid backoff language model scoring: how well the rest of a corpus predicts each document.

Following Brants et al., "Large Language Models in Machine Translation" (2007), a word's score given
its context is the relative frequency `count(context, word) / count(context)`. For an unseen n-gram,
the score is `backoff` times the score for a context that is one word shorter.

There is one count table per order, partitioned by n-gram hash. Each is joined to the documents'
exploded n-grams (see `ngram_counts`), and the log scores are summed per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from poolsight.llm.arrays import offsets_to_parent_indices, run_offsets
from poolsight.llm.frames import materialize
from poolsight.llm.ngram_counts import BLOCK_BYTES, DocumentBlock, Corpus
from poolsight.llm.words import ngram_hashes, word_positions
from poolsight.sources.files import Scratch

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


def stupid_backoff_scores(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every word of every document using n-gram counts up to `order`.

    Counts come from `reference`. If it is omitted, each document is scored leave-one-out against
    the other rows of `docs`, because including its own counts would prevent any backoff. Duplicate
    documents still inflate each other's scores in this mode. The first words of a text use the
    available context without penalty. An out-of-vocabulary word backs off one more time, to the
    frequency of a word seen once.

    Returns one row per input row, including duplicate rows and null ids: `doc_id`, `n_words`,
    `n_backoffs`, `n_unknown`, `log10_score` (summed over the words) and `perplexity`. A null or
    empty text scores 0 and has a null perplexity. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor in (0, 1]"
        )
    with Scratch(docs.sparkSession) as scratch:
        corpus = Corpus(docs, scratch, block_bytes)
        leave_one_out = reference is None
        reference_corpus = (
            corpus if leave_one_out else Corpus(reference, scratch, block_bytes)
        )
        count_dfs = []
        # The highest order needs the most disk space, so run it before other results are stored.
        for n in range(order, 0, -1):
            table = reference_corpus.count_table(
                partial(_exploded, order=n), leave_one_out
            )
            count_dfs.insert(0, corpus.join(table))
        score_fn = partial(
            _score_block,
            corpus_words=reference_corpus.n_words,
            backoff=backoff,
            counted=leave_one_out,
        )
        scores = materialize(corpus.map_blocks(count_dfs, score_fn, _SCORES_SCHEMA))
    return scores.withColumn(
        "perplexity", expr("power(10, try_divide(-log10_score, n_words))")
    )


def _exploded(block: DocumentBlock, order: int) -> np.ndarray:
    """Return the hashes of all the block's n-grams of the given order, in text order."""
    is_complete = word_positions(block.offsets) >= order - 1
    return ngram_hashes(block.words, block.offsets, order)[is_complete]


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray, counted: bool
) -> np.ndarray:
    """Return each n-gram occurrence's corpus count, excluding its own document if `counted`."""
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    counts = np.repeat(totals, np.diff(run_offsets(ngrams)))
    if counted:
        per_doc_counts = np.diff(run_offsets(ngrams, doc_indices[sort_indices]))
        counts -= np.repeat(per_doc_counts, per_doc_counts)
    counts_in_text_order = np.empty_like(counts)
    counts_in_text_order[sort_indices] = counts
    return counts_in_text_order


def _score_block(
    block: DocumentBlock,
    tables: list[np.ndarray],
    corpus_words: int,
    backoff: float,
    counted: bool,
) -> pa.Table:
    """Score each word by its longest known n-gram and sum the log scores per document."""
    lengths = np.diff(block.offsets)
    doc_indices = offsets_to_parent_indices(block.offsets)
    max_order = np.minimum(word_positions(block.offsets) + 1, len(tables)).astype(
        np.int16
    )

    context_counts = np.maximum(corpus_words - counted * lengths, 1)[doc_indices]
    frequency = 1 / context_counts
    matched_order = np.zeros_like(max_order)
    for order, totals in enumerate(tables, start=1):
        has_context = max_order >= order
        counts = np.zeros(len(doc_indices), np.int64)
        counts[has_context] = _leave_one_out_counts(
            _exploded(block, order), doc_indices[has_context], totals, counted
        )
        is_known = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=frequency, where=is_known)
        matched_order[is_known] = order
        context_counts = np.roll(counts, 1)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(np.float64)

    backoffs = sum_per_doc(max_order - matched_order)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": lengths,
            "n_backoffs": backoffs.astype(np.int64),
            "n_unknown": sum_per_doc(matched_order == 0).astype(np.int64),
            "log10_score": sum_per_doc(np.log10(frequency))
            + backoffs * np.log10(backoff),
        }
    )
