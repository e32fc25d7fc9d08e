"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from poolsight.llm.language_model import stupid_backoff_scores
from poolsight.llm.ngram_counts import _count_and_join
from poolsight.session import session_config
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    extract_ngrams,
    record_shuffles,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def count_ngrams(text, order):
    words = words_of(text)
    counts = Counter(
        ngram for n in range(1, order + 1) for ngram in extract_ngrams(words, n)
    )
    return counts + Counter({(): len(words)})


def reference_score(text, get_count, order):
    def backoff_score(ngram):
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * backoff_score(ngram[1:])
        )

    words = tuple(words_of(text))
    ends = range(1, len(words) + 1)
    return sum(
        math.log10(backoff_score(words[max(end - order, 0) : end])) for end in ends
    )


def generate_skewed_texts(seed, num_docs):
    """Generate texts from a vocabulary small enough that n-grams of every order repeat.

    One word accounts for about a third of all tokens.
    """
    rng = random.Random(seed)
    words = ["the"] * 6 + [f"w{i}" for i in range(12)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(num_docs)]


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 1 << 20), (4, 300), (1, 300)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_skewed_texts(0, 60),
        *generate_skewed_texts(0, 3),
    ]
    doc_counts = [count_ngrams(text, order) for text in texts]
    total_counts = Counter()
    for counts in doc_counts:
        total_counts.update(counts)
    expected = {
        doc_id: reference_score(
            text, lambda ngram: total_counts[ngram] - doc_counts[doc_id][ngram], order
        )
        for doc_id, text in enumerate(texts)
    }
    with session_config(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs_df = make_documents_df(spark, texts)
        scores_df = stupid_backoff_scores(docs_df, order=order, block_bytes=block_bytes)
    assert collect_by_id(scores_df, "log10_score") == pytest.approx(expected)


def test_reference_corpus_scores_match_hand_computed_values(spark):
    reference_df = make_documents_df(spark, ["a b c", "a b d", "b c"])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["A b, c", "d b c", "q", None])
    )
    rows = stupid_backoff_scores(docs_df, reference_df).orderBy("doc_id").collect()
    expected_scores = [
        2 / 8 * 1 * 1 / 2,
        1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3),
        0.4 / 8,
        1,
    ]
    assert [10**row.log10_score for row in rows] == pytest.approx(expected_scores)
    assert [row[1:4] for row in rows] == [(3, 0, 0), (3, 2, 0), (1, 1, 1), (0, 0, 0)]
    assert [row.perplexity for row in rows] == pytest.approx(
        [2, 200 ** (1 / 3), 20, None]
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    scores_df = stupid_backoff_scores(
        make_documents_df(spark, ["a b", "a b", "c"], [1, 1, None])
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_unknown") == [
        (1, 0),
        (1, 0),
        (None, 1),
    ]


def test_counts_null_and_duplicate_rows_across_blocks(spark):
    texts = ["a b c", None, "a b c", "", "a b d", "?"]
    ids = [1, 2, 1, 2, None, None]
    docs_df = make_documents_df(spark, texts, ids)
    scores_df = stupid_backoff_scores(docs_df, block_bytes=1)
    assert collect_sorted_rows(
        scores_df, "doc_id", "n_words", "n_backoffs", "n_unknown"
    ) == [
        *[(1, 3, 0, 0)] * 2,
        *[(2, 0, 0, 0)] * 2,
        (None, 0, 0, 0),
        (None, 3, 3, 1),
    ]


def test_handles_multi_block_reference_with_empty_partitions(spark):
    reference_texts = ["the w1 the w2"] * 12
    texts = generate_skewed_texts(1, 30)
    total_counts = sum((count_ngrams(text, 3) for text in reference_texts), Counter())
    expected = {
        doc_id: reference_score(text, total_counts.__getitem__, 3)
        for doc_id, text in enumerate(texts)
    }
    with session_config(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs_df = make_documents_df(spark, texts)
        reference_df = make_documents_df(spark, reference_texts)
        scores_df = stupid_backoff_scores(docs_df, reference_df, block_bytes=1)
    assert collect_by_id(scores_df, "log10_score") == pytest.approx(expected)


@pytest.mark.parametrize("blocks", [4, 24])
def test_shuffles_each_order_once_with_one_partition_per_two_blocks(
    spark, monkeypatch, blocks
):
    shuffles = record_shuffles(monkeypatch)
    stupid_backoff_scores(
        make_documents_df(spark, generate_skewed_texts(0, blocks)),
        order=2,
        block_bytes=1,
    )
    ngram_partitionings = [
        partitioning for columns, partitioning in shuffles if "ngrams" in columns
    ]
    assert [int(re.search(r", (\d+)\)", spec)[1]) for spec in ngram_partitionings] == [
        blocks // 2
    ] * 2


def test_streams_skewed_ngram_partition_with_bounded_memory():
    num_batches = 50
    num_rows = 2_000
    allocated_bytes = []

    def generate_batches():
        for block_ids in [pa.nulls(num_rows, pa.int64())] * num_batches + [
            pa.array(range(num_rows))
        ] * num_batches:
            allocated_bytes.append(pa.total_allocated_bytes())
            ngrams = [[7]] * num_rows
            counts = [[3]] * num_rows
            yield pa.record_batch(
                {
                    "part": [0] * num_rows,
                    "block": block_ids,
                    "ngrams": ngrams,
                    "counts": counts,
                }
            )

    for result_batch in _count_and_join(1, generate_batches()):
        assert (
            result_batch["counts"].to_pylist()
            == [[3 * num_batches * num_rows]] * num_rows
        )
    assert len(allocated_bytes) == 2 * num_batches
    assert (
        max(allocated_bytes) - allocated_bytes[0] < 10 * next(generate_batches()).nbytes
    )


def test_empty_tables(spark):
    assert stupid_backoff_scores(make_documents_df(spark, [])).isEmpty()
    scores_df = stupid_backoff_scores(
        make_documents_df(spark, ["a b"]), reference=make_documents_df(spark, [])
    )
    assert collect_sorted_rows(scores_df, "n_words", "n_unknown") == [(2, 2)]
