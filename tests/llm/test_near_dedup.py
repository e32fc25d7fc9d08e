"""Test near-duplicate classes against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from poolsight.llm import near_dedup
from poolsight.llm.exact_dedup import exact_copies
from poolsight.llm.near_dedup import (
    DEFAULT_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from poolsight.llm.weighted_minhash import consistent_weighted_samples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents_df,
    replace_words,
    extract_ngrams,
    generate_text,
    record_shuffles,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def weighted_jaccard(left, right):
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def reference_duplicate_classes(texts):
    max_id_by_text = {text or "": doc_id for doc_id, text in enumerate(texts)}
    term_freqs = {
        doc_id: Counter(extract_ngrams(words, min(len(words), 5)) if words else ())
        for doc_id, words in zip(max_id_by_text.values(), map(words_of, max_id_by_text))
    }
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    n = len(term_freqs)
    weights = {
        doc_id: {
            s: (1 + math.log(tf)) * (1 + math.log(n / doc_freqs[s], n))
            for s, tf in counts.items()
        }
        for doc_id, counts in term_freqs.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, counts in term_freqs.items():
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in {*map(tuple, inverted_index.values())}
        for pair in combinations(ids, 2)
    }
    classes = {doc_id: {doc_id} for doc_id in term_freqs}
    for left_id, right_id in candidate_pairs:
        if weighted_jaccard(weights[left_id], weights[right_id]) >= 0.8:
            merged = classes[left_id] | classes[right_id]
            classes.update(dict.fromkeys(merged, merged))
    return {
        doc_id: max(classes[max_id_by_text[text or ""]])
        for doc_id, text in enumerate(texts)
    }


def make_near_duplicate_corpus():
    """Build a corpus that covers the main near-duplicate patterns.

    It contains a large cluster, a transitive chain, edits close to the similarity
    threshold, documents that share a passage, and edge-case texts.
    """
    rng = random.Random(1)
    cluster = [
        replace_words(generate_text("crowd", 300), position, mark="crowd")
        for position in range(0, 280, 4)
    ]
    chain = [
        replace_words(generate_text("chain", 200), *range(0, 20 * step, 10))
        for step in range(10)
    ]
    borderline = [
        replace_words(
            generate_text(seed, 150),
            *rng.sample(range(150), rng.randint(0, 4)),
            mark=f"m{variant}x",
        )
        for seed in range(6)
        for variant in range(12)
    ]
    overlapping = [
        f"{generate_text('passage', 120)} {generate_text(f'own{n}', 6 + 2 * n)}"
        for n in range(25)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *cluster,
        *cluster[:5],
        *chain,
        *borderline,
        *overlapping,
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        DEFAULT_SIMILARITY,
        SimilarityConfig(tile_docs=4, tile_shingles=900, block_bytes=8_000),
    ],
    ids=["default", "many blocks and tiles"],
)
def test_classes_match_pairwise_reference(spark, similarity):
    texts = make_near_duplicate_corpus()
    expected = reference_duplicate_classes(texts)
    rows = find_near_duplicates(make_documents_df(spark, texts), similarity).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    sizes = sorted(Counter(expected.values()).values())
    assert sizes[-1] == 75 and 10 in sizes and sizes.count(1) > 20


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    left = dict(enumerate(rng.uniform(0.2, 6, 80)))
    for right in (
        {key: 2 * w for key, w in left.items()},
        dict(enumerate(left.values(), 10)),
    ):
        keys = np.array([*left, *right], np.uint64)
        weights = np.array([*left.values(), *right.values()])
        samples = consistent_weighted_samples(
            np.array([0, 80, 160]), keys, weights, 4000, seed=3
        )
        collision_rate = np.mean(samples[0] == samples[1])
        assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_drop_preserves_columns_null_ids_and_duplicate_rows_of_retained_id(spark):
    text = generate_text(0, 200)
    texts = [replace_words(text, 50), text, text, text, generate_text(1, 200), None]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [-7, 2**40, 2**40, None, 3, 4])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2**40: 2,
        None: 1,
        3: 1,
        4: 1,
    }
    assert_conflicting_columns_preserved(deduped_df)


def test_groups_exact_duplicates_by_digest_and_shuffles_shingles_once(
    spark, monkeypatch
):
    shuffles = record_shuffles(monkeypatch)
    max_text_lengths = []

    def exact_copies_spy(df):
        max_text_lengths.append(df.selectExpr("max(octet_length(text))").first()[0])
        return exact_copies(df)

    monkeypatch.setattr(near_dedup, "exact_copies", exact_copies_spy)
    docs_df = make_documents_df(
        spark, [generate_text(0, 500), generate_text(1, 500), generate_text(0, 500)]
    )
    assert collect_by_id(find_near_duplicates(docs_df), "class_id") == {
        0: 2,
        1: 1,
        2: 2,
    }
    assert max_text_lengths == [64]
    assert sum("ngrams" in columns for columns, _ in shuffles) == 1


def test_texts_without_words_require_exact_match_and_null_equals_empty(spark):
    dots = "." * 5_000
    texts = [None, "", " ", f"{dots}!", f"{dots}!", f"{dots}?", f"{dots}?", " "]
    docs_df = make_documents_df(spark, texts, [1, 2, 3, 4, 4, 5, None, 5])
    retained_rows = [(doc_id, doc_id, True) for doc_id in (2, 4, 5, 5)]
    duplicate_rows = [(1, 2, False), (3, 5, False), (4, 4, False)]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(docs_df)),
        retained_rows + duplicate_rows,
    )


@pytest.mark.parametrize("texts", [[], [None, "..."]], ids=["no rows", "no words"])
def test_corpus_without_words_has_only_singleton_classes(spark, texts):
    classes = collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts)), "class_id"
    )
    assert classes == {doc_id: doc_id for doc_id in range(len(texts))}


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)
