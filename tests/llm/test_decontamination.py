"""Test suffix-array benchmark matching against a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from poolsight.llm.decontamination import find_benchmark_matches, drop_contaminated
from poolsight.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    extract_ngrams,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOKENS = st.lists(st.integers(SENTINEL, 3), max_size=30).map(
    lambda tokens: [*tokens, SENTINEL]
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def reference_window_hits(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        if length := min(len(words_of(item)), window):
            windows = set(extract_ngrams(words_of(item), length))
            for start, ngram in enumerate(extract_ngrams(words, length)):
                if ngram in windows:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids)


@given(TOKENS, TOKENS)
def test_suffix_array_finds_all_substring_matches(tokens, patterns):
    index = SuffixArray(np.array(tokens))
    actual = {
        (start, length, location)
        for length, starts, low, high in index.matches(np.array(patterns))
        for i, start in enumerate(starts)
        for location in index.locations(low[i : i + 1], high[i : i + 1])
    }
    assert actual == {
        (start, length, location)
        for start in range(len(patterns))
        for length in range(1, patterns.index(SENTINEL, start) - start + 1)
        for location in range(len(tokens))
        if tokens[location : location + length] == patterns[start : start + length]
    }


@pytest.mark.parametrize(
    ("window", "shard_bytes", "block_bytes"), [(10, 1 << 20, 1 << 20), (4, 200, 300)]
)
def test_hits_match_sliding_window_reference(spark, window, shard_bytes, block_bytes):
    rng = random.Random(0)

    def random_text(max_words):
        return " ".join(rng.choices(["Ab", "c,", "é"], k=rng.randint(0, max_words)))

    edge_case_items = [
        None,
        "",
        "?!",
        "ONE",
        "again " * 30,
        "café ÉCOLE",
        generate_text("very long", 25),
    ]
    items = list(
        enumerate([*edge_case_items, *(f"{random_text(30)} c c ab" for _ in range(15))])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(200) for _ in range(60)),
        items[9][1].upper(),
        items[11][1] * 2,
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items * 2),
        window,
        shard_bytes,
        block_bytes,
    )
    expected = [
        (doc_id, *reference_window_hits(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_sorted_rows(matches_df, "doc_id", "n_words", "n_hit", "item_ids"),
        expected,
    )


def test_reports_longest_matches_with_offsets(spark):
    item_words = generate_text("item", 40).split()
    texts = [
        " ".join(["x", "y", *item_words[3:30], "z", *item_words[:10]]),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item_words))])
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts, partitions=1), benchmark_df
    )
    expected_matches = [(2, 27, "7"), (30, 10, "7")]
    assert collect_sorted_rows(matches_df, "doc_id", "matches") == [
        (0, expected_matches),
        (1, []),
        (2, []),
    ]


def test_drop_contaminated_filters_rows_by_text_not_id(spark):
    texts = ["the Secret", "clean", "secret!", "clean", "clean", None, "nameless item"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, None, None, None, 2, 3])
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "secret"), (None, "nameless item")])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        *[(None, "clean")] * 2,
    ]
    assert clean_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert find_benchmark_matches(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a", None]), make_benchmark_df(spark, [])
        ).count()
        == 2
    )
