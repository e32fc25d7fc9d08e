"""Test that exact deduplication is independent of partitioning, salting and hash function."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from poolsight.llm.exact_dedup import (
    DEFAULT_SALTING,
    SaltingConfig,
    drop_exact_duplicates,
    exact_copies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_native_plan,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[::2],
    *["a third of all"] * 60,
    *"abab" * 9,
    *map(str, range(60)),
]
SALTING_CONFIGS = {
    "default": DEFAULT_SALTING,
    "all salted": SaltingConfig(min_rows=1),
    "one salted": SaltingConfig(min_rows=2, max_digests=1),
    "colliding digests": SaltingConfig(
        min_rows=4, digest=lambda text: length(text) % 3
    ),
}


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize("salting", SALTING_CONFIGS.values(), ids=SALTING_CONFIGS)
def test_duplicate_groups_match_reference(spark, salting):
    docs_df = make_documents_df(spark, TEXTS, partitions=7)
    groups = reference_duplicate_groups(TEXTS)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(collect_sorted_rows(exact_copies(docs_df, salting)), expected)
    expected_deduped = [(ids[-1], TEXTS[ids[-1]]) for ids in groups.values()]
    assert_same_rows(
        collect_sorted_rows(drop_exact_duplicates(docs_df, salting)), expected_deduped
    )


@pytest.mark.parametrize("salting", [DEFAULT_SALTING, SALTING_CONFIGS["all salted"]])
def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark, salting):
    docs_df = make_documents_df(
        spark, ["a", "a", "a", "b", "b", "", None], [5, 5, None, None, None, 1, 2]
    )
    flagged_df = exact_copies(docs_df, salting)
    assert collect_sorted_rows(flagged_df.filter("kept"), "doc_id", "group_size") == [
        (2, 2),
        (5, 3),
        (None, 2),
    ]
    assert flagged_df.count() == 7
    assert collect_sorted_rows(drop_exact_duplicates(docs_df, salting)) == [
        (2, None),
        (5, "a"),
        (None, "b"),
    ]


def test_preserves_columns_with_conflicting_names(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["a", "a", "b"]))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert collect_sorted_rows(exact_copies(docs_df), "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]
    assert_native_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert exact_copies(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
