"""Test the k-NN quality classifier against a brute-force search and on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from poolsight.llm import quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: random symbols, numbers or a single repeated line."""
    rng = random.Random(seed)
    return rng.choice(
        [
            "".join(rng.choices("#@$%{}|<>ab ", k=400)),
            " ".join(str(rng.randrange(10**6)) for _ in range(80)),
            f"{generate_text(seed, 4)}\n" * 40,
        ]
    )


TEXTS = [
    generate_low_quality_text(n) if n % 3 == 0 else generate_text(n, 40 + n)
    for n in range(300)
]
LABELS = [(n, int(n % 3 != 0)) for n in range(300)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality_model(
        make_documents_df(spark, TEXTS), labels(spark, LABELS[:200])
    )


def test_classifies_held_out_documents_correctly(spark, model):
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, TEXTS), model
    ).filter("doc_id >= 200")
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, label in LABELS[200:] if label
    ]


def test_scores_match_weighted_knn_reference(spark):
    noisy_labels = [(n, random.Random(n).randint(0, 1)) for n in range(200)]
    model = quality.fit_quality_model(
        make_documents_df(spark, TEXTS), labels(spark, noisy_labels)
    )
    texts = [*TEXTS[200:], *EDGE_CASE_TEXTS]
    expected = {}
    for doc_id, text in enumerate(texts):
        vector = model.embed(pa.array([text], pa.string()))[0]
        cosines = [float(np.dot(vector, example)) for example in model.vectors]
        nearest = sorted(zip(cosines, model.labels))[-model.neighbours :]
        weights = [max(cosine, 0) ** model.sharpness for cosine, _ in nearest]
        expected[doc_id] = np.average([label for _, label in nearest], weights=weights)
    scores = collect_by_id(
        quality.score_quality(make_documents_df(spark, texts), model), "score"
    )
    assert scores == pytest.approx(expected, abs=1e-9)
    assert all(0 <= score <= 1 for score in scores.values())


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    models = [
        quality.fit_quality_model(
            make_documents_df(spark, TEXTS, partitions=n), labels(spark, LABELS), 50
        )
        for n in (1, 7)
    ]
    assert len(models[0].labels) == 50
    assert np.array_equal(models[0].vectors, models[1].vectors)


def test_fit_handles_null_labels_duplicate_labels_and_identical_texts(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", None, "b", "b"], [1, 2, 3, 4, 4])
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 0), (4, 1), (4, None), (None, 1), (99, 1)]
    assert sorted(
        quality.fit_quality_model(docs_df, labels(spark, label_rows)).labels
    ) == [0, 0.5, 1]


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [TEXTS[250]] * 3, [1, 1, None])
    )
    filtered_df = quality.drop_low_quality(docs_df.selectExpr("*", "0 AS score"), model)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (1, 0),
        (1, 0),
        (None, 0),
    ]
    assert_conflicting_columns_preserved(filtered_df)


def test_empty_tables(spark, model):
    assert not quality.score_quality(make_documents_df(spark, []), model).collect()
    docs_df = make_documents_df(spark, [None, "a"])
    untrained_model = quality.fit_quality_model(docs_df, labels(spark, []))
    assert collect_by_id(quality.score_quality(docs_df, untrained_model), "score") == {
        0: 1,
        1: 1,
    }
