"""Test that each pipeline stage removes only the documents it targets."""

import pytest

import corpus_pipeline
from poolsight.llm import queries
from poolsight.sources.files import HadoopPath, get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABELS, TEXTS, labels

BENCHMARK_ITEM = generate_text("benchmark item", 30)
CLEAN_DOC_IDS = {doc_id for doc_id, label in LABELS if label}
EXACT_COPY, NEAR_COPY, LEAK = -1, -2, -3
INJECTED_DOCS = {
    EXACT_COPY: TEXTS[200],
    NEAR_COPY: replace_words(TEXTS[250], 100),
    LEAK: f"{generate_text('leak', 200)} {BENCHMARK_ITEM}",
}


def write_corpus(spark, output_dir, label_rows):
    texts = {**INJECTED_DOCS, **dict(enumerate(TEXTS))}
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, list(texts.values()), list(texts))
        ),
        "labels": labels(spark, label_rows),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), LABELS)


def test_each_stage_removes_only_targeted_documents(spark, corpus_dir):
    docs_df = queries.table(spark, corpus_dir, "documents")
    remaining_ids_by_stage = [set(INJECTED_DOCS), {NEAR_COPY, LEAK}, {LEAK}, set()]
    for (_, stage), injected_ids in zip(corpus_pipeline.STAGES, remaining_ids_by_stage):
        filtered_df = spark.createDataFrame(stage(spark, docs_df, corpus_dir).toArrow())
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_by_id(filtered_df, "text").keys() == CLEAN_DOC_IDS | injected_ids
        docs_df = filtered_df


def test_run_encodes_clean_documents_and_removes_scratch_files(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_by_id(encoded_df, "round_trip") == dict.fromkeys(CLEAN_DOC_IDS, True)
    assert_conflicting_columns_preserved(encoded_df)
    assert not HadoopPath(spark, f"{get_shared_dir(spark)}/scratch_*").matches()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_empty_tables(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 99, 99]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, None, TEXTS[1], TEXTS[2], TEXTS[2]], ids
    )
    result_df = stage(
        spark, docs_df.selectExpr("*", "string(NULL) AS source"), corpus_dir
    )
    assert {None, 99} <= {row.doc_id for row in result_df.collect()} <= set(ids)
    assert not stage(spark, make_documents_df(spark, []), corpus_dir).collect()


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    scores_df = queries.quality_scores(spark, corpus_dir)
    held_out = collect_by_id(scores_df, "held_out")
    flipped_dir = write_corpus(
        spark,
        tmp_path,
        [(doc_id, label ^ held_out[doc_id]) for doc_id, label in LABELS],
    )
    rescored = collect_by_id(queries.quality_scores(spark, flipped_dir), "score")
    assert rescored == pytest.approx(collect_by_id(scores_df, "score"), abs=1e-9)
