"""Test each corpus query on the full sample tables against a SQL or Python reference."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql.pandas.types import to_arrow_schema

from poolsight.llm import cli, queries, queries_sql
from poolsight.llm.frames import resolve_tokenizer_path
from tests.llm.support import collect_by_id
from tests.llm.test_near_dedup import reference_duplicate_classes
from tests.llm.test_personal_data import spans_by_scanning
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_token_counts import reference_token_counts
from tests.support import assert_same_rows, collect_sorted_rows

SQL_BY_QUERY = {
    queries.language_model_scores: queries_sql.LANGUAGE_MODEL_SCORES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.exact_copy_groups: queries_sql.EXACT_COPY_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    """Return the sample texts keyed by document ID, in ascending ID order."""
    texts_by_id = collect_by_id(queries.table(spark, sample_dir, "documents"), "text")
    return {doc_id: texts_by_id[doc_id] or "" for doc_id in sorted(texts_by_id)}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.schema.names
    assert to_arrow_schema(result_df.schema).types == expected.schema.types
    assert_same_rows(
        collect_sorted_rows(result_df),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def test_predicts_quality_of_held_out_documents(spark, sample_dir, texts):
    labels = collect_by_id(queries.table(spark, sample_dir, "labels"), "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_near_duplicate_classes_match_pairwise_reference(spark, sample_dir, texts):
    ids = list(texts)
    expected = reference_duplicate_classes(list(texts.values()))
    classes = collect_by_id(
        queries.near_duplicate_classes(spark, sample_dir), "class_id"
    )
    assert classes == {
        ids[doc_index]: ids[class_index] for doc_index, class_index in expected.items()
    }


def test_piece_encodings_match_sentencepiece(spark, sample_dir, texts):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    encoded_df = queries.piece_encodings(spark, sample_dir).where("round_trip")
    assert collect_by_id(encoded_df, "token_ids") == dict(
        zip(texts, processor.encode(list(texts.values())))
    )


def test_personal_data_spans_match_regex_reference(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = spans_by_scanning(text)
        counts, serialized_spans = Counter(span[0] for span in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *(counts[kind] for kind in queries.BASE_PII_KINDS), digest)
        )
    spans_df = queries.personal_data_spans(spark, sample_dir)
    assert_same_rows(collect_sorted_rows(spans_df.drop("spans")), expected)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    token_counts = reference_token_counts(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER), texts.values()
    )
    expected = [
        (doc_id, len(text.encode()), num_tokens, num_tokens > 512)
        for (doc_id, text), num_tokens in zip(texts.items(), token_counts)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.document_token_counts(spark, sample_dir)), expected
    )


def test_shards_contain_each_document_exactly_once(spark, sample_dir, texts):
    rows = queries.shard_assignments(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]


def test_cli_parses_query_name_unless_query_is_provided():
    expected = {"query": queries.url_verdicts, "data_dir": "in", "output": "out"}
    assert vars(cli.parse_args(argv=["url_verdicts", "in", "out"])) == expected
    assert vars(cli.parse_args(queries.url_verdicts, ["in", "out"])) == expected
