"""Test that chunked token counts match those from tokenizing the full text."""

import random

import pytest
import sentencepiece
import tokenizers

from poolsight.llm.frames import resolve_tokenizer_path
from poolsight.llm.queries import COUNTING_TOKENIZER, SENTENCEPIECE_MODEL
from poolsight.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *[" ", "\n"] * 12,
    *"aB7.'é日",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|",
]


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    ("name", "batch_bytes"),
    [
        (COUNTING_TOKENIZER, 1 << 20),
        (COUNTING_TOKENIZER, 500),
        ("word_bpe_49k.json", 50_000),
        (SENTENCEPIECE_MODEL, 50_000),
    ],
)
def test_counts_match_full_text_tokenization(spark, name, batch_bytes):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    counts_df = count_tokens(make_documents_df(spark, texts), path, batch_bytes)
    expected = reference_token_counts(path, [text or "" for text in texts])
    assert collect_by_id(counts_df, "n_tokens") == dict(enumerate(expected))


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a b", "a b", None], [1, 1, None])
    )
    counts_df = count_tokens(
        docs_df.selectExpr("*", "'?' n_tokens"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (1, 2),
        (1, 2),
        (None, 0),
    ]
    assert_conflicting_columns_preserved(counts_df)


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The byte sequence is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF') AS text")
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert [count_tokens(docs_df, path).first().n_tokens] == reference_token_counts(
        path, ["a\ufffd"]
    )


def test_empty_input_returns_no_rows(spark):
    assert not count_tokens(
        make_documents_df(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).collect()


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="expected a .json or .model file"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")
