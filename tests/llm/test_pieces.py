"""Test subword encoding against the sentencepiece library, and that decoding round-trips."""

import random
import struct

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from poolsight.llm import pieces
from poolsight.llm.frames import resolve_tokenizer_path
from poolsight.llm.queries import SENTENCEPIECE_MODEL
from poolsight.llm.viterbi import Segmenter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORDS = st.text("abc", max_size=10)
LONGER_PIECES = st.lists(
    st.text("abc", min_size=2, max_size=4), max_size=25, unique=True
)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def enumerate_segmentations(word, vocabulary):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in vocabulary:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], vocabulary)
            )


@given(WORDS, LONGER_PIECES, st.randoms())
def test_unigram_segmentation_matches_exhaustive_search(word, multichar_pieces, rng):
    scores = {piece: -rng.uniform(1, 9) for piece in [*"abc", *multichar_pieces]}
    segmentation = Segmenter(scores, by_merging=False)(word)
    best_score = max(
        sum(map(scores.get, path)) for path in enumerate_segmentations(word, scores)
    )
    assert "".join(segmentation) == word
    assert sum(map(scores.get, segmentation)) == pytest.approx(best_score)


@given(WORDS, LONGER_PIECES)
def test_bpe_segmentation_matches_greedy_merging(word, multichar_pieces):
    scores = {
        piece: -float(rank) for rank, piece in enumerate([*multichar_pieces, *"abc"])
    }
    parts = list(word)
    while merges := [
        (-scores[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in scores
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert Segmenter(scores, by_merging=True)(word) == parts


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file, library):
    rng = random.Random(0)
    piece_texts = [
        library.id_to_piece(n).replace("▁", " ")
        for n in range(259, library.vocab_size())
    ]
    random_texts = ["".join(rng.choices(piece_texts, k=40)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(" " * n + "x" + " " * n for n in range(40)),
    ]
    encoded_df = pieces.encode(make_documents_df(spark, texts), model_file)
    rows = pieces.decode(encoded_df, model_file).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def serialize_unigram_model(scores):
    """Serialize a synthetic unigram model without byte fallback as a SentencePiece protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*item, 1) for item in scores.items()
    )


def test_unigram_model_without_byte_fallback_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    path = tmp_path / "unigram.model"
    multichar_pieces = (
        "".join(rng.choices("abé▁", k=rng.randint(2, 4))) for _ in range(12)
    )
    vocabulary = [*"abé▁", *multichar_pieces]
    path.write_bytes(
        serialize_unigram_model({piece: -rng.uniform(1, 9) for piece in vocabulary})
    )
    texts = [
        "".join(rng.choices("aabbéé  ?日", k=rng.randint(0, 12))) for _ in range(300)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    encoded_df = pieces.encode(make_documents_df(spark, texts), str(path))
    assert collect_by_id(encoded_df, "token_ids") == dict(enumerate(expected))


def test_literal_whitespace_marker_sets_round_trip_to_false(spark, model_file, library):
    row = pieces.encode(make_documents_df(spark, ["a▁b ▁"]), model_file).first()
    assert (row.token_ids, row.round_trip) == (library.encode("a▁b ▁"), False)


def test_decodes_edge_case_token_ids(spark, model_file, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        [],
        [library.bos_id(), *word_ids, library.eos_id()],
        [*word_ids, lead_byte_id],
        [0, *word_ids],
    ]
    encoded_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, *word_ids]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [*map(library.decode, id_lists), None, "word"]
    assert collect_by_id(pieces.decode(encoded_df, model_file), "text") == dict(
        enumerate(expected)
    )


def test_preserves_duplicate_rows_and_extra_columns(spark, model_file):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", None], [1, 1, None])
    )
    encoded_df = pieces.encode(
        docs_df.selectExpr("*", "'old' token_ids", "'old' n_tokens"), model_file
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "n_tokens") == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert_conflicting_columns_preserved(encoded_df)


def test_empty_input_returns_no_rows(spark, model_file):
    assert not pieces.decode(
        pieces.encode(make_documents_df(spark, []), model_file), model_file
    ).collect()
