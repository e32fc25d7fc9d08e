"""SentencePiece encoding and decoding of a text column, for unigram and BPE models.

The sentencepiece library loads the model file and normalizes the texts. Texts are then split into
words at boundaries that no piece can span. Each distinct word is segmented by `viterbi.Segmenter`,
and the token ids are gathered with Arrow. The ids match those from the library's own encoder.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size

from poolsight.llm.arrays import (
    StringCache,
    batched_udf,
    to_byte_buffers,
    split_texts_at,
    to_list_array,
)
from poolsight.llm.frames import broadcast_tokenizer, sanitized_text
from poolsight.llm.viterbi import Segmenter

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_BATCH_BYTES = 2 << 20
_HASH_BUCKETS = 2039


def encode(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Tokenize the full `text` and add `token_ids`, `n_tokens` and `round_trip` columns.

    No BOS or EOS token is added. `round_trip` is true if decoding the ids reproduces the text; it
    is false if normalization changes the text or the text contains U+2581, which decodes to a
    space. Null text is treated as empty and yields no ids, and invalid UTF-8 is treated as U+FFFD.
    Rows are encoded independently, so duplicate rows and other columns are preserved. Existing
    columns with the three output names are replaced. Empty input produces empty output.
    """
    broadcast_model = broadcast_tokenizer(docs_df.sparkSession, model_file)
    return_type = "struct<ids array<int>, round_trip boolean>"
    encode_udf = batched_udf(
        lambda: _Encoder(broadcast_model.value), return_type, _BATCH_BYTES
    )
    result = col("token_ids")
    return docs_df.withColumn("token_ids", encode_udf(sanitized_text())).withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": size(result["ids"]).cast("long"),
            "round_trip": result["round_trip"],
        }
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one.

    A null array decodes to null and an empty array to an empty string. Control tokens and null ids
    are skipped, and invalid UTF-8 becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    broadcast_model = broadcast_tokenizer(df.sparkSession, model_file)
    decode_udf = batched_udf(lambda: _Decoder(broadcast_model.value), "binary")
    return df.withColumn(
        "text", make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


class _Encoder:
    """Encodes a batch of texts to token ids and checks whether they round-trip."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids, self._byte_ids = {}, {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self._byte_ids[_parse_byte_piece(piece)] = token_id
            elif not any(check(token_id) for check in reserved_checks):
                self._ids[piece] = token_id
        self._separable = _separable_pairs(self._ids)

        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        # BPE models store integer ranks as scores, whereas unigram models store log probabilities.
        self._segment = Segmenter(
            scores, by_merging=all(map(float.is_integer, scores.values()))
        )
        self._encode_words = StringCache(self._encode_distinct)
        self._decode = _Decoder(model_proto)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        offsets, data = to_byte_buffers(pa.array(normalized, pa.large_string()))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        split_points = char_starts[1:][
            self._separable[_hash_char_pairs("".join(normalized))]
        ]
        word_offsets, words = split_texts_at(offsets, data, split_points)
        word_ids = self._encode_words(words)
        ids = _collapse_unknown_tokens(
            word_ids.offsets.to_numpy()[word_offsets],
            word_ids.values.to_numpy(),
            self._model.unk_id(),
        )
        round_trip = pc.equal(self._decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using byte fallback for unknown characters, or UNK if it is unavailable."""
        ids = array("i")
        offsets = [0]
        unk_id = self._model.unk_id()
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for piece in self._segment(word):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(
                        self._byte_ids.get(byte, unk_id) for byte in piece.encode()
                    )
            offsets.append(len(ids))
        return to_list_array(offsets, np.array(ids, np.int32))


class _Decoder:
    """Decodes a batch of token id lists to text bytes."""

    def __init__(self, model_proto: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([_parse_byte_piece(piece)])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return piece.encode()

        self._surfaces = pa.array(
            map(id_to_bytes, range(processor.vocab_size())), pa.binary()
        )
        self._prefix = (
            SPACE_MARKER.encode()
            if processor.normalize("a").startswith(SPACE_MARKER)
            else b""
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        token_bytes = self._surfaces.take(
            ids.values[offsets[0] : offsets[-1]]
        ).fill_null(b"")
        joined = pc.binary_join(to_list_array(offsets - offsets[0], token_bytes), b"")
        marker = SPACE_MARKER.encode()
        texts = [
            text.removeprefix(self._prefix).replace(marker, b" ")
            for text in joined.tolist()
        ]
        return pa.array(
            texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte piece such as <0x0A> into its integer value."""
    return int(piece[1:-1], 16)


def _hash_char_pairs(text: str) -> np.ndarray:
    """Hash every pair of adjacent characters."""
    buckets = np.frombuffer(text.encode("utf-32-le"), np.uint32) % _HASH_BUCKETS
    return buckets[:-1] * _HASH_BUCKETS + buckets[1:]


def _separable_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Build a mask, indexed by hash, of the character pairs that occur in no piece.

    Hash collisions are harmless: they only cause a possible split to be skipped.
    """
    separable = np.ones(_HASH_BUCKETS**2, bool)
    separable[np.concatenate([_hash_char_pairs(piece) for piece in pieces])] = False
    return separable


def _collapse_unknown_tokens(
    offsets: np.ndarray, ids: np.ndarray, unk_id: int
) -> pa.ListArray:
    """Return one id list per text, with consecutive unknown tokens collapsed into one."""
    unk_indices = np.flatnonzero(ids == unk_id)
    repeats = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
    return to_list_array(
        offsets - np.searchsorted(repeats, offsets), np.delete(ids, repeats)
    )
