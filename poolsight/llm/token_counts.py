"""Token counting with a public tokenizer, returning only the counts and never the tokens.

An Arrow UDF processes texts in batches of equal byte size and splits them at safe boundaries:
before a space or newline that follows a non-whitespace character. A byte-level tokenizer's regex
also splits there, so the token counts of the segments sum to that of the text. Each distinct
segment is encoded by the tokenizer's own library, again in batches of equal byte size, and only its
token count is kept.

Texts are encoded without splitting if the tokenizer has no known safe boundaries.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame

from poolsight.llm.arrays import (
    BATCH_BYTES,
    ArrayFunction,
    StringCache,
    slice_by_size,
    batched_udf,
    to_byte_buffers,
    split_texts_at,
    lengths_to_offsets,
    estimate_byte_sizes,
)
from poolsight.llm.frames import broadcast_tokenizer, sanitized_text

# The tokenizer libraries use about 100 bytes of memory per token and 1 kB per text while encoding.
_ENCODE_BATCH_BYTES = 256 << 10
_BYTES_PER_TEXT = 24

# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, replacing any existing column.

    `tokenizer_file` is a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file. No
    BOS or EOS token is added, no truncation or padding is applied, and special tokens in the text
    follow the library's behaviour. Null and empty texts have 0 tokens, and invalid UTF-8 is treated
    as U+FFFD. Rows are counted independently, so duplicate rows and other columns are preserved.
    Empty input produces empty output.
    """
    counter_factories = {
        ".json": _make_tokenizers_counter,
        ".model": _make_sentencepiece_counter,
    }
    extension = os.path.splitext(tokenizer_file)[1]
    if extension not in counter_factories:
        raise ValueError(f"expected a .json or .model file, got {tokenizer_file}")
    vocabulary = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)
    count_udf = batched_udf(
        partial(counter_factories[extension], vocabulary), "long", batch_bytes
    )
    return docs_df.withColumn("n_tokens", count_udf(sanitized_text()))


def _make_tokenizers_counter(vocabulary: Broadcast[bytes]) -> ArrayFunction:
    # Spark allocates one core per task, so stop the library from starting a thread per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count_fn = partial(
        _encoded_lengths, partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    )
    if _can_split_before_spaces(json.loads(vocabulary.value)):
        return partial(_sum_segment_lengths, StringCache(count_fn))
    return count_fn


def _make_sentencepiece_counter(vocabulary: Broadcast[bytes]) -> ArrayFunction:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
    return partial(_encoded_lengths, partial(processor.encode, num_threads=1))


def _can_split_before_spaces(config: dict) -> bool:
    """Return whether splitting at safe boundaries leaves this tokenizer's output unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _encoded_lengths(encode: Callable[[list[str]], list], texts: pa.Array) -> pa.Array:
    """Encode texts in batches of equal byte size and return only their token counts."""
    texts = texts.cast(pa.large_string())
    lengths = np.empty(len(texts), np.int64)
    for batch in slice_by_size(
        estimate_byte_sizes(texts) + _BYTES_PER_TEXT, _ENCODE_BATCH_BYTES
    ):
        strings = texts[batch].to_numpy(zero_copy_only=False).tolist()
        lengths[batch] = list(map(len, encode(strings)))
    return pa.array(lengths)


def _sum_segment_lengths(lengths: ArrayFunction, texts: pa.Array) -> pa.Array:
    """Split each text at every safe boundary and sum the token counts of its segments."""
    offsets, data = to_byte_buffers(texts)
    space_indices = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[space_indices - 1]
    prev_two_bytes = data[space_indices - 2].astype(np.uint16) << 8 | prev_byte
    is_safe = (prev_byte > ord(" ")) & ~np.isin(prev_two_bytes, _UNICODE_SPACE_SUFFIXES)
    segment_offsets, segments = split_texts_at(offsets, data, space_indices[is_safe])
    return pa.array(
        np.diff(lengths_to_offsets(lengths(segments).to_numpy())[segment_offsets])
    )
