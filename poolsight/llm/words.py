"""Vectorized word tokenization and n-gram hashing for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from poolsight.llm.arrays import to_byte_buffers, lengths_to_offsets, to_binary_array

# Byte translation table that lowercases A-Z and maps separators to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, concatenated and dictionary-encoded.

    Attributes:
        vocabulary: the distinct words, as UTF-8.
        codes: each word's index in the vocabulary.
        offsets: each text's start offset in `codes`, followed by the last text's end offset.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text into words. A null text yields no words."""
    offsets, data = to_byte_buffers(texts)
    normalized = data.tobytes().translate(_CASE_FOLD_TABLE)
    is_word_byte = np.frombuffer(normalized, np.uint8) != 0
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    words = to_binary_array(
        lengths_to_offsets(ends - starts), normalized.translate(None, b"\0")
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def word_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram of `order` words ending at each word, truncated at the start of a text."""
    text_starts = offsets[offsets < len(word_hashes)]
    hashes = word_hashes
    for _ in range(order - 1):
        context = np.roll(mix64(hashes), 1)
        context[text_starts] = 0
        hashes = context + word_hashes
    return hashes
