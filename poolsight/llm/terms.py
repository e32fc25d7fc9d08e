"""Fixed-width text features for the quality classifier.

There are three feature groups. Hashed word counts capture the topic. Hashed character-class
trigrams capture the writing style. Text statistics capture length and repetition, which a bag of
words does not.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from poolsight.llm.arrays import to_byte_buffers, offsets_to_parent_indices, run_offsets
from poolsight.llm.words import ngram_hashes, split_words

_HASH_BITS = 9
_HASHED_COLUMNS = 1 << _HASH_BITS
_NUM_TEXT_STATS = 4
_NUM_STAT_BINS = 8

# Column slices for words, character-class trigrams and text statistics.
FEATURE_GROUPS = (
    slice(0, _HASHED_COLUMNS),
    slice(_HASHED_COLUMNS, 2 * _HASHED_COLUMNS),
    slice(2 * _HASHED_COLUMNS, 2 * _HASHED_COLUMNS + _NUM_TEXT_STATS * _NUM_STAT_BINS),
)
NUM_FEATURES = FEATURE_GROUPS[-1].stop

# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep the rest.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# 2**32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a row of NUM_FEATURES frequencies for each full text. Null is treated as empty."""
    words = split_words(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    text_indices = offsets_to_parent_indices(words.offsets)
    word_columns = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int32)

    offsets, data = to_byte_buffers(texts)
    n_words = np.maximum(np.diff(words.offsets), 1)
    text_stats = [
        np.log2(n_words) / 14,
        np.diff(offsets) / n_words / 20,
        _count_distinct_hashes(hashes, text_indices, len(texts)) / n_words,
        _count_distinct_hashes(
            ngram_hashes(hashes, words.offsets, 4), text_indices, len(texts)
        )
        / n_words,
    ]
    features = [
        _histograms(text_indices, word_columns, len(texts)),
        _histograms(*_char_class_trigrams(offsets, data), len(texts)),
        *map(_soft_bin, text_stats),
    ]
    return np.hstack(features, dtype=np.float32)


def _histograms(
    text_indices: np.ndarray, columns: np.ndarray, num_texts: int
) -> np.ndarray:
    flat_indices = text_indices.astype(np.int64) * _HASHED_COLUMNS + columns
    return np.bincount(flat_indices, minlength=num_texts * _HASHED_COLUMNS).reshape(
        num_texts, _HASHED_COLUMNS
    )


def _char_class_trigrams(
    offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed column of each character-class trigram.

    Consecutive characters of the same class are collapsed into one first.
    """
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    is_run_start = np.ones(len(classes) + 1, bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    classes = classes[run_starts].astype(np.uint32)
    text_indices = offsets_to_parent_indices(np.searchsorted(run_starts, offsets))
    trigrams = classes[:-2] << 16 | classes[1:-1] << 8 | classes[2:]
    within_text = text_indices[:-2] == text_indices[2:]
    return text_indices[2:][within_text], trigrams[
        within_text
    ] * _GOLDEN_RATIO_MULTIPLIER >> (32 - _HASH_BITS)


def _count_distinct_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct hashes in each text."""
    keys = np.sort(text_indices.astype(np.uint64) << 40 | hashes >> 24)
    return np.bincount(
        (keys[run_offsets(keys)[:-1]] >> 40).view(np.int64), minlength=num_texts
    )


def _soft_bin(shares: np.ndarray) -> np.ndarray:
    """Interpolate values in [0, 1] between their two nearest bins, so similar values overlap."""
    scaled = np.clip(shares, 0, 1)[:, None] * (_NUM_STAT_BINS - 1)
    return np.maximum(1 - np.abs(scaled - np.arange(_NUM_STAT_BINS)), 0)
