"""Improved consistent weighted sampling, based on Ioffe, "Improved Consistent Sampling, Weighted
Minhash and L1 Sketching" (2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np

from poolsight.llm.arrays import slice_by_size
from poolsight.llm.words import mix64

# Elements per chunk, small enough for the working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 14


def consistent_weighted_samples(
    offsets: np.ndarray,
    keys: np.ndarray,
    weights: np.ndarray,
    num_samples: int,
    seed: int,
) -> np.ndarray:
    """Return a MinHash signature per set of keys. Weights must be positive and sets non-empty."""
    salts = np.random.default_rng(seed).integers(
        0, 2**64, (num_samples, 3, 1), np.uint64
    )
    signatures = np.empty((len(offsets) - 1, num_samples), np.uint64)
    for set_slice in slice_by_size(np.diff(offsets), _CHUNK_SIZE):
        element_slice = slice(offsets[set_slice.start], offsets[set_slice.stop])
        starts = offsets[set_slice] - element_slice.start
        log_weights = np.log(weights[element_slice], dtype=np.float32)
        for sample_index, salt in enumerate(salts):
            signatures[set_slice, sample_index] = _draw_sample(
                starts, keys[element_slice], log_weights, salt
            )
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of the signatures. Two sets share a key if the whole band matches."""
    bands = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.broadcast_to(np.arange(num_bands, dtype=np.uint64), bands.shape[:2])
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys


def _draw_sample(
    starts: np.ndarray, keys: np.ndarray, log_weights: np.ndarray, salt: np.ndarray
) -> np.ndarray:
    """Draw one sample per set: a hash of the selected key and its quantized log weight."""
    # The random variates depend only on the key and the salt, which makes the sampling consistent.
    bits = mix64(keys ^ salt).view(np.uint32) >> np.uint32(9)
    uniform = (bits.view(np.int32).astype(np.float32) + np.float32(0.5)) * np.float32(
        2**-23
    )
    step = -np.log(uniform[0, ::2] * uniform[0, 1::2])
    scale = -np.log(uniform[1, ::2] * uniform[1, 1::2])
    phase = uniform[2, ::2]

    level = np.floor(log_weights / step + phase)
    value = scale * np.exp(-step * (level - phase + 1))
    # Positive floats sort like their bit patterns, so one minimum over (value, index) gives the argmin.
    packed = value.view(np.int32).astype(np.int64) << 32 | np.arange(len(keys))
    min_indices = np.minimum.reduceat(packed, starts) & 0xFFFFFFFF
    return mix64(keys[min_indices]) + level[min_indices].astype(np.int64).view(
        np.uint64
    )
