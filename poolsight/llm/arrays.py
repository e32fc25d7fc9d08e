"""Helpers for processing Arrow arrays on executors in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

ArrayFunction = Callable[[pa.Array], pa.Array]

BATCH_BYTES = 4 << 20
CACHE_BYTES = 32 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    offsets: np.ndarray, data: bytes | np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated UTF-8 bytes of `texts`, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def split_texts_at(
    offsets: np.ndarray, data: np.ndarray, split_positions: np.ndarray
) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Split texts before the given byte positions and return (per-text segment offsets, segments)."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), to_binary_array(boundaries, data)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling about `target_size` each, exceeding it by at most one item."""
    starts = lengths_to_offsets(sizes)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_size).tolist())
    )


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each text or list of token ids."""
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def batched_udf(
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that processes its input in batches of about `batch_bytes` bytes.

    `func_factory` runs once per Python worker and returns the function to apply to each batch, so
    loaded models and caches are reused across tasks.
    """
    # Use a broadcast variable as a per-worker cache: a worker keeps its copy while its tasks use it.
    worker_cache = SparkSession.active().sparkContext.broadcast([])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(func_factory())
        (func,) = worker_cache.value
        for batch in batches:
            for batch_slice in slice_by_size(estimate_byte_sizes(batch), batch_bytes):
                yield func(batch[batch_slice])
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


class StringCache:
    """Memoizes an expensive function per distinct string, caching up to `max_bytes` of data.

    Entries are never evicted, since frequent words tend to appear first. Caching does not affect
    the results.
    """

    def __init__(self, func: ArrayFunction, max_bytes: int = CACHE_BYTES) -> None:
        self._function = func
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = func(self._keys)

    def __call__(self, strings: pa.LargeBinaryArray) -> pa.Array:
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, strings]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._function(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes + values.nbytes <= self._max_bytes:
            self._keys, self._values = encoded.dictionary, values
        return values.take(encoded.indices[num_cached:])
