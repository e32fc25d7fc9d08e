"""Partition-local step of connected components. Executors only need NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def link_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's (high, low) edges to link each node to its component's minimum node.

    Connectivity is preserved, and the edge count never increases.
    """
    edge_arrays = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    yield pa.record_batch({"high": nodes[is_non_root], "low": nodes[root[is_non_root]]})
