"""Partition-local connected components, used to speed up the distributed algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Edges are processed in chunks of about this size to bound task memory.
CHUNK_LINKS = 1_000_000


def _label_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each of the ``size`` nodes with the lowest node index in its connected component."""
    parent = np.arange(size)
    while (unmerged := parent[src] != parent[dst]).any():
        roots = parent[src[unmerged]], parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _moves(links: pa.Table) -> pa.RecordBatch:
    ids = np.concatenate([links["a"], links["b"]])
    priorities = np.concatenate([links["priority_a"], links["priority_b"]])
    sorted_priorities, first_idx, endpoints = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    roots = _label_components(*np.split(endpoints, 2), len(sorted_priorities))
    non_root = roots != np.arange(len(sorted_priorities))
    nodes, targets = ids[first_idx], roots[non_root]
    return pa.record_batch(
        {
            "node": nodes[non_root],
            "target": nodes[targets],
            "priority": sorted_priorities[targets],
        }
    )


def local_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the lowest-priority node in its local connected component.

    Batches hold the edge endpoints ``a`` and ``b`` and their priorities, which must be unique
    across nodes.
    """
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= CHUNK_LINKS:
            yield _moves(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _moves(pa.Table.from_batches(chunk))
