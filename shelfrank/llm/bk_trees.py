"""Batched BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, within a single task.

Each child is keyed by its Hamming distance to its parent. A forest is a ``Ragged`` with one tree per
row. Each tree has one or more distinct fingerprints, the first of which is the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfrank.llm.ragged import Ragged, concat_ranges, row_numbers

_EDGE_KEYS = 65
_VISITS_PER_BATCH = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(forest: Ragged) -> np.ndarray:
    """Return each fingerprint's parent as an index within its tree, or -1 for a root.

    All fingerprints are inserted together, level by level. When several reach the same missing edge,
    the first becomes the child and the rest are inserted into its subtree.
    """
    root = np.repeat(forest.offsets[:-1], forest.lengths)
    parent = root.copy()
    parent[forest.offsets[:-1]] -= 1
    pending = np.flatnonzero(parent == root)
    while len(pending):
        parent_nodes = parent[pending]
        edge_keys = parent_nodes * _EDGE_KEYS + hamming_distance(
            forest.values[pending], forest.values[parent_nodes]
        )
        _, first_index, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_index][inverse]
        still_pending = child != pending
        pending = pending[still_pending]
        parent[pending] = child[still_pending]
    return parent - root


def search_trees(
    forest: Ragged, parents: np.ndarray, queries: Ragged, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its row of ``queries``, yielding query and node indices for matches within ``radius``.

    By the triangle inequality, a query at distance d from a node only needs to follow edges with keys
    from d - radius to d + radius. The traversal is depth-first, in batches of bounded size.
    """
    children = np.flatnonzero(parents >= 0)
    parent_nodes = (parents + np.repeat(forest.offsets[:-1], forest.lengths))[children]
    edge_keys = parent_nodes * _EDGE_KEYS + hamming_distance(
        forest.values[children], forest.values[parent_nodes]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    stack = [
        (np.arange(len(queries.values)), forest.offsets[row_numbers(queries.lengths)])
    ]
    while stack:
        query, node = stack.pop()
        if len(query) > _VISITS_PER_BATCH:
            stack.append((query[_VISITS_PER_BATCH:], node[_VISITS_PER_BATCH:]))
            query = query[:_VISITS_PER_BATCH]
            node = node[:_VISITS_PER_BATCH]
        distance = hamming_distance(queries.values[query], forest.values[node])
        yield query[distance <= radius], node[distance <= radius]
        start = np.searchsorted(
            edge_keys, node * _EDGE_KEYS + np.maximum(distance - radius, 0)
        )
        count = (
            np.searchsorted(
                edge_keys,
                node * _EDGE_KEYS + np.minimum(distance + radius + 1, _EDGE_KEYS),
            )
            - start
        )
        if count.any():
            stack.append(
                (np.repeat(query, count), children[concat_ranges(start, count)])
            )
