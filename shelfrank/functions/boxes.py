"""A k-d tree that partitions vectors into cells by direction and norm, and per-cell dot product bounds."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfrank.functions.top_products import BOUND_TOLERANCE


def normalize_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


class PartitionTree(NamedTuple):
    """A complete binary tree. Node n splits on ``axes[n]`` at ``thresholds[n]`` and has children 2n and 2n + 1."""

    axes: np.ndarray
    thresholds: np.ndarray
    length_unit: float

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> PartitionTree:
        """Fit ``depth`` levels of median splits on the highest-variance axis. Requires at least 2^depth vectors."""
        norm_scale = np.linalg.norm(sample, axis=1).mean() or 1.0
        axes = np.zeros(2**depth, np.int64)
        thresholds = np.zeros(2**depth)
        points = _to_tree_coordinates(
            sample[: len(sample) >> depth << depth], norm_scale
        )
        for level in range(depth):
            nodes = np.arange(2**level)
            points = points.reshape(2**level, -1, points.shape[-1])
            axis = points.var(axis=1).argmax(axis=1)
            points = points[nodes[:, None], np.argsort(points[nodes, :, axis])]
            axes[2**level + nodes], thresholds[2**level + nodes] = (
                axis,
                points[nodes, points.shape[1] // 2, axis],
            )
        return cls(axes, thresholds, norm_scale)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each vector."""
        points = _to_tree_coordinates(vectors, self.length_unit)
        node = np.ones(len(vectors), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] >= self.thresholds[node]
            )
        return node


class BoundingBoxes(NamedTuple):
    """Per-cell bounding boxes: the ``low`` and ``high`` corners around the unit vectors, and the range of norms."""

    low: np.ndarray
    high: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def gaps(self, directions: np.ndarray) -> np.ndarray:
        """Return a lower bound on the cosine distance from each direction to any vector in each cell."""
        squared_distances = np.zeros((len(directions), len(self.low)))
        for values, low, high in zip(directions.T, self.low.T, self.high.T):
            squared_distances += (
                values[:, None] - values[:, None].clip(low, high)
            ) ** 2
        return squared_distances / 2

    def bounds(self, queries: np.ndarray, distance_scale: float = 1.0) -> np.ndarray:
        """Return an upper bound on the dot product per query and cell; approximate if ``distance_scale`` > 1."""
        directions, norms = normalize_with_norms(queries)
        cosines = 1 + BOUND_TOLERANCE - distance_scale * self.gaps(directions)
        return (
            norms[:, None]
            * cosines
            * np.where(cosines > 0, self.longest, self.shortest)
        )


def _to_tree_coordinates(vectors: np.ndarray, norm_scale: float) -> np.ndarray:
    directions, norms = normalize_with_norms(vectors)
    return np.column_stack([directions, norms / norm_scale])
