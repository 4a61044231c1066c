"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree traversal in one task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Nodes at a level are separated by more than its radius, and every point is within that radius of some node.
# A leaf level, in which every point is a node, follows the last radius.
LEVEL_RADII = 2.0 / 2.0 ** np.arange(8)

# Pad bounds by more than the rounding error of three distances, so rounding never prunes or accepts a pair.
DISTANCE_TOLERANCE = 1e-6


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and keeps squares within floating-point range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors, so that Euclidean distance is a metric that decreases as cosine similarity increases."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build(vectors: np.ndarray) -> np.ndarray:
    """Build a cover tree and return each point's ancestor index per level, from the root to the point itself.

    Points are inserted farthest first, so each level includes the nodes of the level above. A new node's parent
    is the nearest node in the level above.
    """
    points = normalise_vectors(vectors)
    point_indices = np.arange(len(points))
    nearest = np.zeros(len(points), np.int64)
    max_cosines = points @ points[0]
    nearest_by_level = [nearest.copy()]
    for radius in LEVEL_RADII[1:]:
        while max_cosines[farthest := max_cosines.argmin()] < 1 - radius**2 / 2:
            cosines = points @ points[farthest]
            nearest[cosines > max_cosines] = farthest
            np.maximum(max_cosines, cosines, out=max_cosines)
        nearest_by_level.append(nearest.copy())
    ancestors = [point_indices]
    for nearest in reversed(nearest_by_level):
        ancestors.append(nearest[ancestors[-1]])
    return np.stack(ancestors[::-1], axis=1)


class CoverTree(NamedTuple):
    """A cover tree whose nodes are identified by point index. ``radii[level, node]`` covers a node's descendants."""

    vectors: np.ndarray
    norms: np.ndarray
    ancestors: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, ancestors: np.ndarray) -> CoverTree:
        """Create a tree from the output of :func:`build`, computing each node's actual covering radius."""
        points = normalise_vectors(vectors)
        scaled = rescale_vectors(vectors)
        ancestors_by_level = ancestors.T
        radii = np.zeros(ancestors_by_level.shape)
        for level_radii, nodes in zip(radii, ancestors_by_level):
            np.maximum.at(
                level_radii, nodes, np.linalg.norm(points - points[nodes], axis=1)
            )
        return cls(scaled, np.linalg.norm(scaled, axis=1), ancestors_by_level, radii)

    def children(
        self, level: int, nodes: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of the candidates in sorted ``nodes``, and each child's parent index in ``nodes``."""
        child_nodes = np.unique(
            self.ancestors[level + 1][
                np.isin(self.ancestors[level], nodes[is_candidate])
            ]
        )
        return child_nodes, np.searchsorted(nodes, self.ancestors[level][child_nodes])


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run a dual-tree traversal, yielding for each level the node pairs whose descendant points are all linked.

    Each point pair with cosine similarity of at least ``min_cosine`` falls under exactly one yielded pair. A node
    pair is pruned when its lower distance bound exceeds the threshold, and accepted in full when its upper bound
    is within it. Only the candidates remaining at the leaves are decided by their own cosine similarity.
    """
    max_distance = cosine_to_distance(min_cosine)
    leaf_level = len(LEVEL_RADII)
    rows = left.ancestors[0, :1]
    columns = right.ancestors[0, :1]
    is_candidate = np.ones((1, 1), bool)
    for level in range(leaf_level + 1):
        cosines = (
            left.vectors[rows]
            @ right.vectors[columns].T
            / np.outer(left.norms[rows], right.norms[columns])
        )
        distances = cosine_to_distance(cosines)
        margin = (
            left.radii[level, rows, None]
            + right.radii[level, columns]
            + DISTANCE_TOLERANCE
        )
        is_linked = is_candidate & (
            cosines >= min_cosine
            if level == leaf_level
            else distances + margin <= max_distance
        )
        row_idx, column_idx = np.nonzero(is_linked)
        yield level, rows[row_idx], columns[column_idx]
        is_candidate &= ~is_linked & (distances - margin <= max_distance)
        if level == leaf_level or not is_candidate.any():
            return
        rows, row_parents = left.children(level, rows, is_candidate.any(axis=1))
        columns, column_parents = right.children(
            level, columns, is_candidate.any(axis=0)
        )
        is_candidate = is_candidate[row_parents][:, column_parents]
