"""K-d tree partitioning of a vector space into cells, and nearest-neighbour search within a cell."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prune only cells that are clearly outside the search radius, so rounding error never drops a tie.
_RADIUS_TOLERANCE = 1 + 1e-9
_BLOCK_POINTS = 64


@dataclass(frozen=True)
class KDNode:
    """A k-d tree split on one axis. Each child is either another node or a cell id."""

    axis: int
    at: float
    below: KDNode | int
    above: KDNode | int


def build_kd_tree(
    points: np.ndarray, leaf_size: int, first_cell_id: int = 0
) -> KDNode | int:
    """Split at the median of the axis with the most spread until no cell has over ``leaf_size`` distinct points."""
    if len(points) <= leaf_size or (points == points[0]).all():
        return first_cell_id
    axis = int(np.abs(points - np.median(points, axis=0)).mean(axis=0).argmax())
    values = np.sort(points[:, axis])
    threshold = min(values[(len(values) - 1) // 2], values[values < values[-1]][-1])
    is_below = points[:, axis] <= threshold
    below = build_kd_tree(points[is_below], leaf_size, first_cell_id)
    return KDNode(
        axis,
        float(threshold),
        below,
        build_kd_tree(
            points[~is_below], leaf_size, first_cell_id + int(is_below.sum())
        ),
    )


def assign_cells(
    node: KDNode | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (cell id, point indices) for each cell that contains any of the points."""
    stack = [(node, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) and isinstance(node, int):
            yield node, indices
        elif len(indices):
            is_below = points[indices, node.axis] <= node.at
            stack += [(node.below, indices[is_below]), (node.above, indices[~is_below])]


def find_cells_within_radius(
    node: KDNode | int, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (cell id, point indices) for points that are outside a cell but within their search radius of it."""
    stack = [
        (
            node,
            np.arange(len(points)),
            np.zeros(points.shape),
            np.zeros(len(points), bool),
        )
    ]
    while stack:
        node, indices, axis_offsets, is_outside = stack.pop()
        if isinstance(node, int):
            if is_outside.any():
                yield node, indices[is_outside]
            continue
        offset = points[indices, node.axis] - node.at
        for child, crosses in ((node.below, offset > 0), (node.above, offset <= 0)):
            child_offsets = axis_offsets.copy()
            child_offsets[crosses, node.axis] = offset[crosses]
            in_radius = (
                np.linalg.norm(child_offsets, axis=1)
                <= radii[indices] * _RADIUS_TOLERANCE
            )
            if in_radius.any():
                stack.append(
                    (
                        child,
                        indices[in_radius],
                        child_offsets[in_radius],
                        (is_outside | crosses)[in_radius],
                    )
                )


class CellIndex:
    """A k-d tree index that splits one cell's points into small blocks, so a search can prune most of them."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.cuts = build_kd_tree(points, _BLOCK_POINTS)
        self.blocks = {
            block: (ids[indices], points[indices])
            for block, indices in assign_cells(self.cuts, points)
        }

    def nearest(self, queries: np.ndarray, radii: np.ndarray, k: int) -> pa.ListArray:
        """Return each query's ``k`` nearest ``(distance, tx_id)`` pairs. Those beyond its radius may be omitted."""
        distances = np.full((len(queries), k), np.nan)
        ids = np.zeros((len(queries), k), np.int64)
        radii = radii.copy()

        def search_block(block: int, indices: np.ndarray) -> None:
            block_ids, points = self.blocks[block]
            all_distances = np.hstack(
                [
                    distances[indices],
                    np.linalg.norm(queries[indices, None] - points, axis=2),
                ]
            )
            all_ids = np.hstack(
                [
                    ids[indices],
                    np.broadcast_to(block_ids, (len(indices), len(block_ids))),
                ]
            )
            top_k = np.lexsort((all_ids, all_distances))[:, :k]
            distances[indices], ids[indices] = np.take_along_axis(
                all_distances, top_k, 1
            ), np.take_along_axis(all_ids, top_k, 1)
            radii[indices] = np.fmin(radii[indices], distances[indices, -1])

        for block, indices in assign_cells(self.cuts, queries):
            search_block(block, indices)
        for block, indices in find_cells_within_radius(self.cuts, queries, radii):
            search_block(block, indices)
        is_found = ~np.isnan(distances)
        neighbours = pa.StructArray.from_arrays(
            [distances[is_found], ids[is_found]], ["distance", "tx_id"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32), neighbours
        )


def as_points(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_cell_lists(
    assignments: Iterator[tuple[int, np.ndarray]], n_points: int
) -> pa.ListArray:
    """Regroup (cell id, point indices) pairs into one list of cell ids per point."""
    pairs = [
        np.stack([indices, np.full(len(indices), cell_id)])
        for cell_id, indices in assignments
    ]
    indices, cell_ids = np.hstack([np.zeros((2, 0), int), *pairs])
    offsets = np.append(0, np.bincount(indices, minlength=n_points).cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), cell_ids[indices.argsort()].astype(np.int32)
    )
