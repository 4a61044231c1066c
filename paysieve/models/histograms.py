"""Task-side histogram aggregation and split selection for one level of a random forest or boosted tree.

A level has a slot for every possible node. In a level with ``n`` slots, slot ``s`` has children ``s`` and ``s + n``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per block (sized to fit the CPU cache) and nodes per histogram aggregation group.
BLOCK_ROWS = 60_000
GROUP_NODES = 128

# Maximum bin combinations, per node and per tree, for a bundle of features that is counted in a single pass.
NODE_CELLS, TREE_CELLS = 1 << 12, 1 << 14

# Once a forest counts REGROUP_NODES nodes per tree, rows are clustered by similarity: REGROUP_BLOCKS blocks at a
# time are repartitioned into new blocks of at most REGROUP_ROWS rows.
REGROUP_NODES = 2
REGROUP_BLOCKS = 100
REGROUP_ROWS = 120_000

# Up to this row count, one lookup per row and level is cheaper than one bitset per node.
_LOOKUP_ROWS = 12_000

# Residuals (at most 4) are quantized to this unit so that a block's residual sum and row count fit in one double.
RESIDUAL_UNIT, _COUNT_SHIFT = 2.0**-18, 36

BLOCK_SCHEMA = "keys binary, labels binary, cells binary"
COUNT_SCHEMA = "tree bigint, part bigint, slot bigint, histogram binary"
SPLIT_SCHEMA = "tree bigint, part bigint, slot bigint, histogram binary, test bigint, gain double, counts array<bigint>"

# Lookup table from 16 random bits to a row's bootstrap count, which is Poisson-distributed with mean 1.
_BOOTSTRAP_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_OUT_OF_BAG_CUTOFF = int((_BOOTSTRAP_COUNTS == 0).sum())


def _pack_blocks(
    table: pa.Table, edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    keys, labels, *values = (column.to_numpy() for column in table.columns)
    if not (
        np.isin(labels, (0, 1)).all()
        and all(np.isfinite(column).all() for column in values)
    ):
        raise ValueError("Training needs labels of 0 or 1 and finite features")
    cells = np.stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, values)], axis=1
    )
    arrays = {
        "keys": keys.astype(np.uint32),
        "labels": labels.astype(np.uint8),
        "cells": cells,
    }
    for start in range(0, len(table), BLOCK_ROWS):
        yield pa.record_batch(
            {
                name: [array[start : start + BLOCK_ROWS].tobytes()]
                for name, array in arrays.items()
            }
        )


def binned_blocks(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (random key, label, features) and pack them into :data:`BLOCK_SCHEMA` blocks, one byte per feature."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield from _pack_blocks(pa.Table.from_batches(buffer), edges)
            buffer = []
    if buffer:
        yield from _pack_blocks(pa.Table.from_batches(buffer), edges)


def weighted_gini(legitimate: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the total weight, given the weight of each class."""
    return (
        2 * legitimate * frauds / np.maximum(legitimate + frauds, np.finfo(float).tiny)
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checking, which is twice as fast."""
    return values.take(indices, mode="wrap")


def _evaluate_splits(columns: np.ndarray, splits: np.ndarray, bins: int) -> np.ndarray:
    return np.stack(
        [
            np.packbits(columns[split // bins] > split % bins)
            for split in splits.tolist()
        ]
    )


def _slots_from_bitsets(
    split_bitsets: np.ndarray, split_ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the slot each row reaches in one tree, using bitsets for node membership and split outcomes."""
    slots = np.zeros(size, np.uint8)
    node_bitsets = np.empty((len(split_ids), split_bitsets.shape[1]), np.uint8)
    node_bitsets[0], width = 255, 1
    while width < len(split_ids):
        left = node_bitsets[:width]
        right = node_bitsets[width : 2 * width]
        split_bitsets.take(split_ids[width : 2 * width], axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        slots += np.unpackbits(np.bitwise_or.reduce(right), count=size) * np.uint8(
            width
        )
        width *= 2
    return slots


# A subtree whose leaves (``ends``) are the target nodes to route rows to. It is None if there are no leaves, a leaf
# index, or a tuple (feature, threshold, left, right), where rows in bins up to and including the threshold go left.
_Route = tuple | int | None


def _build_route(splits: np.ndarray, is_target: np.ndarray, bins: int) -> _Route:
    """Build the route from a tree's root to the target slots of one level, numbering the leaves in slot order."""
    leaf_ids = count()
    routes = [next(leaf_ids) if is_leaf else None for is_leaf in is_target.tolist()]
    while width := len(routes) // 2:
        nodes = zip(splits[width:].tolist(), routes[:width], routes[width:])
        routes = [
            None if left is right is None else (*divmod(split, bins), left, right)
            for split, left, right in nodes
        ]
    return routes[0]


def _prune_route(route: _Route, lows: list[int], highs: list[int]) -> _Route:
    """Prune the branches that are unreachable for rows within the given bin bounds."""
    while isinstance(route, tuple):
        feature, threshold, left, right = route
        if lows[feature] <= threshold < highs[feature]:
            left = _prune_route(left, lows, highs)
            right = _prune_route(right, lows, highs)
            return None if left is right is None else (feature, threshold, left, right)
        route = right if lows[feature] > threshold else left
    return route


def _route_leaf_bounds(
    route: _Route, lows: list[int], highs: list[int]
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-feature lower and upper bin bounds of each leaf in a route."""
    if isinstance(route, tuple):
        feature, threshold, left, right = route
        yield from _route_leaf_bounds(
            left,
            lows,
            [*highs[:feature], min(highs[feature], threshold), *highs[feature + 1 :]],
        )
        yield from _route_leaf_bounds(
            right,
            [*lows[:feature], max(lows[feature], threshold + 1), *lows[feature + 1 :]],
            highs,
        )
    elif route is not None:
        yield lows, highs


class _Router:
    """Assigns one block's rows to the leaves of routes with up to ``ends`` leaves, caching each split outcome."""

    def __init__(self, columns: np.ndarray, ends: int):
        self.columns, self.outcomes = columns, {}
        self.members = np.empty((ends, math.ceil(columns.shape[1] / 8)), np.uint8)

    def _descend(self, route: tuple, row_bitset: np.ndarray, ends: list[int]) -> None:
        """Append each leaf below a split to ``ends`` and store its subset of ``row_bitset`` in ``members``."""
        feature, threshold, left, right = route
        for child, compare in ((left, np.less_equal), (right, np.greater)):
            if child is None:
                continue
            if (
                split_bitset := self.outcomes.get(
                    cache_key := (feature, threshold, compare)
                )
            ) is None:
                split_bitset = self.outcomes[cache_key] = np.packbits(
                    compare(self.columns[feature], threshold)
                )
            if isinstance(child, tuple):
                self._descend(child, row_bitset & split_bitset, ends)
            else:
                np.bitwise_and(row_bitset, split_bitset, self.members[len(ends)])
                ends.append(child)

    def follow(
        self, route: _Route, is_sampled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sampled rows that reach a leaf of the route, and the leaf index of each."""
        if isinstance(route, int):
            row_indices = is_sampled.nonzero()[0]
            return row_indices, np.full(len(row_indices), route, np.uint16)
        leaf_ids, n_rows = [], len(is_sampled)
        self._descend(route, np.packbits(is_sampled), leaf_ids)
        bitsets = self.members[: len(leaf_ids)]
        positions = np.zeros(n_rows, np.min_scalar_type(len(leaf_ids) - 1))
        for bit in reversed(range((len(leaf_ids) - 1).bit_length())):
            bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
            bitsets[: len(upper)] |= upper
            positions += positions
            positions += np.unpackbits(np.bitwise_or.reduce(upper), count=n_rows)
        row_indices = np.unpackbits(bitsets[0], count=n_rows).view(bool).nonzero()[0]
        return row_indices, _take_unchecked(
            np.array(leaf_ids, np.uint16), _take_unchecked(positions, row_indices)
        )


def _cumulative_bin_counts(cells: np.ndarray, bins: int) -> np.ndarray:
    """Count the rows at or below each bin of each feature, given a bin matrix of shape (rows, features)."""
    return np.stack(
        [np.bincount(column, minlength=bins)[:bins] for column in cells.T]
    ).cumsum(axis=1)


def _build_region_route(
    sample: np.ndarray,
    bounds: np.ndarray,
    max_rows: float,
    bins: int,
    leaf_ids: Iterator[int],
) -> _Route:
    """Build a route that partitions a row sample into regions, each overlapping few of the nodes given by ``bounds``."""
    if len(sample) > max_rows:
        left_rows = _cumulative_bin_counts(sample, bins)
        left_nodes = _cumulative_bin_counts(bounds[:, 0], bins)
        right_nodes = len(bounds) - _cumulative_bin_counts(bounds[:, 1], bins)
        right_rows = len(sample) - left_rows
        costs = np.where(
            np.minimum(left_rows, right_rows) >= max_rows / 4,
            left_rows * left_nodes + right_rows * right_nodes,
            np.inf,
        )
        feature, threshold = divmod(int(costs.argmin()), bins)
        if costs[feature, threshold] < np.inf:
            is_left = sample[:, feature] <= threshold
            child_masks = (is_left, bounds[:, 0, feature] <= threshold), (
                ~is_left,
                bounds[:, 1, feature] > threshold,
            )
            return (
                feature,
                threshold,
                *(
                    _build_region_route(
                        sample[row_mask], bounds[node_mask], max_rows, bins, leaf_ids
                    )
                    for row_mask, node_mask in child_masks
                ),
            )
    return next(leaf_ids)


def _partition_block(block: tuple, route: _Route, ends: int) -> list[tuple]:
    """Split a block into one partition per leaf of the route."""
    _, labels, cells = block
    _, leaf_ids = _Router(cells.T.copy(), ends).follow(
        route, np.ones(len(labels), bool)
    )
    order = leaf_ids.argsort(kind="stable")
    offsets = np.bincount(leaf_ids, minlength=ends).cumsum()[:-1]
    return list(
        zip(
            *(
                np.split(array.take(order, axis=0, mode="wrap"), offsets)
                for array in block
            )
        )
    )


def _repartition_blocks(
    blocks: Iterator[tuple], bounds: np.ndarray, bins: int
) -> Iterator[tuple]:
    """Repartition all rows into new blocks, each overlapping few of the nodes given by ``bounds``."""
    stride = math.ceil(REGROUP_ROWS / 500)
    while buffer := list(islice(blocks, REGROUP_BLOCKS)):
        leaf_ids = count()
        sample = np.concatenate([cells[::stride] for _, _, cells in buffer])
        route, n_leaves = _build_region_route(
            sample, bounds, REGROUP_ROWS / stride, bins, leaf_ids
        ), next(leaf_ids)
        # Release each block once it is partitioned to avoid holding two copies of the rows in memory.
        for chunks in zip(
            *[
                _partition_block(buffer.pop(), route, n_leaves)
                for _ in range(len(buffer))
            ]
        ):
            arrays = [np.concatenate(array_chunks) for array_chunks in zip(*chunks)]
            yield from zip(
                *(
                    np.array_split(array, math.ceil(len(array) / REGROUP_ROWS))
                    for array in arrays
                )
            )


def _unpack_block(block: Sequence[bytes]) -> tuple:
    """Deserialize a :data:`BLOCK_SCHEMA` block into keys, labels and a bin matrix of shape (rows, features)."""
    keys, labels, cells = (np.frombuffer(field, np.uint8) for field in block)
    return keys.view(np.uint32), labels, cells.reshape(len(labels), -1)


def _bundle_features(sizes: Sequence[int], limit: int) -> list[dict[int, int]]:
    """Group features into bundles of at most ``limit`` bin combinations. Each bundle maps feature to number of bins."""
    bundles = []
    for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        candidates = [
            bundle for bundle in bundles if math.prod(bundle.values()) * size <= limit
        ]
        if candidates:
            candidates[-1][feature] = size
        else:
            bundles.append({feature: size})
    return bundles


def _encode_bundle(
    bundle: dict[int, int], labels: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Encode each row's label and its bins for the bundled features as a single integer."""
    codes = labels.astype(np.uint16)
    for feature, size in bundle.items():
        codes *= size
        codes += columns[feature]
    return codes


def _unbundle_histograms(
    bundles: list[dict[int, int]], totals: Sequence[np.ndarray], n_nodes: int, bins: int
) -> np.ndarray:
    """Convert per-bundle totals indexed by (node, code) into histograms indexed by (node, feature, class, bin)."""
    histograms = np.zeros((n_nodes, sum(map(len, bundles)), 2, bins), np.int64)
    for bundle, total in zip(bundles, totals):
        for feature, size in bundle.items():
            total = total.reshape(n_nodes, 2, size, -1)
            histograms[:, feature, :, :size], total = total.sum(axis=3), total.sum(
                axis=2
            )
    return histograms


def _compress_counts(counts: np.ndarray) -> bytes:
    """Downcast and compress the counts, which are mostly small or 0. A one-byte header stores the item size."""
    downcast = np.ascontiguousarray(counts, np.min_scalar_type(int(counts.max())))
    return bytes([downcast.itemsize]) + pa.compress(
        downcast.tobytes(), "zstd", asbytes=True
    )


def _decompress_counts(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data[1:], data[0] * math.prod(shape), "zstd"), f"u{data[0]}"
    ).reshape(shape)


@dataclass(frozen=True)
class Level:
    """The forest level to split next. Every array has one row per tree.

    ``tests`` encodes the existing splits as ``feature * bins + bin``, at index ``n + s`` for slot ``s`` of ``n``. Rows
    in higher bins go right. Slots marked ``is_open`` may split on their ``candidates``. At most one of two siblings is
    marked ``is_counted``; the other's histogram is derived by subtraction from the parent's. Each tree's bootstrap
    sample is determined by its entry in ``multipliers`` and the row keys, so it is recomputed at every level rather
    than stored. ``sizes`` gives the number of ``bins`` each feature uses.
    """

    tests: np.ndarray
    is_open: np.ndarray
    is_counted: np.ndarray
    candidates: np.ndarray
    is_last: bool
    multipliers: np.ndarray | None
    class_weights: tuple[float, float]
    sizes: Sequence[int]
    bins: int

    def _sample(
        self, tree: int, route: _Route, router: _Router, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices, node indices and bootstrap counts of the sampled rows in a tree's counted nodes."""
        if self.multipliers is None:
            row_indices, node_ids = router.follow(route, np.ones(len(keys), bool))
            return row_indices, node_ids, np.ones(len(row_indices), np.uint32)
        hashes = keys * self.multipliers[tree]
        row_indices, node_ids = router.follow(route, hashes >= _OUT_OF_BAG_CUTOFF << 16)
        return (
            row_indices,
            node_ids,
            _take_unchecked(
                _BOOTSTRAP_COUNTS, _take_unchecked(hashes, row_indices) >> 16
            ).astype(np.uint32),
        )

    def count(
        self, batches: Iterator[pa.RecordBatch], trees: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Build histograms of the rows sampled by ``trees``, indexed by (counted node, feature, class, bin).

        Maps :data:`BLOCK_SCHEMA` batches to :data:`COUNT_SCHEMA` batches. Each output row has slot -1 and covers all
        counted children of one group of parent nodes (``part``).
        """
        routes = [
            _build_route(self.tests[tree], self.is_counted[tree], self.bins)
            for tree in trees
        ]
        nodes_per_tree = self.is_counted[trees].sum(axis=1).tolist()
        bundles = _bundle_features(
            self.sizes, min(NODE_CELLS, TREE_CELLS // max(nodes_per_tree))
        )
        cardinalities = [2 * math.prod(bundle.values()) for bundle in bundles]
        totals = [
            [np.zeros(n_nodes * n_codes, np.uint32) for n_codes in cardinalities]
            for n_nodes in nodes_per_tree
        ]
        blocks = (
            _unpack_block([field.as_py() for field in row])
            for batch in batches
            for row in zip(*batch.columns)
        )
        if sum(nodes_per_tree) >= REGROUP_NODES * len(trees):
            root_bounds = [0] * len(self.sizes), [self.bins - 1] * len(self.sizes)
            bounds = np.array(
                [
                    pair
                    for route in routes
                    for pair in _route_leaf_bounds(route, *root_bounds)
                ],
                np.int16,
            )
            blocks = _repartition_blocks(blocks, bounds, self.bins)
        for keys, labels, cells in blocks:
            columns = cells.T.copy()
            lows = columns.min(axis=1).tolist()
            highs = columns.max(axis=1).tolist()
            router = _Router(columns, max(nodes_per_tree))
            bundle_codes = [
                _encode_bundle(bundle, labels, columns) for bundle in bundles
            ]
            for tree, route, tree_totals in zip(trees, routes, totals):
                if (route := _prune_route(route, lows, highs)) is None:
                    continue
                row_indices, node_ids, bootstrap_counts = self._sample(
                    tree, route, router, keys
                )
                for codes, n_codes, total in zip(
                    bundle_codes, cardinalities, tree_totals
                ):
                    offsets = np.multiply(
                        node_ids,
                        n_codes,
                        dtype=np.uint16 if len(total) < 1 << 16 else np.uint32,
                    )
                    np.add.at(
                        total,
                        (offsets + _take_unchecked(codes, row_indices)).astype(np.intp),
                        bootstrap_counts,
                    )
        for tree, n_nodes, tree_totals in zip(trees.tolist(), nodes_per_tree, totals):
            counts = _unbundle_histograms(bundles, tree_totals, n_nodes, self.bins)
            group_ids = (
                self._parents(np.flatnonzero(self.is_counted[tree])) // GROUP_NODES
            )
            for group_id in np.unique(group_ids).tolist():
                histogram = _compress_counts(counts[group_ids == group_id])
                yield pa.record_batch(
                    {
                        "tree": [tree],
                        "part": [group_id],
                        "slot": [-1],
                        "histogram": [histogram],
                    }
                )

    def _parents(self, slots: np.ndarray) -> np.ndarray:
        return slots % max(1, self.is_open.shape[1] // 2)

    def _histograms(self, tree: int, group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the open child slots of one group of parent nodes, and their merged histograms."""
        slots, n_parents = (
            np.flatnonzero(self.is_counted[tree]),
            self.is_open.shape[1] // 2,
        )
        slots = slots[self._parents(slots) // GROUP_NODES == group["part"][0].as_py()]
        counts = np.zeros((len(slots), len(self.sizes), 2, self.bins), np.int64)
        counts_by_parent = {}
        for slot, histogram in zip(group["slot"].to_pylist(), group["histogram"]):
            if slot < 0:
                counts += _decompress_counts(histogram.as_py(), counts.shape)
            else:
                counts_by_parent[slot] = _decompress_counts(
                    histogram.as_py(), counts.shape[1:]
                )
        if n_parents:
            parent_counts = np.array(
                [counts_by_parent[slot] for slot in self._parents(slots).tolist()],
                np.int64,
            )
            slots, counts = np.append(slots, slots ^ n_parents), np.concatenate(
                [counts, parent_counts - counts]
            )
        return slots[self.is_open[tree, slots]], counts[self.is_open[tree, slots]]

    def best_splits(self, group: pa.Table) -> pa.Table:
        """Find each open child's best split from the histograms of a group of parents and their counted children.

        Maps :data:`COUNT_SCHEMA` rows to :data:`SPLIT_SCHEMA` rows. ``counts`` holds the per-class row counts of the
        left side, then the right. A node's ``histogram`` is retained only if one of its children may split.
        """
        tree = group["tree"][0].as_py()
        slots, counts = self._histograms(tree, group)
        node_ids = np.arange(len(slots))
        candidates = self.candidates[tree, slots].astype(np.int64)
        left = (
            counts[node_ids[:, None], candidates].transpose(2, 0, 1, 3).cumsum(axis=3)
        )
        total = left[..., -1:]
        right = total - left
        weights = np.reshape(self.class_weights, (2, 1, 1, 1))
        impurity_decrease = (
            weighted_gini(*total * weights)
            - weighted_gini(*left * weights)
            - weighted_gini(*right * weights)
        )
        gains = impurity_decrease / (total * weights).sum(axis=0)
        best_candidate, threshold = np.divmod(
            gains.reshape(len(slots), -1).argmax(axis=1), self.bins
        )
        best = node_ids, best_candidate, threshold
        left, right = left[:, *best], right[:, *best]
        needs_histogram = (
            (gains[best] > 0)
            & (left.all(axis=0) | right.all(axis=0))
            & (not self.is_last)
        )
        histograms = [
            _compress_counts(node_counts) if is_needed else None
            for node_counts, is_needed in zip(counts, needs_histogram)
        ]
        return pa.table(
            {
                "tree": np.full(len(slots), tree),
                "part": slots // GROUP_NODES,
                "slot": slots,
                "histogram": pa.array(histograms, pa.binary()),
                "test": candidates[node_ids, best_candidate] * self.bins + threshold,
                "gain": gains[best],
                "counts": np.concatenate([left, right]).T.tolist(),
            }
        )


def equal_features(block: Sequence[bytes]) -> np.ndarray:
    """Return a boolean matrix of the feature pairs with identical bins in every row of a :data:`BLOCK_SCHEMA` block."""
    seen = {}
    group_ids = np.array(
        [
            seen.setdefault(column.tobytes(), len(seen))
            for column in _unpack_block(block)[2].T
        ]
    )
    return group_ids[:, None] == group_ids


def unscored(block: Sequence[bytes], features: np.ndarray, models: int) -> tuple:
    """Unpack a :data:`BLOCK_SCHEMA` block for boosting: keys, labels, (features, rows) bins and zero margins per model."""
    keys, labels, cells = _unpack_block(block)
    return (
        keys,
        labels,
        np.ascontiguousarray(cells.T[features]),
        *np.zeros((models, len(labels))),
    )


def _traverse_tree(columns: np.ndarray, splits: np.ndarray, bins: int) -> np.ndarray:
    if (n_rows := columns.shape[1]) > _LOOKUP_ROWS:
        unique_splits, split_ids = np.unique(splits, return_inverse=True)
        return _slots_from_bitsets(
            _evaluate_splits(columns, unique_splits, bins), split_ids, n_rows
        )
    offsets = splits // bins * n_rows
    thresholds = (splits % bins).astype(np.uint8)
    row_indices = np.arange(n_rows)
    slots = np.zeros(n_rows, np.uint8)
    width = 1
    while width < len(splits):
        node_ids = slots.astype(np.intp)
        goes_right = _take_unchecked(
            columns, _take_unchecked(offsets[width:], node_ids) + row_indices
        ) > _take_unchecked(thresholds[width:], node_ids)
        slots += goes_right.view(np.uint8) * np.uint8(width)
        width *= 2
    return slots


# Boosted trees as (splits, leaf values) pairs, with one margin increment per slot of the last level.
_TreeUpdates = Sequence[tuple[np.ndarray, np.ndarray]]


def _add_tree_outputs(
    margins: np.ndarray, trees: _TreeUpdates, columns: np.ndarray, bins: int
) -> np.ndarray:
    return sum(
        (
            _take_unchecked(leaf_values, _traverse_tree(columns, splits, bins))
            for splits, leaf_values in trees
        ),
        margins,
    )


def scored(block: tuple, trees: Sequence[_TreeUpdates], bins: int) -> tuple:
    """Return the block with the outputs of each model's new ``trees`` added to that model's margins."""
    keys, labels, columns, *margins = block
    return (
        keys,
        labels,
        columns,
        *(_add_tree_outputs(*pair, columns, bins) for pair in zip(margins, trees)),
    )


@dataclass(frozen=True)
class BoostingLevel:
    """One level of a boosted tree. Residuals are aggregated for the slots marked ``is_summed``.

    The tree subsamples a fraction ``share`` of the rows, determined by ``multiplier``. The first tree is fitted to the
    labels, encoded as -1 and 1, and later trees to the log loss gradient. ``recent`` holds the trees not yet included
    in the blocks' margins. ``sizes`` gives the number of ``bins`` each feature uses, and ``model`` is the index of
    this model's margins within a block.
    """

    tests: np.ndarray
    is_summed: np.ndarray
    recent: _TreeUpdates
    is_first: bool
    multiplier: np.uint32
    share: float
    sizes: Sequence[int]
    bins: int
    model: int = 0

    def _amounts(self, block: tuple) -> np.ndarray:
        """Return each row's packed histogram weight: a count of 1 in the high bits plus its quantized absolute residual."""
        _, labels, columns, margins = block
        margins = _add_tree_outputs(margins, self.recent, columns, self.bins)
        residuals = (
            np.ones(len(labels))
            if self.is_first
            else 2 - 2 * np.tanh((2.0 * labels - 1) * margins)
        )
        return np.rint(residuals / RESIDUAL_UNIT) + 2**_COUNT_SHIFT

    @cached_property
    def _layout(self) -> tuple[_Route, int, list[dict[int, int]], list[int]]:
        """The route to the aggregated nodes, the node count, the feature bundles and the number of codes per bundle."""
        # Each block allocates new histograms, so below the root, where it has few rows, bundle only low-cardinality features.
        bundles = _bundle_features(
            self.sizes, NODE_CELLS if len(self.tests) == 1 else 2 * self.bins
        )
        cardinalities = [2 * math.prod(bundle.values()) for bundle in bundles]
        return (
            _build_route(self.tests, self.is_summed, self.bins),
            int(self.is_summed.sum()),
            bundles,
            cardinalities,
        )

    def _root_sums(self, block: tuple, is_sampled: np.ndarray) -> list[np.ndarray]:
        """Build the root histograms. Most rows are sampled, so zero-weighting the rest is cheaper than filtering."""
        _, _, bundles, cardinalities = self._layout
        (_, labels, columns, _), weights = block, self._amounts(block) * is_sampled
        return [
            np.bincount(_encode_bundle(bundle, labels, columns), weights, n_codes)
            for bundle, n_codes in zip(bundles, cardinalities)
        ]

    def _node_sums(self, block: tuple, is_sampled: np.ndarray) -> list[np.ndarray]:
        route, n_nodes, bundles, cardinalities = self._layout
        row_indices, node_ids = _Router(block[2], n_nodes).follow(route, is_sampled)
        labels, columns, margins = (
            array.take(row_indices, axis=-1, mode="wrap") for array in block[1:]
        )
        weights = self._amounts((None, labels, columns, margins))
        node_ids = node_ids.astype(np.min_scalar_type(n_nodes * max(cardinalities)))
        return [
            np.bincount(
                node_ids * n_codes + _encode_bundle(bundle, labels, columns),
                weights,
                n_nodes * n_codes,
            )
            for bundle, n_codes in zip(bundles, cardinalities)
        ]

    def _add_block(self, block: tuple, totals: list) -> None:
        keys, labels, columns, *margins = block
        model_block = keys, labels, columns, margins[self.model]
        is_sampled = keys * self.multiplier <= math.ceil(self.share * 2**32) - 1
        bundle_sums = (
            self._root_sums(model_block, is_sampled)
            if len(self.tests) == 1
            else self._node_sums(model_block, is_sampled)
        )
        packed_sums = np.concatenate(bundle_sums, dtype=np.int64, casting="unsafe")
        totals[0] += packed_sums >> _COUNT_SHIFT
        totals[1] += packed_sums & 2**_COUNT_SHIFT - 1

    def _by_feature(self, totals: list) -> np.ndarray:
        (_, n_nodes, bundles, cardinalities), n_parents = self._layout, max(
            1, len(self.tests) // 2
        )
        result = np.zeros((2, n_parents, len(self.sizes), 2, self.bins), np.int64)
        for histograms, total in zip(result, totals):
            bundle_sums = np.split(
                np.broadcast_to(total, n_nodes * sum(cardinalities)),
                n_nodes * np.cumsum(cardinalities[:-1], dtype=int),
            )
            histograms[np.flatnonzero(self.is_summed) % n_parents] = (
                _unbundle_histograms(bundles, bundle_sums, n_nodes, self.bins)
            )
        return result.swapaxes(2, 3)

    def add_up(
        self, blocks: Iterator[tuple], other_levels: Sequence[BoostingLevel] = ()
    ) -> list[np.ndarray]:
        """Aggregate row counts and absolute residuals, each indexed by (parent slot, class, feature, bin).

        Returns this level's result first, followed by those of ``other_levels``, which are computed in the same pass.
        """
        accumulators = [(level, [0, 0]) for level in (self, *other_levels)]
        for block in blocks:
            for level, totals in accumulators:
                level._add_block(block, totals)
        return [level._by_feature(totals) for level, totals in accumulators]
