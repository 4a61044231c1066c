"""Vectorized decision tree scoring and SHAP values, computed on executors one batch at a time.

A batch is a matrix of shape (n_features, n_samples), where each sample is a payment.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SHAP values are computed in blocks of about this many (leaf, sample) pairs, to fit in the CPU cache.
_BLOCK_CELLS = 1 << 16

# Minimum samples, maximum distinct splits and maximum depth for bitset scoring, which evaluates each split once for
# all trees and stores a node's samples as a bitset. Outside these limits, every sample traverses every tree.
_BITSET_ROWS = 1_000
_BITSET_TESTS = 4_096
_BITSET_DEPTH = 11


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as flat node arrays. A leaf has feature -1 and is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depths: np.ndarray

    def outputs(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value of each sample."""
        n_samples, (features, thresholds, layouts) = batch.shape[1], self._levels
        if not layouts or n_samples < _BITSET_ROWS:
            yield from self._walked(batch)
            return
        split_bits = np.array(
            [
                np.packbits(batch[feature] > threshold)
                for feature, threshold in zip(features, thresholds)
            ]
        )
        for levels, leaf_values in layouts:
            node_bits = np.full((1, (n_samples + 7) // 8), 255, np.uint8)
            paths = np.zeros(n_samples, np.uint16)
            for positions, split_ids in levels:
                parent_bits = node_bits
                node_bits = np.empty((2 * len(split_ids), node_bits.shape[1]), np.uint8)
                left = parent_bits.take(
                    positions, axis=0, out=node_bits[: len(split_ids)], mode="wrap"
                )
                right = split_bits.take(
                    split_ids, axis=0, out=node_bits[len(split_ids) :], mode="wrap"
                )
                right &= left
                left ^= right
                paths += paths
                paths += np.unpackbits(np.bitwise_or.reduce(right), count=n_samples)
            yield leaf_values.take(paths, mode="wrap")

    @cached_property
    def _levels(self) -> tuple[list, list, list]:
        """The distinct splits' features and thresholds, and each tree's bitset layout; empty outside the bitset limits.

        A layout holds the position and split id of each internal node, level by level, and the leaf values indexed
        by path. A path is encoded as one bit per level.
        """
        is_split = self.feature >= 0
        split_ids = np.zeros(len(self.feature), np.intp)
        thresholds, ranks = np.unique(self.threshold[is_split], return_inverse=True)
        splits, split_ids[is_split] = np.unique(
            self.feature[is_split] * len(thresholds) + ranks, return_inverse=True
        )
        if not 0 < len(splits) <= _BITSET_TESTS or self.depths.max() > _BITSET_DEPTH:
            return [], [], []
        layouts = []
        for root, depth in zip(self.roots, self.depths):
            levels = []
            nodes = np.array([root])
            path_ends = np.array([root])
            for _ in range(depth):
                positions = np.flatnonzero(is_split[nodes])
                levels.append((positions, split_ids[nodes[positions]]))
                nodes = self.children[nodes[positions]].T.ravel()
                path_ends = self.children[path_ends].ravel()
            layouts.append((levels, self.value[path_ends]))
        return (
            (splits // len(thresholds)).tolist(),
            thresholds[splits % len(thresholds)].tolist(),
            layouts,
        )

    def _walked(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        n_samples = batch.shape[1]
        flat_batch = batch.ravel()
        sample_indices = np.arange(n_samples)
        feature_offsets = np.maximum(self.feature, 0) * n_samples
        children = self.children.ravel()
        for root, depth in zip(self.roots, self.depths):
            node = np.full(n_samples, root)
            for _ in range(depth):
                goes_right = flat_batch.take(
                    feature_offsets.take(node) + sample_indices
                ) > self.threshold.take(node)
                node = children.take(2 * node + goes_right)
            yield self.value.take(node)


@dataclass(frozen=True)
class LeafGroup:
    """Leaves whose paths split on the same ``features``. Matrices have shape (n_leaves, n_features).

    A sample satisfies a path's splits on a feature if its value is between ``lower`` and ``upper``, inclusive.
    ``share`` is the fraction of the training weight that satisfies them.
    """

    features: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray
    value: np.ndarray

    @cached_property
    def _quadrature(self) -> list[tuple[float, float]]:
        """Gauss-Legendre points and weights on [0, 1], exact for a product over all features but one."""
        points, weights = np.polynomial.legendre.leggauss((len(self.features) + 1) // 2)
        return list(zip((points + 1) / 2, weights / 2))

    def shapley(self, leaves: slice, in_bounds: np.ndarray) -> np.ndarray:
        """Return exact Shapley values for the selected leaves, with shape (n_leaves, n_samples, n_features).

        A leaf's weight is a product of one factor per feature: the ``in_bounds`` indicator if the feature is known,
        otherwise its share. The Shapley value of such a product is the integral of a polynomial (Owen, 1972).
        """
        share = self.share[leaves, None, :]
        delta = in_bounds - share
        integral = np.zeros(delta.shape)
        for point, weight in self._quadrature:
            factors = share + point * delta
            integral += weight * factors.prod(axis=2, keepdims=True) / factors
        return self.value[leaves, None, None] * delta * integral

    def explain(self, leaves: slice, values: np.ndarray) -> np.ndarray:
        """Sum the selected leaves' contributions to each sample's Shapley values, given its feature ``values``.

        A leaf's contribution depends only on which features are in bounds. When there are fewer such
        bit patterns than samples, each pattern is computed once and stored in a lookup table.
        """
        n_features, n_samples = values.shape
        in_bounds = (values >= self.lower[leaves, :, None]) & (
            values <= self.upper[leaves, :, None]
        )
        if 2**n_features >= n_samples:
            return self.shapley(leaves, in_bounds.transpose(0, 2, 1)).sum(axis=0)
        lookup = self.shapley(
            leaves, (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1
        )
        pattern = np.zeros(
            (len(lookup), n_samples), np.min_scalar_type(2**n_features - 1)
        )
        for bit in reversed(range(n_features)):
            pattern += pattern
            pattern += in_bounds[:, bit].view(np.uint8)
        leaf_offsets = np.arange(len(lookup))[:, None] << n_features
        return (
            lookup.reshape(-1, n_features)
            .take(leaf_offsets + pattern, axis=0)
            .sum(axis=0)
        )


def build_leaf_groups(trees: Trees, n_features: int) -> list[LeafGroup]:
    """Reduce each root-to-leaf path to one interval and share per feature, and group leaves by feature set."""
    shape = (len(trees.feature), n_features)
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    share = np.ones(shape)
    used = np.zeros(shape, bool)
    nodes = trees.roots
    while len(nodes := nodes[trees.feature[nodes] >= 0]):
        feature = trees.feature[nodes]
        threshold = trees.threshold[nodes]
        left, right = trees.children[nodes].T
        for child in (left, right):
            for path_state in (lower, upper, share, used):
                path_state[child] = path_state[nodes]
            share[child, feature] *= trees.cover[child] / trees.cover[nodes]
            used[child, feature] = True
        upper[left, feature] = np.minimum(upper[left, feature], threshold)
        lower[right, feature] = np.maximum(
            lower[right, feature], np.nextafter(threshold, np.inf)
        )
        nodes = np.concatenate([left, right])

    leaves = np.flatnonzero(trees.feature < 0)
    feature_sets, group_ids = np.unique(used[leaves], axis=0, return_inverse=True)
    groups = []
    for group_id, feature_set in enumerate(feature_sets):
        group_leaves = leaves[group_ids.ravel() == group_id]
        features = np.flatnonzero(feature_set)
        indices = np.ix_(group_leaves, features)
        groups.append(
            LeafGroup(
                features,
                lower[indices],
                upper[indices],
                share[indices],
                trees.value[group_leaves],
            )
        )
    return groups


def shapley_values(groups: list[LeafGroup], batch: np.ndarray) -> np.ndarray:
    """Return path-dependent Shapley values (Lundberg et al., 2018) summed over trees, as (n_samples, n_features)."""
    n_samples = batch.shape[1]
    result = np.zeros((n_samples, len(batch)))
    step = max(1, _BLOCK_CELLS // n_samples)
    for group in groups:
        if len(group.features):
            values, starts = batch[group.features], range(0, len(group.value), step)
            result[:, group.features] += sum(
                group.explain(slice(start, start + step), values) for start in starts
            )
    return result


def log_losses(wrong_class_logits: np.ndarray) -> np.ndarray:
    """Compute log losses from the log-odds of the wrong class. Avoids ``np.logaddexp``, which uses a scalar loop."""
    return np.maximum(wrong_class_logits, 0) + np.log1p(
        np.exp(-np.abs(wrong_class_logits))
    )


def as_batch(columns) -> np.ndarray:
    """Stack Arrow columns of doubles into a batch matrix."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
