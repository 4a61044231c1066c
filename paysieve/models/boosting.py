"""Gradient boosting for large datasets, using histograms aggregated over cached blocks of binned rows.

Trees follow MLlib's rules, and the result is an MLlib model. Only the smaller of two siblings is aggregated; the
other is derived from their parent by histogram subtraction. Sums are integers and sampling is determined by each
row's key, so the model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Generator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.random import Generator as Draws
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F

from paysieve.models.growing import BinnedRows, Nodes, to_mllib_model
from paysieve.models.histograms import (
    BLOCK_ROWS,
    RESIDUAL_UNIT,
    BoostingLevel,
    equal_features,
    scored,
    unscored,
)
from paysieve.runtime import get_parallelism

# A leaf's slot index must fit in one byte.
MAX_BOOSTED_DEPTH = 8

# Intervals, in trees, for refreshing the cached margins and for checkpointing them to truncate their lineage.
RESCORE_TREES, LINEAGE_TREES = 4, 100

# Above this many tasks, use treeReduce to pre-aggregate the histograms on the executors.
DIRECT_TASKS = 64

# Smaller gains are rounding noise from nodes whose residuals are all equal.
MIN_GAIN = 1e-24


class _FeatureLayout(NamedTuple):
    """The ``stored`` features and each feature's index among them. Identically binned features share an index."""

    stored: np.ndarray
    places: np.ndarray
    bins: int

    def tests(self, tests: np.ndarray) -> np.ndarray:
        """Remap encoded split tests from original to stored feature indices."""
        return self.places[tests // self.bins] * self.bins + tests % self.bins


def _distinct_columns(blocks: RDD, bins: int) -> _FeatureLayout:
    first_equal_indices = (
        blocks.map(equal_features).reduce(operator.and_).argmax(axis=1)
    )
    return _FeatureLayout(*np.unique(first_equal_indices, return_inverse=True), bins)


def _histograms(
    blocks: RDD, level: BoostingLevel, *beside: BoostingLevel
) -> np.ndarray:
    sums = blocks.mapPartitions(
        lambda partition: [np.stack(level.add_up(partition, beside))]
    )
    return (
        sums.reduce(operator.add)
        if blocks.getNumPartitions() <= DIRECT_TASKS
        else sums.treeReduce(operator.add)
    )


def _mean_residual(stats: np.ndarray) -> np.ndarray:
    """Return the weighted mean residual from (row count, total weight, weighted residual sum) statistics."""
    return stats[2] / stats[1].clip(np.finfo(float).tiny)


def _grow_tree(
    level: Callable,
    weight: float,
    estimator: GBTClassifier,
    data: BinnedRows,
    layout: _FeatureLayout,
    rng: Draws,
) -> Generator[BoostingLevel | Nodes, np.ndarray, None]:
    """Grow one regression tree: yield each level, receive its histograms via ``send``, and finally yield the tree.

    Split gains do not require squared residuals, so node variances are left as NaN.
    """
    (n_features, bins), n_positions = data.edges.shape, 2 << estimator.getMaxDepth()
    n_candidates, (neg_weight, pos_weight) = (
        math.ceil(float(estimator.getFeatureSubsetStrategy()) * n_features),
        data.class_weights,
    )
    tests = np.full(n_positions, bins - 1)
    gains = np.zeros(n_positions)
    node_stats = np.zeros((3, n_positions))
    is_open = is_summed = np.ones(1, bool)
    sums = yield level(layout.tests(tests[:1]), is_summed)
    while (width := len(is_open)) < n_positions // 2:
        if width > 1:
            child_sums = yield level(layout.tests(tests[:width]), is_summed)
            is_left = is_summed[: width // 2, None, None, None]
            sums = np.hstack(
                [
                    np.where(is_left, child_sums, sums - child_sums),
                    np.where(is_left, sums - child_sums, child_sums),
                ]
            )
        counts, class_residuals = (
            sums.cumsum(axis=-1).take(layout.places, axis=-2).swapaxes(1, 2)
        )
        residuals = (
            pos_weight * class_residuals[1] - neg_weight * class_residuals[0]
        ) * RESIDUAL_UNIT
        left = np.stack(
            [
                counts.sum(axis=0),
                neg_weight * counts[0] + pos_weight * counts[1],
                residuals,
            ]
        )
        total = left[..., -1:]
        right = total - left

        is_candidate = is_open[:, None] & (
            rng.random((width, n_features)).argsort() < n_candidates
        )
        is_valid = is_candidate[..., None] & (
            np.minimum(left[0], right[0]) >= estimator.getMinInstancesPerNode()
        )
        scores = np.where(
            is_valid,
            left[1] * right[1] * (_mean_residual(left) - _mean_residual(right)) ** 2,
            0,
        ).reshape(width, -1)
        best_test = scores.argmax(axis=1)
        gain = scores.max(axis=1) / np.where(is_open, total[1, :, 0, 0], 1) ** 2
        is_split, parents = gain > MIN_GAIN, slice(width, 2 * width)
        tests[parents], gains[parents] = np.where(
            is_split, best_test, bins - 1
        ), np.where(is_split, gain, 0)
        # A leaf routes all its rows to the left, so its value propagates to the last level.
        left, right = (
            side.reshape(3, width, -1)[:, np.arange(width), tests[parents]]
            for side in (left, right)
        )
        node_stats[:, width : 4 * width] = np.hstack([total[..., 0, 0], left, right])
        is_open = np.tile(is_split, 2)
        is_summed = is_open & np.append(left[0] <= right[0], left[0] > right[0])
    nans = np.full(n_positions, np.nan)
    means = _mean_residual(node_stats)
    sums = np.stack([*node_stats[1:], nans], axis=1)
    # MLlib's margin is half the log-odds.
    yield Nodes(
        tests,
        gains,
        node_stats[0],
        means,
        nans,
        sums,
        node_stats[1],
        2 * weight * means,
    )


def _grow_trees(blocks: RDD, builders: Sequence[Generator], depth: int) -> list[Nodes]:
    """Grow trees of the same depth together, sharing one pass over the rows per level."""
    steps = [next(builder) for builder in builders]
    for _ in range(depth):
        levels = {level.model: level for level in steps if level.is_summed.any()}
        histograms_by_model = (
            dict(zip(levels, _histograms(blocks, *levels.values()))) if levels else {}
        )
        steps = [
            builder.send(histograms_by_model.get(level.model, 0))
            for builder, level in zip(builders, steps)
        ]
    return steps


def fit_boosted_trees(
    estimators: Sequence[GBTClassifier], data: BinnedRows
) -> list[GBTClassificationModel]:
    """Fit ``estimators`` that differ only in ``minInstancesPerNode``, using log loss.

    ``featureSubsetStrategy`` must be a fraction.
    """
    first_estimator = estimators[0]
    bins = data.edges.shape[1]
    rngs = [
        np.random.default_rng(first_estimator.getSeed() % 2**64) for _ in estimators
    ]
    tree_weights = [1.0] + [first_estimator.getStepSize()] * (
        first_estimator.getMaxIter() - 1
    )
    n_leaves = 1 << first_estimator.getMaxDepth()
    n_partitions = min(
        get_parallelism(data.blocks.sparkSession), math.ceil(data.n_rows / BLOCK_ROWS)
    )
    # Range partitioning spreads the blocks evenly across tasks; hash partitioning does not.
    blocks = data.blocks.repartitionByRange(n_partitions, F.xxhash64("keys")).rdd
    layout = _distinct_columns(blocks, bins)
    blocks = blocks.map(
        partial(unscored, features=layout.stored, models=len(estimators))
    )
    bins_per_feature = np.take(data.sizes, layout.stored).tolist()
    subsampling_rate = first_estimator.getSubsamplingRate()
    cached_rdds, trees_by_round, recent_trees = (
        [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)],
        [],
        [()] * len(estimators),
    )

    def create_tree_builder(model_idx: int, weight: float) -> Generator:
        multiplier = rngs[model_idx].integers(1 << 32, dtype=np.uint32) | 1
        tree_kwargs = {
            "recent": recent_trees[model_idx],
            "is_first": not trees_by_round,
            "multiplier": multiplier,
            "model": model_idx,
        }
        level_factory = partial(
            BoostingLevel,
            share=subsampling_rate,
            sizes=bins_per_feature,
            bins=bins,
            **tree_kwargs,
        )
        return _grow_tree(
            level_factory, weight, estimators[model_idx], data, layout, rngs[model_idx]
        )

    try:
        for weight in tree_weights:
            if len(recent_trees[0]) == RESCORE_TREES:
                blocks, recent_trees = blocks.map(
                    partial(scored, trees=recent_trees, bins=bins)
                ), [()] * len(estimators)
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if len(trees_by_round) % LINEAGE_TREES == 0:
                    blocks.checkpoint()
            builders = [
                create_tree_builder(model_idx, weight)
                for model_idx in range(len(estimators))
            ]
            trees_by_round.append(
                trees := _grow_trees(blocks, builders, first_estimator.getMaxDepth())
            )
            for model_idx, tree in enumerate(trees):
                recent_trees[model_idx] += (
                    (
                        layout.tests(tree.tests[:n_leaves]),
                        weight * tree.predictions[n_leaves:],
                    ),
                )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    model_classes = GBTClassificationModel, DecisionTreeRegressionModel
    nodes_by_model = (
        Nodes(*map(np.stack, zip(*trees))) for trees in zip(*trees_by_round)
    )
    return [
        to_mllib_model(data, nodes, tree_weights, estimator, *model_classes)
        for nodes, estimator in zip(nodes_by_model, estimators)
    ]
