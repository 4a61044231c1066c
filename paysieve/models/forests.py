"""Random forest training for large datasets, using one aggregation per level across all trees.

MLlib stores every row's bootstrap count for every tree, 800 bytes per row for 200 trees. Here they are never stored.
Every tree samples from all rows and follows MLlib's rules, and the result is an MLlib model. Histograms are computed
only for the smaller of two siblings; the other is derived by subtraction from the parent histogram, which is kept in a
scratch table. Counts are integers and sampling is determined by the row key, so the forest does not depend on how the
rows are partitioned.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from paysieve.models.growing import BinnedRows, Nodes, to_mllib_model
from paysieve.models.histograms import COUNT_SCHEMA, SPLIT_SCHEMA, Level, weighted_gini
from paysieve.runtime import get_parallelism, pin

# Node arrays reserve a slot for every possible node, which limits the depth.
MAX_FOREST_DEPTH = 11

# Approximate number of rows and maximum number of trees per histogram task.
TASK_ROWS, TASK_TREES = 4_000_000, 70


def _best_splits(blocks: DataFrame, level: Level, above: DataFrame | None) -> DataFrame:
    """Find the best split for each open node, given the previous level's splits in ``above``.

    The work is partitioned across tasks by both rows and trees.
    """
    active_trees = np.flatnonzero(level.is_open.any(axis=1))
    n_partitions = blocks.rdd.getNumPartitions()
    parallelism = get_parallelism(blocks.sparkSession)
    # Use enough tree batches to keep all cores busy, even in the last wave of tasks.
    n_waves = math.ceil(
        n_partitions * math.ceil(len(active_trees) / TASK_TREES) / parallelism
    )
    tree_batches = np.array_split(
        active_trees, min(len(active_trees), n_waves * parallelism // n_partitions)
    )
    counts_df = reduce(
        DataFrame.union,
        (
            blocks.mapInArrow(partial(level.count, trees=batch), COUNT_SCHEMA)
            for batch in tree_batches
        ),
    )
    if above is not None:
        counts_df = counts_df.union(
            above.filter("histogram IS NOT NULL").select(*counts_df.columns)
        )
    # Repartition explicitly: compressed counts look small, so Spark would coalesce them into a few tasks.
    grouped_counts = counts_df.repartition(parallelism, "tree", "part").groupBy(
        "tree", "part"
    )
    return pin(
        grouped_counts.applyInArrow(
            lambda group: level.best_splits(group), SPLIT_SCHEMA
        )
    )


def _smaller_sibling_mask(sizes: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """Return a mask selecting the smaller node of each sibling pair that has at least one open node."""
    is_left_smaller = np.less_equal(*np.hsplit(sizes, 2))
    return np.hstack([is_left_smaller, ~is_left_smaller]) & np.tile(
        np.logical_or(*np.hsplit(is_open, 2)), 2
    )


def _prune(gains: np.ndarray, predictions: np.ndarray) -> None:
    """Merge sibling leaves that predict the same class, as MLlib does, by zeroing their parent's gain in place."""
    width = gains.shape[1] // 4
    while width:
        parent, left, right = np.arange(width, 4 * width).reshape(3, -1)
        gains[:, parent] *= (
            (gains[:, left] > 0)
            | (gains[:, right] > 0)
            | (predictions[:, left] != predictions[:, right])
        )
        width //= 2


def grow_forest(
    forest: RandomForestClassifier, data: BinnedRows
) -> RandomForestClassificationModel:
    """Fit ``forest`` using Gini impurity, with sqrt(n_features) candidate features at each node."""
    n_trees, (n_features, n_bins) = forest.getNumTrees(), data.edges.shape
    shape = (n_trees, 2 << forest.getMaxDepth())
    rng = np.random.default_rng(forest.getSeed() % 2**64)
    split_tests = np.full(shape, n_bins - 1, np.int32)
    gains = np.zeros(shape)
    counts = np.zeros((*shape, 2), np.int64)
    multipliers = (
        rng.integers(1 << 32, size=n_trees, dtype=np.uint32) | 1
        if forest.getBootstrap()
        else None
    )
    # Keep at least two partitions, since Spark may run a union of single partitions as one task.
    blocks = data.blocks.coalesce(max(2, math.ceil(data.n_rows / TASK_ROWS)))

    shared_args = multipliers, data.class_weights, data.sizes, n_bins
    is_open = is_counted = np.ones((n_trees, 1), bool)
    splits_df = None
    while (width := is_open.shape[1]) < 1 << forest.getMaxDepth() and is_open.any():
        shuffled_features = (
            rng.random((n_trees, width, n_features))
            .argsort()
            .astype(np.min_scalar_type(n_features))
        )
        candidates = shuffled_features[..., : math.ceil(math.sqrt(n_features))]
        is_last_level = 2 * width == 1 << forest.getMaxDepth()
        level = Level(
            split_tests[:, :width],
            is_open,
            is_counted,
            candidates,
            is_last_level,
            *shared_args,
        )
        splits_df = _best_splits(blocks, level, splits_df)
        splits = splits_df.drop("histogram").toArrow()
        tree, slot, split_test, gain = (
            splits[name].to_numpy() for name in ("tree", "slot", "test", "gain")
        )
        split_counts = (
            splits["counts"].combine_chunks().flatten().to_numpy().reshape(-1, 2, 2)
        )
        counts[tree, width + slot] = split_counts.sum(axis=1)
        tree, slot, split_test, gain, split_counts = (
            values[gain > 0] for values in (tree, slot, split_test, gain, split_counts)
        )
        split_tests[tree, width + slot], gains[tree, width + slot] = split_test, gain
        counts[tree, 2 * width + slot], counts[tree, 3 * width + slot] = (
            split_counts[:, 0],
            split_counts[:, 1],
        )
        child_counts = counts[:, 2 * width : 4 * width]
        is_open = child_counts.all(axis=2)
        is_counted = _smaller_sibling_mask(child_counts.sum(axis=2), is_open)

    weighted_counts = counts * data.class_weights
    covers = weighted_counts.sum(axis=2).clip(np.finfo(float).tiny)
    predictions = weighted_counts.argmax(axis=2)
    impurities = weighted_gini(*weighted_counts.T).T / covers
    _prune(gains, predictions)
    nodes = Nodes(
        split_tests,
        gains,
        counts.sum(axis=2),
        predictions,
        impurities,
        weighted_counts,
        covers,
        weighted_counts[..., 1] / covers,
    )
    model_classes = RandomForestClassificationModel, DecisionTreeClassificationModel
    return to_mllib_model(data, nodes, [1.0] * n_trees, forest, *model_classes)
