"""Tests for random forests trained on packed rows: parity with MLlib and independence from partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from paysieve.models import forests, histograms
from paysieve.models.forests import grow_forest
from paysieve.models.growing import bin_rows
from paysieve.models.training import RandomForest, fit, predict
from paysieve.runtime import create_small_dataframe

SIZE, FEATURES = 4000, ["a", "b", "c"]


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(40, size=SIZE)
    b = rng.integers(25, size=SIZE)
    c = rng.normal(size=SIZE)
    labels = rng.random(SIZE) < 0.05 + 0.5 * (a > 30) + 0.3 * (b % 9 < 3)
    values = zip(
        range(SIZE), a.tolist(), b.tolist(), c.tolist(), labels.astype(int).tolist()
    )
    return create_small_dataframe(
        spark, values, "tx_id bigint, a int, b int, c double, tx_fraud int"
    )


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr("paysieve.models.training.MLLIB_FOREST_ROWS", 0)


def test_tree_matches_mllib_without_bootstrap(rows):
    forest = RandomForest(trees=1, depth=5).estimator(SIZE).setBootstrap(False)
    weight = F.expr("1 + 2.5D * tx_fraud")
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(rows)
    expected = forest.fit(assembled_df.withColumn("weight", weight)).trees[0]
    actual = grow_forest(
        forest, bin_rows(rows, SIZE, ["a", "b"], 64, F.xxhash64("tx_id"), weight)
    ).trees[0]

    assert (actual.numNodes, actual.depth) == (expected.numNodes, expected.depth)
    assert np.allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        rtol=0,
        atol=1e-12,
    )
    scores = (
        [row.probability[1] for row in tree.transform(assembled_df).collect()]
        for tree in (actual, expected)
    )
    assert np.allclose(*scores, rtol=0, atol=1e-12)


def test_forest_bypasses_mllib_fit_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib was given the rows"),
    )
    large_df = spark.range(150_000, numPartitions=2).selectExpr(
        "id AS tx_id", "id % 50 AS a", "int(a > 46) AS tx_fraud"
    )
    scored_df = predict(
        fit(RandomForest(trees=3, depth=3), large_df, ["a"]).pipeline, large_df
    )
    assert scored_df.filter("p = tx_fraud").count() == 150_000


def test_forest_is_independent_of_partitioning(rows, as_if_many, monkeypatch):
    def fit_and_score(num_partitions):
        monkeypatch.setattr("paysieve.models.forests.TASK_ROWS", SIZE // num_partitions)
        monkeypatch.setattr("paysieve.models.forests.TASK_TREES", num_partitions)
        monkeypatch.setattr(
            "paysieve.models.histograms.BLOCK_ROWS", 111 * num_partitions
        )
        monkeypatch.setattr("paysieve.models.histograms.GROUP_NODES", num_partitions)
        return predict(
            fit(
                RandomForest(trees=4, depth=3),
                rows.repartition(num_partitions),
                FEATURES,
            ).pipeline,
            rows,
        ).collect()

    assert fit_and_score(2) == fit_and_score(5)


def test_forest_without_splits_predicts_weighted_class_prior(rows, as_if_many):
    constant_df = rows.withColumn("a", F.lit(1))
    ((p,),) = (
        predict(fit(RandomForest(trees=5), constant_df, ["a"]).pipeline, constant_df)
        .select("p")
        .distinct()
        .collect()
    )
    assert p == pytest.approx(0.5, abs=0.02)


def test_deep_tree_leaf_probabilities_match_observed_fraud_rates(rows):
    forest = RandomForest(trees=1).estimator(SIZE).setBootstrap(False)
    (tree,) = grow_forest(
        forest, bin_rows(rows, SIZE, FEATURES, 64, F.xxhash64("tx_id"), F.lit(1))
    ).trees
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows
    )
    scored_df = tree.setLeafCol("leaf").transform(assembled_df)
    leaves = (
        scored_df.groupBy("leaf", "probability")
        .agg(F.avg("tx_fraud").alias("share"))
        .collect()
    )
    assert tree.depth == 10
    assert [leaf.probability[1] for leaf in leaves] == pytest.approx(
        [leaf.share for leaf in leaves], abs=1e-12
    )


def test_builds_histogram_only_for_smaller_sibling_below_root(rows, monkeypatch):
    recorded_sizes = []
    best_splits = forests._best_splits

    def spy_best_splits(blocks, level, parents_df):
        if parents_df is not None:
            is_counted = level.is_counted[0].reshape(2, -1)
            for node in parents_df.filter("histogram IS NOT NULL").collect():
                sizes = np.reshape(node.counts, (2, 2)).sum(axis=1)
                recorded_sizes.append(
                    (sizes[is_counted[:, node.slot]].tolist(), sizes.min())
                )
        return best_splits(blocks, level, parents_df)

    monkeypatch.setattr(forests, "_best_splits", spy_best_splits)
    binned_data = bin_rows(rows, SIZE, FEATURES, 64, F.xxhash64("tx_id"), F.lit(1))
    grow_forest(RandomForest(trees=1, depth=3).estimator(SIZE), binned_data)
    assert [sizes == [min_size] for sizes, min_size in recorded_sizes] == [True] * 3


@pytest.mark.parametrize("equal_rows", [0, SIZE // 3])
def test_regrouping_preserves_counts_and_skips_unreachable_splits(
    monkeypatch, equal_rows
):
    rng = np.random.default_rng(2)
    bins = 64
    width = 256
    values = rng.integers(bins, size=(3, SIZE))
    values[:, :equal_rows] = 7
    batch = pa.record_batch(
        [rng.integers(1 << 32, size=SIZE), rng.integers(2, size=SIZE), *values],
        list("klabc"),
    )
    blocks = list(histograms.binned_blocks([batch], [np.arange(bins - 1) + 0.5] * 3))
    splits = rng.integers(3 * bins, size=(1, width))
    is_counted = np.arange(width)[None] < width // 2
    constants = np.array([12345], np.uint32), (1.0, 1.0), [bins] * 3, bins
    level = histograms.Level(splits, is_counted, is_counted, None, True, *constants)
    split_evaluations = []
    follow = histograms._Router.follow

    def spy_follow(router, *args):
        result = follow(router, *args)
        split_evaluations.append(len(router.outcomes) * router.columns.shape[1])
        return result

    def compute_counts_and_cost(regroup_nodes):
        split_evaluations.clear()
        monkeypatch.setattr(histograms, "REGROUP_NODES", regroup_nodes)
        return list(level.count(blocks, np.arange(1))), sum(split_evaluations)

    monkeypatch.setattr(histograms._Router, "follow", spy_follow)
    monkeypatch.setattr(histograms, "REGROUP_ROWS", 200)
    (expected, baseline_cost), (actual, regrouped_cost) = compute_counts_and_cost(
        width
    ), compute_counts_and_cost(1)
    assert actual == expected
    assert regrouped_cost < baseline_cost / 2
