"""Tests for boosting on packed rows: parity with MLlib and independence from partitioning."""

import numpy as np
import pytest

from paysieve.models import boosting
from paysieve.models.histograms import RESIDUAL_UNIT, BoostingLevel
from paysieve.models.training import BoostedTrees, fit, predict

FEATURES = ["a", "b"]


def make_noisy_df(spark, num_rows):
    label = "int(pmod(hash(id, 3), 100) < 5 + 50 * int(a > 30) + 30 * int(b % 9 < 3)) AS tx_fraud"
    features = "pmod(hash(id, 1), 40) AS a", "pmod(hash(id, 2), 25) AS b"
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS tx_id", *features, label
    )


def collect_scores(pipeline, df):
    return [row.p for row in predict(pipeline, df).collect()]


def test_boosting_matches_mllib_without_subsampling(spark, monkeypatch):
    # With fewer rows some splits tie exactly, and rounding decides which one MLlib selects.
    df = make_noisy_df(spark, 60_000)
    learner = BoostedTrees(trees=6, row_share=1.0, feature_share=1.0)
    expected = fit(learner, df, FEATURES).pipeline
    monkeypatch.setattr("paysieve.models.training.MLLIB_BOOSTED_ROWS", 0)
    monkeypatch.setattr("paysieve.models.boosting.LINEAGE_TREES", 4)
    actual = fit(learner, df, FEATURES).pipeline
    assert actual.stages[1].totalNumNodes == expected.stages[1].totalNumNodes
    assert np.allclose(
        collect_scores(actual, df), collect_scores(expected, df), rtol=0, atol=1e-6
    )


def test_boosting_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("paysieve.models.training.MLLIB_BOOSTED_ROWS", 0)
    df = make_noisy_df(spark, 4000)
    learner = BoostedTrees(trees=3, depth=3)
    expected = collect_scores(fit(learner, df, FEATURES).pipeline, df)
    monkeypatch.setattr("paysieve.models.histograms.BLOCK_ROWS", 37)
    for name in ("BLOCK_ROWS", "RESCORE_TREES", "DIRECT_TASKS"):
        monkeypatch.setattr(f"paysieve.models.boosting.{name}", 1)
    assert (
        collect_scores(fit(learner, df.repartition(5), FEATURES).pipeline, df)
        == expected
    )


@pytest.mark.parametrize("size", [301, 20_001])
@pytest.mark.parametrize(("is_summed", "passes"), [([True], 2), ([False, True], 3)])
def test_computes_per_feature_histograms_in_shared_passes(
    monkeypatch, size, is_summed, passes
):
    rng = np.random.default_rng(size)
    bin_counts = [64, 2, 64, 7]
    splits = np.array([63, 20])
    outputs = np.array([-0.5, 1])
    labels, *columns = (
        rng.integers(bins, size=size, dtype=np.uint8) for bins in (2, *bin_counts)
    )
    keys = rng.integers(1 << 32, size=size, dtype=np.uint32)
    margins = rng.normal(size=size)
    branches = (columns[0] > 20).astype(int)
    is_included = (keys < 1 << 31) & np.take(is_summed, branches, mode="clip")
    residuals = np.rint(
        (2 - 2 * np.tanh((2.0 * labels - 1) * (margins + outputs[branches])))
        / RESIDUAL_UNIT
    )
    expected = np.zeros((2, 1, 2, len(bin_counts), 64))
    for feature, column in enumerate(columns):
        for histogram, weights in zip(expected, (is_included, residuals * is_included)):
            np.add.at(histogram, (0, labels, feature, column), weights)

    calls, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    nodes = splits[: len(is_summed)], np.array(is_summed)
    level = BoostingLevel(
        *nodes, [(splits, outputs)], False, np.uint32(1), 0.5, bin_counts, 64
    )
    (actual,) = level.add_up([(keys, labels, np.stack(columns), margins)])
    assert np.array_equal(actual, expected)
    assert len(calls) == passes


@pytest.fixture
def passes_made(monkeypatch):
    """Force packed-row training regardless of input size and record the histograms from each pass."""
    results, histograms = [], boosting._histograms
    monkeypatch.setattr("paysieve.models.training.MLLIB_BOOSTED_ROWS", 0)
    monkeypatch.setattr(
        boosting,
        "_histograms",
        lambda *args: results.append(histograms(*args)) or results[-1],
    )
    return results


def test_deduplicates_only_identically_binned_features(spark, monkeypatch, passes_made):
    df = make_noisy_df(spark, 4000).selectExpr(
        "*", "3 * a AS tripled", "IF(tx_id = 9, 39 - a, a) AS nearly"
    )
    features = ["a", "tripled", "nearly", "b"]
    learner = BoostedTrees(trees=6, depth=2, feature_share=0.5)
    actual = fit(learner, df, features).pipeline
    assert {histogram.shape[-2] for histogram in passes_made} == {3}

    indices = np.arange(len(features))
    monkeypatch.setattr(
        boosting,
        "_distinct_columns",
        lambda _, bins: boosting._FeatureLayout(indices, indices, bins),
    )
    expected = fit(learner, df, features).pipeline
    assert collect_scores(actual, df) == collect_scores(expected, df)
    assert actual.stages[1].featureImportances == expected.stages[1].featureImportances
