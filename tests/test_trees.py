"""Test scores and Shapley values of random tree ensembles against a brute-force reference implementation."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.models.ensemble import MAX_NODES_SETTING, ensemble_from_tables
from paysieve.models.scoring import loss_by_round, with_probability, with_shapley_values
from paysieve.models.trees import Trees, log_losses
from paysieve.runtime import settings, create_small_dataframe
from tests.support import get_physical_plan

FEATURES = ("a", "b", "c", "d", "e", "unused")
BASE_MARGIN = -0.3


def make_random_tree(rng, depth):
    """Build a random tree keyed by non-contiguous node IDs. Features and thresholds can repeat along a path."""
    nodes = {}
    node_ids = iter(rng.sample(range(1, 5000), 2 ** (depth + 1)))

    def build_subtree(node_id, cover, remaining_depth):
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.2):
            nodes[node_id] = (-1, 0.0, -1, -1, cover, rng.random())
            return
        left = next(node_ids)
        right = next(node_ids)
        left_fraction = rng.uniform(0.02, 0.98)
        nodes[node_id] = (
            rng.randrange(5),
            float(rng.randrange(-2, 3)),
            left,
            right,
            cover,
            0.0,
        )
        build_subtree(left, cover * left_fraction, remaining_depth - 1)
        build_subtree(right, cover * (1 - left_fraction), remaining_depth - 1)

    build_subtree(0, 100.0, depth)
    return nodes


TREES = [make_random_tree(random.Random(depth), depth) for depth in (0, 1, 3, 6)]


def load(spark, kind):
    model_rows = [("model", kind, FEATURES, BASE_MARGIN if kind == "boosted" else 0.0)]
    node_rows = [
        ("model", tree_no, node_id, *node)
        for tree_no, tree in enumerate(TREES)
        for node_id, node in tree.items()
    ]
    tables = create_small_dataframe(
        spark, model_rows, schemas.SAVED_MODELS
    ), create_small_dataframe(spark, node_rows, schemas.MODEL_NODES)
    return ensemble_from_tables(*tables, "model")


def make_features_df(spark, num_rows):
    rng = random.Random(num_rows)
    values = [-math.inf, -2.0, -1.0, -0.5, 0.0, 1.0, math.nextafter(1, 2), 2.0, 1e300]
    rows = [
        (row_id, *rng.choices(values, k=len(FEATURES))) for row_id in range(num_rows)
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(["id int", *(f"{name} double" for name in FEATURES)])
    ).coalesce(1)


def compute_conditional_expectation(tree, row, known_features, node_id=0):
    feature, threshold, left, right, cover, value = tree[node_id]
    if feature < 0:
        return value
    if feature in known_features:
        return compute_conditional_expectation(
            tree,
            row,
            known_features,
            left if row[FEATURES[feature]] <= threshold else right,
        )
    return (
        sum(
            tree[child][4]
            * compute_conditional_expectation(tree, row, known_features, child)
            for child in (left, right)
        )
        / cover
    )


def compute_coalition_values(kind, row):
    feature_indices = range(len(FEATURES))
    coalitions = (
        frozenset(subset)
        for size in range(len(feature_indices) + 1)
        for subset in combinations(feature_indices, size)
    )
    totals = {
        coalition: sum(
            compute_conditional_expectation(tree, row, coalition) for tree in TREES
        )
        for coalition in coalitions
    }
    return {
        coalition: total / len(TREES) if kind == "forest" else BASE_MARGIN + total
        for coalition, total in totals.items()
    }


def shapley(coalition_values, feature):
    return sum(
        (coalition_values[coalition | {feature}] - coalition_values[coalition])
        / (len(FEATURES) * math.comb(len(FEATURES) - 1, len(coalition)))
        for coalition in coalition_values
        if feature not in coalition
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
@pytest.mark.parametrize("count", [3, 120])
def test_scores_and_shapley_values_match_brute_force(spark, kind, count):
    model = load(spark, kind)
    for row in with_shapley_values(
        with_probability(make_features_df(spark, count), model), model
    ).collect():
        coalition_values = compute_coalition_values(kind, row)
        raw_output = coalition_values[frozenset(range(len(FEATURES)))]
        assert row.p == pytest.approx(
            raw_output if kind == "forest" else 1 / (1 + math.exp(-raw_output)),
            abs=1e-12,
        )
        assert row.base_value == pytest.approx(coalition_values[frozenset()], abs=1e-12)
        assert row.shap == pytest.approx(
            [shapley(coalition_values, feature) for feature in range(len(FEATURES))],
            abs=1e-12,
        )
        assert row.shap[-1] == 0


@pytest.mark.parametrize("wanted", [[], [1, 4]])
def test_computes_shapley_values_only_for_selected_rows(spark, wanted):
    shap_df = with_shapley_values(
        make_features_df(spark, 6), load(spark, "forest"), only=F.col("id").isin(wanted)
    )
    assert [row.id for row in shap_df.collect() if row.shap is not None] == wanted


def test_filtering_on_score_does_not_evaluate_udf_twice(spark):
    flagged_df = with_probability(
        make_features_df(spark, 5), load(spark, "forest")
    ).filter("p > 0.5")
    assert get_physical_plan(flagged_df).count(") ArrowEvalPython") == 1


def test_loss_by_round_rejects_forest_model(spark):
    with pytest.raises(ValueError, match="not boosted"):
        loss_by_round(make_features_df(spark, 1), load(spark, "forest"), "id")


def test_rejects_model_exceeding_max_nodes(spark):
    with settings(spark, {MAX_NODES_SETTING: 10}), pytest.raises(
        ValueError, match="too large"
    ):
        load(spark, "forest")


def test_large_batch_returns_correct_leaf_values_without_per_row_traversal(
    spark, monkeypatch
):
    rows = make_features_df(spark, 1_003).collect()
    trees = load(spark, "forest").trees
    known_features = range(len(FEATURES))
    monkeypatch.setattr(
        Trees, "_walked", lambda *_: pytest.fail("Every row walked down every tree")
    )
    outputs = np.array(list(trees.outputs(np.array(rows)[:, 1:].T)))
    assert outputs.tolist() == [
        [compute_conditional_expectation(tree, row, known_features) for row in rows]
        for tree in TREES
    ]


def test_log_losses_are_numerically_stable_for_extreme_margins():
    errors = np.array([-math.inf, -1e4, -700, -40, -1, 0, 1e-20, 1, 40, 800, 1e300])
    assert np.allclose(log_losses(errors), np.logaddexp(0, errors), rtol=1e-15, atol=0)
