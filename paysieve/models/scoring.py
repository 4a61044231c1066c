"""Ensemble scoring and feature attribution. Input rows are never shuffled, and streaming DataFrames are supported.

The input must contain the model's feature columns, matched by name and free of nulls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.models.ensemble import BOOSTED, FOREST, Ensemble
from paysieve.models.trees import (
    as_batch,
    build_leaf_groups,
    log_losses,
    shapley_values,
)


def _feature_columns(model: Ensemble) -> list[Column]:
    return [F.expr(f"double({feature})") for feature in model.features]


def fraud_probability(model: Ensemble) -> Column:
    """Return the fraud probability column. Trees are summed in a fixed order, so the same leaves give the same score."""
    trees = model.trees
    is_forest = model.kind == FOREST
    base_margin = model.base_margin

    def predict_probability(*columns):
        total = sum(trees.outputs(as_batch(columns)))
        if is_forest:
            return pa.array(total / len(trees.roots))
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-(base_margin + total))))

    # Mark the UDF as nondeterministic so a filter on the score reuses the result instead of evaluating it again.
    return F.arrow_udf(predict_probability, "double").asNondeterministic()(
        *_feature_columns(model)
    )


def with_probability(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add the fraud probability as column ``p``."""
    return df.withColumn("p", fraud_probability(model))


def with_shapley_values(
    df: DataFrame, model: Ensemble, only: Column | None = None
) -> DataFrame:
    """Add ``base_value`` and ``shap``, an array of exact Shapley values in the model's feature order.

    Together they sum to a forest's probability or a boosted model's log-odds. If the predicate
    ``only`` is given, non-matching rows skip the computation and get a null array.
    """
    n_features = len(model.features)
    tree_weight = model.tree_weight
    leaf_groups = build_leaf_groups(model.trees, n_features)
    base_value = model.base_margin + tree_weight * sum(
        group.value @ group.share.prod(axis=1) for group in leaf_groups
    )

    def compute_shap(is_selected, *columns):
        is_selected = is_selected.fill_null(False).to_numpy(zero_copy_only=False)
        values = np.zeros((len(is_selected), n_features))
        if is_selected.any():
            values[is_selected] = tree_weight * shapley_values(
                leaf_groups, as_batch(columns).compress(is_selected, axis=1)
            )
        offsets = np.arange(len(is_selected) + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_selected)
        )

    shap = F.arrow_udf(compute_shap, "array<double>")(
        F.lit(True) if only is None else only, *_feature_columns(model)
    )
    return df.withColumns({"base_value": F.lit(float(base_value)), "shap": shap})


def attribution_summary(df: DataFrame, model: Ensemble) -> DataFrame:
    """Rank features by mean absolute Shapley value, with each one's mean over frauds and count as top contributor.

    All ties are broken by feature order. A single aggregation covers all features, which avoids exploding the input.
    """
    abs_shap_sql = ", ".join(
        f"abs(shap[{index}])" for index in range(len(model.features))
    )
    summaries_sql = ", ".join(
        f"""named_struct(
            'falling_size', -avg(abs(shap[{index}])),
            'feature_no', {index},
            'feature', '{feature}',
            'mean_abs_shap', avg(abs(shap[{index}])),
            'mean_shap_fraud', avg(IF(tx_fraud = 1, shap[{index}], NULL)),
            'top_count', count_if(strongest = {index}))"""
        for index, feature in enumerate(model.features)
    )
    return (
        with_shapley_values(df, model)
        .selectExpr(
            "tx_fraud",
            "shap",
            f"array_position(array({abs_shap_sql}), greatest({abs_shap_sql})) - 1 AS strongest",
        )
        .selectExpr(f"sort_array(array({summaries_sql})) AS summaries")
        .selectExpr("posexplode(summaries) AS (place, entry)")
        .selectExpr("entry.*", "place + 1 AS rank_no")
        .drop("falling_size", "feature_no")
    )


def loss_by_round(df: DataFrame, model: Ensemble, group_col: str) -> DataFrame:
    """Compute a boosted model's unweighted log loss on labelled rows after each boosting round, per ``group_col``.

    ``group_col`` names a low-cardinality string column. Each batch is pre-aggregated to one sum per group and
    boosting round, which avoids exploding the input by the number of trees.
    """
    if model.kind != BOOSTED:
        raise ValueError(
            f"Model {model.name!r} is not boosted, so it has no loss curve"
        )
    trees = model.trees
    base_margin = model.base_margin

    def sum_losses(batches):
        for batch in batches:
            group_keys, labels, *columns = batch.columns
            group_keys = group_keys.dictionary_encode()
            group_ids = group_keys.indices.to_numpy()
            loss_sign = 1 - 2 * labels.to_numpy()
            margin, losses = base_margin, []
            for output in trees.outputs(as_batch(columns)):
                margin = margin + output
                losses.append(np.bincount(group_ids, log_losses(loss_sign * margin)))
            aggregates = [
                group_keys.dictionary,
                np.bincount(group_ids),
                np.transpose(losses).tolist(),
            ]
            yield pa.record_batch(aggregates, names=[group_col, "n_rows", "losses"])

    return (
        df.select(group_col, "tx_fraud", *_feature_columns(model))
        .mapInArrow(
            sum_losses, f"{group_col} string, n_rows bigint, losses array<double>"
        )
        .selectExpr(group_col, "n_rows", "posexplode(losses) AS (tree_no, loss)")
        .groupBy(group_col, F.expr("tree_no + 1 AS round_no"))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(loss) / sum(n_rows) AS log_loss"),
        )
    )
