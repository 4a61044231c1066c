"""Tests for training job outputs and holdout performance, using small ensembles."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from paysieve import schemas
from paysieve.models.training import (
    BoostedTrees,
    RandomForest,
    feature_names,
    fit,
    predict,
)
from paysieve.operators.lookups import sums_by_period
from paysieve.plans import evaluation_sql, experiments, exploration_sql
from paysieve.plans.serving import answer_requests
from paysieve.runtime import create_small_dataframe
from paysieve.schemas import SERVING_FEATURES
from paysieve.sources.tables import read_transactions
from tests.samples import make_edge_case_payments, make_payment
from tests.support import collect_by_key, get_physical_plan, run_sql, write_tables

FOREST = RandomForest(trees=12, depth=5)
BOOSTED = BoostedTrees(trees=6, depth=3)


def stages(data_dir):
    return (
        run_sql(exploration_sql.STAGE_SUMMARY, data_dir).to_pandas().set_index("stage")
    )


def assert_report_matches_written_scores(report, out_dir):
    for expected in run_sql(evaluation_sql.MODEL_METRICS, str(out_dir)).to_pylist():
        actual = report[expected["model_name"]].asDict()
        assert (actual["holdout_rows"], actual["holdout_frauds"]) == (
            expected["n_rows"],
            expected["frauds"],
        )
        for column in actual.keys() & expected.keys():
            assert actual[column] == pytest.approx(expected[column])


def test_default_estimator_hyperparameters(spark):
    forest = RandomForest().estimator(10**6)
    boosted = BoostedTrees().estimator(10**6)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        10,
        42,
    )
    assert (
        boosted.getMaxIter(),
        boosted.getMaxDepth(),
        boosted.getStepSize(),
        boosted.getSeed(),
    ) == (300, 6, 0.05, 42)
    assert (boosted.getSubsamplingRate(), boosted.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )


def test_fit_rejects_single_class_data(spark):
    with pytest.raises(ValueError, match="both"):
        fit(
            FOREST,
            create_small_dataframe(
                spark, [make_payment(1, None)], schemas.TRANSACTIONS
            ),
            ["tx_amount"],
        )


def test_boosted_trees_find_splits_on_small_datasets(spark):
    payments = [
        make_payment(n, None, amount=n, fraud=int(n >= 170)) for n in range(190)
    ]
    train_df = create_small_dataframe(spark, payments, schemas.TRANSACTIONS)
    predictions = predict(
        fit(BOOSTED, train_df, ["tx_amount"]).pipeline, train_df
    ).collect()
    assert sum((row.p > 0.5) != row.tx_fraud for row in predictions) <= 3


@pytest.mark.parametrize(
    ("job", "variants"),
    [
        (experiments.leakage_audit, {"whole_table", "training_only", "point_in_time"}),
        (experiments.compare_feature_sets, {"basic9", "history16", "rolling16"}),
        (
            experiments.compare_imbalance_handling,
            {"none", "weights", "smote", "smote_weights"},
        ),
    ],
)
def test_experiments_evaluate_every_variant_on_the_same_holdout(
    spark, awkward_dir, tmp_path, job, variants
):
    result_df = job(spark, awkward_dir, str(tmp_path), FOREST)
    stage_summary = stages(awkward_dir)
    report = collect_by_key(result_df, result_df.columns[0])
    assert set(report) == variants
    assert_report_matches_written_scores(report, tmp_path)
    for variant, row in report.items():
        assert (
            row.train_rows
            == stage_summary.labelled["resampled" if "smote" in variant else "train"]
        )
        assert row.holdout_rows == stage_summary.labelled["test"]
        assert row.roc_auc > 0.7


def test_backtest_has_no_leakage_from_future_months(spark, awkward_dir, tmp_path):
    report = collect_by_key(
        experiments.walk_forward_backtest(
            spark, awkward_dir, str(tmp_path / "all"), FOREST
        ),
        "test_month",
    )
    assert set(report) == {date(2025, 3, 1), date(2025, 4, 1)}
    assert_report_matches_written_scores(
        {str(month): row for month, row in report.items()}, tmp_path / "all"
    )

    payments_through_march = [
        row for row in make_edge_case_payments() if row[1] and row[1].month < 4
    ]
    data_dir = write_tables(
        spark, tmp_path / "data", card_transactions=payments_through_march
    )
    (march_row,) = experiments.walk_forward_backtest(
        spark, data_dir, forest=FOREST
    ).collect()
    assert march_row[1:] == pytest.approx(report[date(2025, 3, 1)][1:])


def test_backtest_returns_no_rows_for_single_month(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        card_transactions=[
            make_payment(n, "2025-03-03 10:00", fraud=n) for n in (0, 1)
        ],
    )
    assert (
        experiments.walk_forward_backtest(spark, data_dir, forest=FOREST).collect()
        == []
    )


def test_backtest_pushes_down_month_end_filter(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(experiments, "dataset", lambda derived, features: derived)
    transactions_df = read_transactions(spark, sample_dir).selectExpr(
        "*", "trunc(tx_datetime, 'month') AS month"
    )
    features_df = experiments._build_month_dataset(
        transactions_df, sums_by_period(transactions_df, "month"), date(2025, 5, 1)
    )
    assert "LessThan(tx_datetime,2025-06-01T00:00)" in get_physical_plan(features_df)


def test_tuning_does_not_use_holdout(spark, tmp_path):
    def run_tuning(name, holdout_label):
        rows = [
            (n, f"2025-03-{1 + n // 20:02d} 10:{n % 20:02d}", n % 16 == 0)
            for n in range(500)
        ]
        payments = [
            make_payment(
                n,
                time,
                amount=20.0 + n % 7 + 300 * is_fraud,
                fraud=int(is_fraud) if n < 400 else holdout_label,
            )
            for n, time, is_fraud in rows
        ]
        data_dir = write_tables(spark, tmp_path / name, card_transactions=payments)
        return experiments.tune_boosted_trees(
            spark, data_dir, None, BoostedTrees(trees=2, depth=2), bin_counts=[32]
        )

    report = collect_by_key(run_tuning("calm", 0), "rank_no")
    assert report == collect_by_key(run_tuning("attacked", 1), "rank_no")
    # The classes are separable by amount, so both candidates score perfectly and the larger min_leaf_rows ranks first.
    assert [(report[rank].min_leaf_rows, report[rank].bins) for rank in (1, 2)] == [
        (100, 32),
        (1, 32),
    ]
    assert {
        (row.validation_rows, row.validation_frauds, row.roc_auc)
        for row in report.values()
    } == {(80, 5, 1.0)}
