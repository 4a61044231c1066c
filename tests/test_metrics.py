"""Check metrics against hand-computed values, estimates against exact values, and calibration against the min-max formula."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from paysieve import schemas
from paysieve.operators import calibration, metrics
from paysieve.plans import evaluation, evaluation_sql
from paysieve.plans.exploration import amount_box_stats_approx
from paysieve.runtime import create_small_dataframe
from tests.support import collect_by_key, data_folder, run_sql, write_tables


def make_score_rows(model_name, score_label_pairs):
    return [
        (tx_id, model_name, label, p)
        for tx_id, (p, label) in enumerate(score_label_pairs)
    ]


def test_tied_scores_get_half_credit_and_precision_is_not_interpolated(spark):
    rows = make_score_rows(
        "model", [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]
    )
    report = metrics.model_metrics(
        metrics.threshold_sweep(
            create_small_dataframe(spark, rows, schemas.HOLDOUT_SCORES)
        )
    ).first()
    assert (report.tp, report.fp, report.fn, report.tn) == (2, 1, 1, 2)
    assert (report.fraud_f1, report.roc_auc, report.average_precision) == pytest.approx(
        (2 / 3, 5 / 6, 29 / 36)
    )


def assert_estimates_are_close(spark, data_dir):
    estimates = collect_by_key(
        evaluation.evaluate_models_approx(spark, data_dir), "model_name"
    )
    for exact in run_sql(evaluation_sql.MODEL_METRICS, data_dir).to_pylist():
        estimate = estimates.pop(exact["model_name"])
        assert (estimate.n_rows, estimate.frauds) == (exact["n_rows"], exact["frauds"])
        assert estimate.roc_auc == pytest.approx(exact["roc_auc"], abs=0.002)
        assert estimate.average_precision == pytest.approx(
            exact["average_precision"], abs=0.01
        )
    assert not estimates


def test_estimated_metrics_are_within_tolerance(spark, awkward_dir):
    assert_estimates_are_close(spark, awkward_dir)
    assert_estimates_are_close(spark, data_folder("sf0.01"))


def test_estimated_metrics_are_within_tolerance_for_clustered_scores(spark, tmp_path):
    rng = random.Random(5)
    labelled_ranks = [
        (rank, int(rng.random() < rank**3))
        for rank in (rng.random() for _ in range(500))
    ]
    score_ranges = {
        "near_zero": (0, 1e-200),
        "near_one": (1 - 1e-10, 1e-10),
        "one_bin": (0.3, 1e-9),
    }
    rows = [
        row
        for name, (start, width) in score_ranges.items()
        for row in make_score_rows(
            name, [(start + rank * width, label) for rank, label in labelled_ranks]
        )
    ]
    assert_estimates_are_close(
        spark, write_tables(spark, tmp_path, holdout_scores=rows)
    )


def fit_isotonic_min_max(sizes, fraud_counts):
    cum_rows, cum_frauds = (
        [0, *accumulate(counts)] for counts in (sizes, fraud_counts)
    )
    fitted_rates = [Fraction(0)] * len(sizes)
    for start in range(len(sizes)):
        min_rate = Fraction(1)
        for end in reversed(range(start, len(sizes))):
            min_rate = min(
                min_rate,
                Fraction(
                    cum_frauds[end + 1] - cum_frauds[start],
                    cum_rows[end + 1] - cum_rows[start],
                ),
            )
            fitted_rates[end] = max(fitted_rates[end], min_rate)
    return [float(rate) for rate in fitted_rates]


def test_calibration_merged_across_partitions_matches_isotonic_fit(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(calibration, "MERGE_FAN_IN", 3)
    result_pdf = (
        evaluation.calibrate_probabilities(spark, awkward_dir)
        .toPandas()
        .sort_values("p")
    )
    row_counts = (
        run_sql(evaluation_sql.MODEL_METRICS, awkward_dir)
        .to_pandas()
        .set_index("model_name")
        .n_rows
    )
    assert (
        result_pdf.groupby("model_name").n_rows.sum().to_dict() == row_counts.to_dict()
    )
    for _, model_pdf in result_pdf.groupby("model_name"):
        assert model_pdf.calibrated_p.tolist() == fit_isotonic_min_max(
            model_pdf.n_rows.tolist(), model_pdf.frauds.tolist()
        )


def test_approx_quartiles_are_within_tolerance_and_other_box_stats_are_exact(spark):
    data_dir = data_folder("sf0.01")
    payments_pdf = (
        run_sql("SELECT tx_fraud, tx_amount FROM card_transactions", data_dir)
        .to_pandas()
        .dropna()
    )
    stats_by_label = collect_by_key(
        amount_box_stats_approx(spark, data_dir), "tx_fraud"
    )
    for label, amounts in payments_pdf.groupby("tx_fraud").tx_amount:
        stats = stats_by_label[label]
        n_rows = len(amounts)
        for quantile, value in ((0.25, stats.q1), (0.5, stats.q2), (0.75, stats.q3)):
            assert (amounts < value).sum() <= (quantile + 0.001) * n_rows + 1
            assert (amounts <= value).sum() >= (quantile - 0.001) * n_rows - 1
        lower_fence, upper_fence = np.array([stats.q1, stats.q3]) + np.array(
            [-1, 1]
        ) * (1.5 * (stats.q3 - stats.q1) + 1e-9)
        inliers = amounts[amounts.between(lower_fence, upper_fence)]
        assert (stats.n_rows, stats.whisker_low, stats.whisker_high) == (
            n_rows,
            inliers.min(),
            inliers.max(),
        )
        assert (stats.outliers_low, stats.outliers_high) == (
            (amounts < lower_fence).sum(),
            (amounts > upper_fence).sum(),
        )
