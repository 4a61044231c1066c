"""Experiment jobs that train and compare variants of the same model type.

Each writes ``holdout_scores`` for all its models, so the evaluation jobs can be run on its output directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.models.datasets import (
    Dataset,
    dataset,
    build_history_dataset,
    build_serving_dataset,
)
from paysieve.models.training import BoostedTrees, RandomForest
from paysieve.models.trials import Trial, run_trials
from paysieve.operators.features import (
    basic_features,
    point_in_time_features,
    rolling_features,
)
from paysieve.operators.imbalance import balanced_weight, equal_weight
from paysieve.operators.lookups import (
    Lookups,
    build_lookups_for_periods,
    sums_by_period,
)
from paysieve.operators.split import split_name, training_period_condition, with_split
from paysieve.runtime import output_folder, pin
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES
from paysieve.sources.tables import read_transactions

_HOLDOUT_COLUMNS = ("holdout_rows", "holdout_frauds")
_AUC_METRICS = ("roc_auc", "average_precision")


def leakage_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Measure how label leakage inflates holdout metrics by training the same forest on leaky and leak-free features."""
    split_df = with_split(read_transactions(spark, data_dir))
    variants = {
        "whole_table": lambda: build_serving_dataset(split_df),
        "training_only": lambda: build_serving_dataset(split_df, leak_free=True),
        "point_in_time": lambda: dataset(
            point_in_time_features(split_df), SERVING_FEATURES
        ),
    }
    trials = {
        name: Trial(forest, build_dataset) for name, build_dataset in variants.items()
    }
    report = run_trials(spark, trials, output_folder(spark, out_dir)).report
    return report.selectExpr(
        "model_name AS variant_name", "train_rows", *_HOLDOUT_COLUMNS, *_AUC_METRICS
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Compare forests trained on the nine serving features, 16 full-history features and 16 rolling features."""
    split_df = with_split(read_transactions(spark, data_dir))
    datasets = {
        "basic9": build_serving_dataset(split_df),
        "history16": build_history_dataset(split_df),
        "rolling16": dataset(rolling_features(split_df), EXTENDED_FEATURES),
    }
    trials = {name: Trial(forest, data) for name, data in datasets.items()}
    feature_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(data.features)}" for name, data in datasets.items()
    )
    return run_trials(spark, trials, output_folder(spark, out_dir)).report.selectExpr(
        "model_name AS feature_set",
        f"CASE model_name {feature_count_cases} END AS n_features",
        "train_rows",
        *_HOLDOUT_COLUMNS,
        *_AUC_METRICS,
    )


def compare_imbalance_handling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Compare class imbalance strategies for a random forest: none, class weights, oversampling and both."""
    baseline = build_history_dataset(with_split(read_transactions(spark, data_dir)))
    oversampled = baseline.oversampled()
    unweighted = replace(forest, weighting=equal_weight)
    weighted = replace(forest, weighting=balanced_weight)
    trials = {
        "none": Trial(unweighted, baseline),
        "weights": Trial(weighted, baseline),
        "smote": Trial(unweighted, oversampled),
        "smote_weights": Trial(weighted, oversampled),
    }
    return run_trials(spark, trials, output_folder(spark, out_dir)).report.selectExpr(
        "model_name AS variant_name",
        "train_rows",
        "train_frauds",
        *_HOLDOUT_COLUMNS,
        "tp",
        "fp",
        "fn",
        "tn",
        *_AUC_METRICS,
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosted: BoostedTrees = BoostedTrees(trees=60),
    leaf_floors: Sequence[int] = (1, 100),
    bin_counts: Sequence[int] = (32, 64),
    leak_free: bool = False,
) -> DataFrame:
    """Grid-search minimum leaf size and bin count, ranking by average precision on the last 20% of the training set.

    The holdout is excluded from feature computation and model selection, so it remains an unbiased test set. Each
    candidate is trained like the primary model, on the 16 features with oversampling, but for 60 rounds by default.
    """
    transactions = read_transactions(spark, data_dir)
    data = build_history_dataset(
        with_split(transactions.filter(training_period_condition(transactions))),
        leak_free,
    ).oversampled()
    trials = {
        f"leaf_{min_leaf_rows}_bins_{bins}": Trial(
            replace(boosted, min_leaf_rows=min_leaf_rows, bins=bins), data
        )
        for min_leaf_rows, bins in product(leaf_floors, bin_counts)
    }
    report = run_trials(spark, trials, output_folder(spark, out_dir)).report.selectExpr(
        "int(split_part(model_name, '_', 2)) AS min_leaf_rows",
        "int(split_part(model_name, '_', 4)) AS bins",
        "train_rows",
        "holdout_rows AS validation_rows",
        "holdout_frauds AS validation_frauds",
        *_AUC_METRICS,
    )
    # Break ties by preferring the simpler model.
    rank_window = Window.orderBy(
        F.desc("average_precision"), F.desc("min_leaf_rows"), "bins"
    )
    return report.withColumn("rank_no", F.row_number().over(rank_window))


def _get_test_months(timed: DataFrame) -> list[date]:
    """Return the months that have labelled rows and whose earlier data contains both classes."""
    labels_by_month = (
        timed.filter("tx_fraud IS NOT NULL")
        .groupBy("month")
        .agg(F.collect_set("tx_fraud"))
        .collect()
    )
    test_months, seen_classes = [], set()
    for month, classes in sorted(labels_by_month):
        if len(seen_classes) == 2:
            test_months.append(month)
        seen_classes.update(classes)
    return test_months


def _build_month_dataset(timed: DataFrame, monthly: Lookups, month: date) -> Dataset:
    """Build a dataset of labelled rows through the end of ``month``, using statistics from earlier months only."""
    month_start = f"TIMESTAMP_NTZ '{month}'"
    labelled_df = timed.filter(
        f"tx_datetime < {month_start} + INTERVAL 1 MONTH AND tx_fraud IS NOT NULL"
    )
    split_df = labelled_df.withColumn(
        "split_name", split_name(F.expr(f"tx_datetime < {month_start}"))
    )
    lookups = build_lookups_for_periods(
        monthly, F.col("month") < month, is_joined=F.col("month") <= month
    )
    return dataset(basic_features(split_df, lookups), SERVING_FEATURES)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Estimate production performance with monthly retraining: test on each month after training on all earlier ones."""
    transactions = read_transactions(spark, data_dir).filter("tx_datetime IS NOT NULL")
    transactions = transactions.withColumn(
        "month", F.expr("trunc(to_date(tx_datetime), 'month')")
    )
    test_months = _get_test_months(transactions)
    monthly_sums = Lookups(*map(pin, sums_by_period(transactions, "month")))
    trials = {
        str(month): Trial(
            forest, partial(_build_month_dataset, transactions, monthly_sums, month)
        )
        for month in test_months
    }
    report = run_trials(spark, trials, output_folder(spark, out_dir)).report
    return report.selectExpr(
        "date(model_name) AS test_month",
        "train_rows",
        "train_frauds",
        *_HOLDOUT_COLUMNS,
        *_AUC_METRICS,
    )
