"""Jobs that evaluate models from their holdout scores or by scoring with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models.ensemble import EXTENDED_BOOSTED, load_ensemble, load_ensembles
from paysieve.models.scoring import fraud_probability, loss_by_round
from paysieve.operators import cases, metrics
from paysieve.operators.calibration import isotonic_calibration
from paysieve.operators.features import history_features, with_serving_aliases
from paysieve.operators.lookups import build_lookups
from paysieve.operators.split import training_period_condition, with_split
from paysieve.runtime import run_concurrently, output_folder, create_small_dataframe
from paysieve.schemas import EXTENDED_FEATURES
from paysieve.sources.tables import read_table, read_transactions, write_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _load_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(_scores(spark, data_dir))


def evaluate_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion counts, precision, recall, F1, exact ROC-AUC and average precision.

    Writes ``evaluation_report``, which ranks the models by ROC-AUC.
    """
    rank_expr = "IF(roc_auc IS NULL, NULL, rank() OVER (ORDER BY roc_auc DESC NULLS LAST)) AS auc_rank"
    report = metrics.model_metrics(_load_threshold_sweep(spark, data_dir)).selectExpr(
        "*", rank_expr
    )
    return write_table(report, output_folder(spark, out_dir), "evaluation_report")


def evaluate_models_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision without sorting the scores."""
    return metrics.approximate_metrics(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class for each model."""
    return metrics.confusion_cells(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.class_report(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with one point per distinct score."""
    return metrics.roc_points(_load_threshold_sweep(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve, with one point per distinct score."""
    return metrics.precision_recall_points(_load_threshold_sweep(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that minimizes each model's false negatives subject to a minimum precision."""
    return metrics.best_thresholds(_load_threshold_sweep(spark, data_dir))


def missed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's false negatives, with the extra false positives incurred to catch each one."""
    return cases.false_negatives(_scores(spark, data_dir))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, flagged count, mean score and observed fraud by model and risk tier."""
    return cases.tier_summary(_scores(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions for each pair of models, counting disagreements and frauds that only one detects."""
    return cases.disagreements(_scores(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed fraud rates with isotonic regression."""
    return isotonic_calibration(_scores(spark, data_dir))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout with all saved models in one pass, each on its own features, and compare them."""
    transactions = read_transactions(spark, data_dir)
    models, is_training = run_concurrently(
        spark,
        lambda: load_ensembles(spark, data_dir),
        lambda: training_period_condition(transactions),
    )
    holdout = transactions.filter(~is_training).filter("tx_fraud IS NOT NULL")
    inputs = with_serving_aliases(
        history_features(holdout, build_lookups(transactions))
    )
    scores_by_model = F.map_from_arrays(
        F.lit([model.name for model in models]),
        F.array(*map(fraud_probability, models)),
    )
    scores = inputs.select(
        F.col("tx_fraud").alias("true_label"), scores_by_model.alias("by_model")
    ).selectExpr("true_label", "explode(by_model) AS (model_name, p)")
    model_names = create_small_dataframe(
        spark, [(model.name,) for model in models], "model_name string"
    )
    report = metrics.join_model_metrics(
        model_names, metrics.model_metrics(metrics.threshold_sweep(scores))
    )
    return report.select(
        "model_name",
        "n_rows",
        "frauds",
        "tp",
        "fp",
        "fn",
        "tn",
        "roc_auc",
        "average_precision",
    )


def saved_model_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended boosted model's train and test loss per round, to help choose the number of trees."""
    model, split_df = run_concurrently(
        spark,
        lambda: load_ensemble(spark, data_dir, EXTENDED_BOOSTED, EXTENDED_FEATURES),
        lambda: with_split(read_transactions(spark, data_dir)),
    )
    return loss_by_round(
        history_features(split_df).filter("tx_fraud IS NOT NULL"), model, "split_name"
    )
