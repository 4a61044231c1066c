"""Jobs that score transactions with a saved model or reason code rules and report detection performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import reasons
from paysieve.models.answers import assess
from paysieve.models.ensemble import (
    EXTENDED_BOOSTED,
    SERVING_BOOSTED,
    SERVING_FOREST,
    load_ensemble,
)
from paysieve.models.service import load_service
from paysieve.operators import lines, outcomes
from paysieve.operators.features import build_model_features, serving_features
from paysieve.operators.lookups import build_lookups
from paysieve.operators.patterns import fraud_scenarios
from paysieve.runtime import run_concurrently, output_folder, pin, repartition_if_small
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES
from paysieve.sources.daily_files import read_daily_lines
from paysieve.sources.tables import (
    rebalance_by_file_date,
    read_back,
    read_transactions,
    replace_days,
    table_path,
    write_table,
)


def _score_history(
    spark: SparkSession, data_dir: str, model_name: str, *filled: str
) -> DataFrame:
    """Score the transactions whose ``filled`` columns are non-null, using features computed on the full table."""
    model = load_ensemble(spark, data_dir, model_name)
    features_df = build_model_features(
        model.features, read_transactions(spark, data_dir)
    )
    for col_name in filled:
        features_df = features_df.filter(f"{col_name} IS NOT NULL")
    return assess(features_df, model)


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Compute each transaction's probability, prediction and risk tier with a serving or extended model.

    Writes ``transaction_scores``.
    """
    scored_df = _score_history(spark, data_dir, model_name)
    scores = scored_df.select(
        "tx_id", "p", "prediction", "label", "probability", "risk_tier"
    )
    return write_table(scores, output_folder(spark, out_dir), "transaction_scores")


def write_daily_results(
    results: DataFrame, parsed_df: DataFrame, out_dir: str, table_name: str
) -> DataFrame:
    """Overwrite a batch's date partitions in ``table_name`` and ``scoring_quarantine``; return their results."""
    file_dates = lines.delivered_days(parsed_df)
    path = table_path(out_dir, table_name)
    run_concurrently(
        parsed_df.sparkSession,
        lambda: replace_days(rebalance_by_file_date(results), path, file_dates),
        lambda: replace_days(
            rebalance_by_file_date(lines.bad_lines(parsed_df)),
            table_path(out_dir, "scoring_quarantine"),
            file_dates,
        ),
    )
    return read_back(results, path).filter(F.col("file_date").isin(file_dates))


def score_daily_files(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    lookup_dir: str,
    out_dir: str,
    model_name: str = SERVING_BOOSTED,
) -> DataFrame:
    """Run the daily batch: parse raw daily files, enrich them from the saved lookups and score them.

    The model may use the serving or extended features. Writes ``daily_scores``, including the model's features, and
    ``scoring_quarantine``, overwriting only the ``file_date`` partitions in the input. Returns those scores.
    """
    service, parsed_df = run_concurrently(
        spark,
        lambda: load_service(spark, model_dir, lookup_dir, model_name),
        lambda: pin(lines.parse_lines(read_daily_lines(spark, input_dir))),
    )
    scores = service.assess(lines.good_lines(parsed_df)).select(
        "line_id",
        "file_date",
        *service.model.features,
        "p",
        "prediction",
        "risk_tier",
        "reason_codes",
    )
    return write_daily_results(scores, parsed_df, out_dir, "daily_scores")


def score_new_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``score_daily_files`` on the daily lines in ``data_dir`` with its nine-feature boosted model."""
    input_dir = table_path(data_dir, "daily_file_lines")
    out_dir = output_folder(spark, out_dir)
    return score_daily_files(spark, input_dir, data_dir, data_dir, out_dir).drop(
        *SERVING_FEATURES
    )


def score_with_primary_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = EXTENDED_BOOSTED,
) -> DataFrame:
    """Score the daily lines in ``data_dir`` with its 16-feature model; return scores and lookup-derived features."""
    input_dir = table_path(data_dir, "daily_file_lines")
    out_dir = output_folder(spark, out_dir)
    scores = score_daily_files(
        spark, input_dir, data_dir, data_dir, out_dir, model_name
    )
    lookup_cols = (
        name
        for name in EXTENDED_FEATURES
        if name.startswith("terminal_") or name.endswith(("_7d", "_ratio"))
    )
    return scores.select(
        "line_id", "file_date", *lookup_cols, "p", "prediction", "risk_tier"
    )


def transaction_rule_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign rule-based reason codes that explain why each transaction looks suspicious, without using a model.

    Writes ``transaction_reasons``, with a human-readable description of each code.
    """
    reasons_df = serving_features(read_transactions(spark, data_dir)).select(
        "tx_id",
        reasons.reason_codes().alias("reason_codes"),
        reasons.terminal_percent().alias("terminal_percent"),
        reasons.reason_sentences().alias("reasons"),
    )
    return write_table(
        reasons_df, output_folder(spark, out_dir), "transaction_reasons"
    ).drop("reasons")


def rule_effectiveness(
    spark: SparkSession, data_dir: str, model_name: str = SERVING_FOREST
) -> DataFrame:
    """Report each rule's precision and recall, and how many of the frauds it detects a serving model misses."""
    return outcomes.reason_code_stats(
        _score_history(spark, data_dir, model_name, "tx_fraud")
    )


def daily_review_queue(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Return each day's highest-risk transactions for analyst review, with prediction, risk tier and reason codes."""
    return outcomes.review_queue(
        _score_history(spark, data_dir, model_name, "tx_datetime"), count
    )


def daily_card_precision(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Compute daily card precision@k and recall@k over the ``count`` highest-risk customers.

    A customer's risk is the highest score among their labelled transactions that day.
    """
    scored_df = _score_history(
        spark, data_dir, model_name, "tx_datetime", "customer_id", "tx_fraud"
    )
    return outcomes.card_precision(scored_df, count)


def daily_model_performance(
    spark: SparkSession, data_dir: str, model_name: str = SERVING_FOREST
) -> DataFrame:
    """Backtest the deployed model with the saved lookups; report detected and missed frauds and amounts by day."""
    timestamped_df = repartition_if_small(
        read_transactions(spark, data_dir).filter("tx_datetime IS NOT NULL"), "tx_id"
    )
    return outcomes.daily_performance(
        load_service(spark, data_dir, data_dir, model_name).assess(timestamped_df)
    )


def fraud_scenario_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Classify known frauds as high value, terminal compromise or leaked credentials, and report detection rates.

    Writes each fraud with its scenario and a serving model's score to ``fraud_scenarios``. Returns the fraud
    count and amount per scenario, and how much of each the model detects.
    """
    transactions = read_transactions(spark, data_dir)
    features_df = serving_features(
        pin(fraud_scenarios(transactions)), build_lookups(transactions)
    )
    scored_df = assess(
        features_df, load_ensemble(spark, data_dir, model_name, SERVING_FEATURES)
    )
    frauds = scored_df.select(*transactions.columns, "scenario", "p", "prediction")
    return outcomes.detection_rates(
        write_table(frauds, output_folder(spark, out_dir), "fraud_scenarios"),
        "scenario",
    )
