"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty tables."""

import pytest

from paysieve.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    lookups,
    lookups_sql,
    requests,
    requests_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.ingest_daily_files: ingestion_sql.PARSED_LINES,
    ingestion.union_daily_batches: ingestion_sql.COLUMN_PRESENCE,
    ingestion.replace_redelivered_days: ingestion_sql.DELIVERY_OUTCOMES,
    ingestion.sort_transactions: ingestion_sql.SORTED_POSITIONS,
    exploration.dataset_summary: exploration_sql.STAGE_SUMMARY,
    exploration.class_distribution: exploration_sql.CLASS_SHARES,
    exploration.column_profile: exploration_sql.MISSING_VALUES,
    exploration.earliest_transactions: exploration_sql.EARLIEST_TRANSACTIONS,
    exploration.amount_box_stats: exploration_sql.BOX_STATS,
    exploration.fraud_by_weekday_and_hour: exploration_sql.HOURS_OF_THE_WEEK,
    exploration.risky_terminal_episodes: exploration_sql.RISKY_EPISODES,
    features.time_features: features_sql.TIME_FEATURES,
    features.features_basic9: features_sql.BASIC_FEATURES,
    features.features_history16: features_sql.HISTORY_FEATURES,
    features.features_rolling16: features_sql.ROLLING_FEATURES,
    features.features_from_lookups: features_sql.LIVE_FEATURES,
    features.features_leak_free: features_sql.LEAK_FREE_FEATURES,
    features.features_point_in_time: features_sql.POINT_IN_TIME_FEATURES,
    features.customer_time_window_stats: features_sql.CUSTOMER_TIME_WINDOWS,
    features.terminal_time_window_stats: features_sql.TERMINAL_TIME_WINDOWS,
    lookups.customer_profile: lookups_sql.CUSTOMER_PROFILES,
    lookups.terminal_profile: lookups_sql.TERMINAL_PROFILES,
    lookups.merge_customer_lookup: lookups_sql.MERGED_CUSTOMERS,
    lookups.merge_terminal_lookup: lookups_sql.MERGED_TERMINALS,
    lookups.terminal_lookup_drift: lookups_sql.TERMINAL_DRIFT,
    sampling.chronological_split: sampling_sql.CHRONOLOGICAL_SPLIT,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    sampling.smote_neighbours: sampling_sql.NEAREST_FRAUDS,
    evaluation.evaluate_models: evaluation_sql.MODEL_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.tune_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.missed_frauds: evaluation_sql.FALSE_NEGATIVES,
    evaluation.risk_tier_summary: evaluation_sql.TIER_SUMMARY,
    evaluation.model_disagreement: evaluation_sql.DISAGREEMENTS,
    evaluation.compare_saved_models: evaluation_sql.SAVED_MODEL_METRICS,
    evaluation.saved_model_loss_curve: evaluation_sql.SAVED_MODEL_LOSSES,
    scoring.score_transactions: scoring_sql.TRANSACTION_SCORES,
    scoring.score_new_days: scoring_sql.DAILY_SCORES,
    scoring.score_with_primary_model: scoring_sql.PRIMARY_SCORES,
    scoring.transaction_rule_reasons: scoring_sql.TRANSACTION_REASONS,
    scoring.rule_effectiveness: scoring_sql.RULE_EFFECTIVENESS,
    scoring.daily_review_queue: scoring_sql.REVIEW_QUEUE,
    scoring.daily_card_precision: scoring_sql.CARD_PRECISION,
    scoring.daily_model_performance: scoring_sql.DAILY_PERFORMANCE,
    scoring.fraud_scenario_breakdown: scoring_sql.SCENARIO_BREAKDOWN,
    explanation.tree_shap: explanation_sql.FOREST_SHAPLEY_VALUES,
    explanation.rank_attributions: explanation_sql.RANKED_ATTRIBUTIONS,
    explanation.global_attribution: explanation_sql.GLOBAL_ATTRIBUTION,
    requests.parse_requests: requests_sql.PARSED_REQUESTS,
    requests.validate_requests: requests_sql.MISSING_FIELDS,
    requests.request_features: requests_sql.REQUEST_INPUTS,
    requests.request_field_quality: requests_sql.FIELD_QUALITY,
    requests.lookup_coverage: requests_sql.LOOKUP_COVERAGE,
    requests.request_feature_drift: requests_sql.FEATURE_DRIFT,
    serving.score_requests: serving_sql.REQUEST_OUTCOMES,
    serving.score_form_submissions: serving_sql.FORM_OUTCOMES,
    serving.label_attributions: serving_sql.LABELLED_ATTRIBUTIONS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir).toArrow(), run_sql(SQL_BY_JOB[job], sample_dir)
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases_using_large_table_code_paths(
    spark, awkward_dir, as_if_large, job
):
    assert_same_rows(
        job(spark, awkward_dir).toArrow(), run_sql(SQL_BY_JOB[job], awkward_dir)
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(
        job(spark, empty_dir).toArrow(), run_sql(SQL_BY_JOB[job], empty_dir)
    )
