"""DuckDB reference queries for the evaluation jobs."""

from paysieve.plans.features_sql import (
    HISTORY_FEATURES,
    SERVING_INPUTS,
    SPLIT_TRANSACTIONS,
)
from paysieve.plans.scoring_sql import leaf_values_sql, scored_rows_sql
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES

_VALID_SCORES = (
    "SELECT * FROM holdout_scores WHERE true_label IS NOT NULL AND p IS NOT NULL"
)


def _metrics_sql(scores_query: str) -> str:
    """Build the metrics query, deriving ROC-AUC from fraud mid-ranks and average precision from precision at each fraud."""
    return f"""
    SELECT model_name, count(*) AS n_rows, count(*) FILTER (true_label = 1) AS frauds,
        count(*) FILTER (p > 0.5 AND true_label = 1) AS tp, count(*) FILTER (p > 0.5 AND true_label = 0) AS fp,
        frauds - tp AS fn, n_rows - frauds - fp AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision,
        coalesce(tp / nullif(frauds, 0), 0) AS fraud_recall,
        coalesce(2 * fraud_precision * fraud_recall / nullif(fraud_precision + fraud_recall, 0), 0) AS fraud_f1,
        (sum(mid_rank * true_label) - frauds * (frauds + 1) / 2) / nullif(frauds * (n_rows - frauds), 0) AS roc_auc,
        coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS average_precision
    FROM (
        SELECT *,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(true_label) OVER (PARTITION BY model_name ORDER BY p DESC) AS precision_here
        FROM ({scores_query}) WINDOW rising AS (PARTITION BY model_name ORDER BY p))
    GROUP BY model_name"""


MODEL_METRICS = f"""
WITH report AS ({_metrics_sql(_VALID_SCORES)})
SELECT *,
    if(roc_auc IS NULL, NULL, 1 + (SELECT count(*) FROM report other WHERE other.roc_auc > own.roc_auc))::INT
        AS auc_rank
FROM report own"""

CONFUSION_CELLS = f"""
SELECT model_name, actual, predicted,
    count(*) FILTER (true_label = actual AND (p > 0.5)::INT = predicted) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ({_VALID_SCORES}))
GROUP BY ALL"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT model_name, ['Legitimate', 'Fraud'][class + 1] AS report_row,
        coalesce(avg((true_label = class)::INT) FILTER ((p > 0.5)::INT = class), 0) AS precision_score,
        coalesce(avg(((p > 0.5)::INT = class)::INT) FILTER (true_label = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (true_label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_VALID_SCORES})) GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg(((p > 0.5)::INT = true_label)::INT), count(*)
FROM ({_VALID_SCORES}) GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

_CURVE_POINTS = f"""
SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, p AS threshold,
    count(*) FILTER (true_label = 1) OVER falling AS tp, count(*) FILTER (true_label = 0) OVER falling AS fp
FROM ({_VALID_SCORES}) WINDOW falling AS (PARTITION BY model_name ORDER BY p DESC)
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM ({_VALID_SCORES})"""

ROC_POINTS = f"""
SELECT *, fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM ({_CURVE_POINTS}) WINDOW model AS (PARTITION BY model_name)"""

PRECISION_RECALL_POINTS = f"""
SELECT model_name, point_no, threshold, tp + fp AS flagged, if(point_no = 0, 1, tp / flagged) AS fraud_precision,
    coalesce(tpr, 0) AS fraud_recall
FROM ({ROC_POINTS})"""

BEST_THRESHOLDS = f"""
WITH floors AS (
    SELECT model_name, unnest([50, 80, 94]) AS floor_percent, count(*) FILTER (true_label = 1) AS frauds,
        count(*) FILTER (true_label = 1 AND p <= 0.5) AS default_fn
    FROM ({_VALID_SCORES}) GROUP BY model_name)
SELECT floors.model_name, floor_percent, threshold, tp, fp, frauds - tp AS fn,
    tp / (tp + fp) AS fraud_precision, tp / frauds AS fraud_recall, default_fn
FROM floors LEFT JOIN ({_CURVE_POINTS}) points
    ON points.model_name = floors.model_name AND point_no > 0 AND 100 * tp >= floor_percent * (tp + fp)
QUALIFY row_number() OVER (PARTITION BY floors.model_name, floor_percent ORDER BY tp DESC, threshold DESC) = 1"""

FALSE_NEGATIVES = f"""
WITH cases AS (SELECT DISTINCT * FROM ({_VALID_SCORES}))
SELECT model_name, case_id, p,
    (SELECT count(*) FROM cases other
     WHERE other.model_name = miss.model_name AND other.true_label = 0 AND other.p BETWEEN miss.p AND 0.5)
        AS extra_false_alarms,
    (SELECT count(*) FROM cases other WHERE other.case_id = miss.case_id AND other.p > 0.5) AS caught_by
FROM cases miss WHERE true_label = 1 AND p <= 0.5"""

TIER_SUMMARY = """
WITH tiered AS (
    SELECT *, unnest(['critical', 'high', 'medium', 'low']) AS risk_tier,
        unnest([p >= 0.8, p >= 0.5 AND p < 0.8, p >= 0.25 AND p < 0.5, p < 0.25]) AS inside
    FROM holdout_scores WHERE p IS NOT NULL)
SELECT model_name, risk_tier, count(*) FILTER (inside) AS n_rows, count(*) FILTER (inside AND p > 0.5) AS flagged,
    count(true_label) FILTER (inside) AS labelled, count(*) FILTER (inside AND true_label = 1) AS frauds,
    avg(100 * p) FILTER (inside) AS mean_probability, frauds / nullif(labelled, 0) AS fraud_rate,
    frauds / nullif(count(*) FILTER (true_label = 1), 0) AS share_of_frauds
FROM tiered GROUP BY model_name, risk_tier"""

DISAGREEMENTS = f"""
WITH cases AS (SELECT DISTINCT *, p > 0.5 AS flags FROM ({_VALID_SCORES}))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
    count(*) FILTER (a.flags AND b.flags) AS both_flag,
    count(*) FILTER (a.flags > b.flags) AS only_a, count(*) FILTER (b.flags > a.flags) AS only_b,
    count(*) FILTER (a.flags > b.flags AND a.true_label = 1) AS frauds_only_a,
    count(*) FILTER (b.flags > a.flags AND b.true_label = 1) AS frauds_only_b,
    avg(abs(a.p - b.p)) AS mean_abs_gap
FROM cases a JOIN cases b ON a.case_id = b.case_id AND a.model_name < b.model_name GROUP BY ALL"""


def _labelled_rows_sql(input_query: str) -> str:
    return f"""
    SELECT * FROM ({input_query}) JOIN (SELECT tx_id, split_name FROM ({SPLIT_TRANSACTIONS})) USING (tx_id)
    WHERE tx_fraud IS NOT NULL"""


def _holdout_scores_sql(model_name: str, input_query: str, features) -> str:
    holdout_query = f"{_labelled_rows_sql(input_query)} AND split_name = 'test'"
    return f"SELECT '{model_name}' AS model_name, tx_fraud AS true_label, p FROM ({scored_rows_sql(holdout_query, model_name, features)})"


_SAVED_MODEL_SCORES = f"""
{_holdout_scores_sql("forest9", SERVING_INPUTS, SERVING_FEATURES)}
UNION ALL {_holdout_scores_sql("boosted9", SERVING_INPUTS, SERVING_FEATURES)}
UNION ALL {_holdout_scores_sql("boosted16", HISTORY_FEATURES, EXTENDED_FEATURES)}"""

SAVED_MODEL_METRICS = f"""
SELECT model_name, coalesce(COLUMNS('^(n_rows|frauds|tp|fp|fn|tn)$'), 0), roc_auc,
    coalesce(average_precision, 0) AS average_precision
FROM saved_models LEFT JOIN ({_metrics_sql(_SAVED_MODEL_SCORES)}) USING (model_name)"""

SAVED_MODEL_LOSSES = f"""
SELECT split_name, round_no::INT AS round_no, count(*) AS n_rows,
    avg(ln(1 + exp(if(tx_fraud = 1, -1, 1) * (base_margin + list_sum(leaves[:round_no]))))) AS log_loss
FROM (
    SELECT *, 'boosted16' AS model_name, generate_subscripts(leaves, 1) AS round_no
    FROM ({leaf_values_sql(_labelled_rows_sql(HISTORY_FEATURES), "boosted16", EXTENDED_FEATURES)}))
JOIN saved_models USING (model_name)
GROUP BY split_name, round_no"""
