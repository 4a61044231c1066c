"""DuckDB SQL equivalents of the scoring jobs."""

from collections.abc import Sequence

from paysieve.plans.features_sql import (
    SERVING_INPUTS,
    TRANSACTIONS,
    extended_inputs_sql,
    live_inputs_sql,
)
from paysieve.plans.ingestion_sql import VALID_LINES
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES


def leaf_values_sql(source_sql: str, model_name: str, features: Sequence[str]) -> str:
    """Build a query that adds ``leaves``: each row's leaf value in every tree of a saved model."""
    return f"""
    WITH RECURSIVE
    walkers AS MATERIALIZED (
        SELECT *, row_number() OVER () AS walker, [{", ".join(features)}]::DOUBLE[] AS inputs FROM ({source_sql})),
    nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
    walks AS (
        SELECT walker, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 0)) AS tree_no, 0::BIGINT AS node_no
        FROM walkers
        UNION ALL
        SELECT walker, tree_no, if(inputs[feature_no + 1] <= threshold, left_no, right_no)
        FROM walks JOIN nodes USING (tree_no, node_no) JOIN walkers USING (walker) WHERE feature_no >= 0)
    SELECT * EXCLUDE (walker, inputs)
    FROM walkers JOIN (
        SELECT walker, list(leaf_value ORDER BY tree_no) AS leaves
        FROM walks JOIN nodes USING (tree_no, node_no) WHERE feature_no < 0 GROUP BY walker) USING (walker)"""


def scored_rows_sql(
    source_sql: str, model_name: str, features: Sequence[str] = SERVING_FEATURES
) -> str:
    """Build a query that adds a saved model's score ``p`` and the prediction columns derived from it."""
    metadata_clause = f"FROM saved_models WHERE model_name = '{model_name}'"
    return f"""
    SELECT *, (p > 0.5)::INT AS prediction, if(p > 0.5, 'Fraud', 'Legitimate') AS label,
        round(100 * p, 2) AS probability,
        CASE WHEN p >= 0.8 THEN 'critical' WHEN p >= 0.5 THEN 'high' WHEN p >= 0.25 THEN 'medium' ELSE 'low' END
            AS risk_tier
    FROM (
        SELECT * EXCLUDE (leaves),
            if((SELECT model_kind {metadata_clause}) = 'forest', list_sum(leaves) / len(leaves),
               1 / (1 + exp(-(SELECT base_margin {metadata_clause}) - list_sum(leaves)))) AS p
        FROM ({leaf_values_sql(source_sql, model_name, features)}))"""


REASON_CODES = """
    coalesce(nullif(concat_ws(',',
        if(tx_amount > 500, 'high_amount', NULL),
        if(cust_avg_amount > 0 AND amount_deviation > 1.5 * cust_avg_amount, 'above_usual_spend', NULL),
        if(tx_hour NOT BETWEEN 5 AND 22, 'odd_hour', NULL),
        if(terminal_fraud_rate > 0.05, 'risky_terminal', NULL),
        if(cust_tx_count = 0, 'new_customer', NULL)), ''), 'no_rule_fired') AS reason_codes"""

_SCORED_HISTORY = scored_rows_sql(SERVING_INPUTS, "forest9")

TRANSACTION_SCORES = f"SELECT tx_id, p, prediction, label, probability, risk_tier FROM ({_SCORED_HISTORY})"

DAILY_SCORES = f"""
SELECT line_id, file_date, p, prediction, risk_tier, {REASON_CODES}
FROM ({scored_rows_sql(live_inputs_sql(VALID_LINES, "line_id, file_date"), "boosted9")})"""

PRIMARY_SCORES = f"""
SELECT line_id, file_date, cust_avg_amount_7d, cust_tx_count_7d, amount_deviation_7d, terminal_tx_count,
    terminal_fraud_rate, terminal_avg_amount, amount_to_cust_avg_ratio, amount_to_term_avg_ratio, p, prediction,
    risk_tier
FROM ({scored_rows_sql(extended_inputs_sql(VALID_LINES, "line_id, file_date"), "boosted16", EXTENDED_FEATURES)})"""

TRANSACTION_REASONS = f"""
SELECT tx_id, {REASON_CODES},
    if(terminal_fraud_rate > 0.05, printf('%.1f%%', 100 * terminal_fraud_rate), NULL) AS terminal_percent
FROM ({SERVING_INPUTS})"""

RULE_EFFECTIVENESS = f"""
WITH labelled AS (SELECT tx_fraud, prediction, {REASON_CODES} FROM ({_SCORED_HISTORY}) WHERE tx_fraud IS NOT NULL),
every_code AS (
    SELECT *, unnest(['high_amount', 'above_usual_spend', 'odd_hour', 'risky_terminal', 'new_customer',
                      'no_rule_fired']) AS reason_code
    FROM (SELECT * FROM labelled UNION ALL SELECT NULL, NULL, ''))
SELECT reason_code, count(*) FILTER (fired) AS hits, count(*) FILTER (reason_codes = reason_code) AS sole_hits,
    count(*) FILTER (fired AND tx_fraud = 1) AS frauds,
    count(*) FILTER (fired AND tx_fraud = 1 AND prediction = 0) AS frauds_model_missed,
    coalesce(frauds / nullif(hits, 0), 0) AS fraud_precision,
    coalesce(frauds / nullif(sum(tx_fraud), 0), 0) AS fraud_recall
FROM (SELECT *, list_contains(string_split(reason_codes, ','), reason_code) AS fired FROM every_code)
GROUP BY reason_code"""

REVIEW_QUEUE = f"""
SELECT tx_datetime::DATE AS tx_date,
    row_number() OVER (PARTITION BY tx_datetime::DATE ORDER BY p DESC, tx_amount DESC, tx_id)::INT AS rank_no,
    tx_id, tx_amount, p, prediction, risk_tier, {REASON_CODES}
FROM ({_SCORED_HISTORY}) WHERE tx_datetime IS NOT NULL QUALIFY rank_no <= 20"""

CARD_PRECISION = f"""
SELECT tx_date, count(*) AS n_cards, count(*) FILTER (defrauded) AS defrauded_cards,
    count(*) FILTER (place <= 20) AS called_cards, count(*) FILTER (place <= 20 AND defrauded) AS caught_cards,
    caught_cards / called_cards AS card_precision,
    coalesce(caught_cards / nullif(defrauded_cards, 0), 0) AS card_recall
FROM (
    SELECT tx_date, bool_or(tx_fraud = 1) AS defrauded,
        row_number() OVER (PARTITION BY tx_date ORDER BY max(p) DESC, customer_id) AS place
    FROM ({_SCORED_HISTORY})
    JOIN (SELECT tx_id, tx_datetime::DATE AS tx_date, customer_id FROM card_transactions) USING (tx_id)
    WHERE tx_date IS NOT NULL AND customer_id IS NOT NULL AND tx_fraud IS NOT NULL
    GROUP BY tx_date, customer_id)
GROUP BY tx_date"""

DAILY_PERFORMANCE = f"""
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_rows, count(*) FILTER (p > 0.5) AS flagged,
    count(*) FILTER (p > 0.5 AND tx_fraud = 1) AS tp, count(*) FILTER (p > 0.5 AND tx_fraud = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND tx_fraud = 1) AS fn, count(*) FILTER (p <= 0.5 AND tx_fraud = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS fraud_recall,
    coalesce(sum(tx_amount) FILTER (p > 0.5 AND tx_fraud = 1), 0) AS amount_caught,
    coalesce(sum(tx_amount) FILTER (p <= 0.5 AND tx_fraud = 1), 0) AS amount_missed
FROM ({scored_rows_sql(live_inputs_sql(TRANSACTIONS, "tx_datetime, tx_fraud"), "forest9")})
WHERE tx_datetime IS NOT NULL GROUP BY tx_date"""


def _burst_window_sql(key: str) -> str:
    return f"""OVER (PARTITION BY {key} ORDER BY tx_datetime::DATE
                     RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING)"""


def _in_burst_sql(key: str, condition: str, threshold_pct: int) -> str:
    return f"""{key} IS NOT NULL AND tx_datetime IS NOT NULL
        AND 100 * (count(*) FILTER ({condition}) {_burst_window_sql(key)} - 1) > {threshold_pct} * (count(*) {_burst_window_sql(key)} - 1)"""


def _fraud_rate_sql(key: str, condition: str) -> str:
    return f"if({key} IS NULL OR tx_datetime IS NULL, 0, avg(({condition})::INT) {_burst_window_sql(key)})"


SCENARIO_BREAKDOWN = f"""
WITH by_terminal AS (
    SELECT *, {_in_burst_sql("terminal_id", "tx_fraud = 1", 20)} AS compromised
    FROM ({TRANSACTIONS}) WHERE tx_fraud IS NOT NULL),
scenarios AS (
    SELECT tx_id, CASE
        WHEN compromised THEN 'terminal_compromise'
        WHEN {_in_burst_sql("customer_id", "tx_fraud = 1 AND NOT compromised", 5)} THEN 'leaked_credentials'
        WHEN tx_amount > 200 THEN 'high_value'
        WHEN {_fraud_rate_sql("terminal_id", "tx_fraud = 1")}
            > {_fraud_rate_sql("customer_id", "tx_fraud = 1 AND NOT compromised")} THEN 'terminal_compromise'
        ELSE 'leaked_credentials' END AS scenario
    FROM by_terminal)
SELECT scenario, count(*) AS frauds, count(*) FILTER (p > 0.5) AS caught, frauds - caught AS missed,
    caught / frauds AS fraud_recall, avg(tx_amount) AS avg_amount,
    sum(if(p > 0.5, tx_amount, 0)) AS amount_caught, sum(if(p > 0.5, 0, tx_amount)) AS amount_missed
FROM scenarios JOIN ({_SCORED_HISTORY}) USING (tx_id) WHERE tx_fraud = 1 GROUP BY scenario"""
