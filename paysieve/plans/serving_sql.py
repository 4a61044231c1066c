"""DuckDB SQL equivalents of the serving jobs."""

from paysieve.functions.attributions import FEATURE_LABELS
from paysieve.plans.explanation_sql import attributions_sql, ranked_attributions_sql
from paysieve.plans.requests_sql import (
    DECODED_REQUESTS,
    MISSING_FIELDS,
    REQUEST_INPUTS,
    request_inputs_sql,
)
from paysieve.plans.scoring_sql import REASON_CODES, scored_rows_sql


def _attribution_bars_sql(source_sql: str) -> str:
    return f"""
    SELECT *, coalesce(
        floor(abs(shap_value) / nullif(max(abs(shap_value)) OVER (PARTITION BY request_id), 0) * 100 + 0.5), 0
    )::INT AS bar_percent
    FROM ({ranked_attributions_sql(attributions_sql(source_sql, "request_id", "forest9"), "request_id", 5)})"""


LABELLED_ATTRIBUTIONS = f"""
SELECT request_id, feature, rank_no, {list(FEATURE_LABELS.values())}[feature_no + 1] AS feature_label,
    shap_value, input_value, if(shap >= 0, 'up', 'down') AS direction, bar_percent
FROM scoring_requests JOIN ({_attribution_bars_sql(REQUEST_INPUTS)}) USING (request_id)"""

REQUEST_OUTCOMES = f"""
WITH model_inputs AS MATERIALIZED (SELECT DISTINCT * FROM ({REQUEST_INPUTS}))
SELECT request_id, if(p IS NULL, 'Invalid or empty JSON body', NULL) AS error, prediction, label, probability,
    risk_tier, reason_codes, feature AS top_feature, shap_value AS top_shap_value
FROM scoring_requests
LEFT JOIN (SELECT *, {REASON_CODES} FROM ({scored_rows_sql("FROM model_inputs", "forest9")})) USING (request_id)
LEFT JOIN (SELECT * FROM ({_attribution_bars_sql("FROM model_inputs")}) WHERE rank_no = 1) USING (request_id)"""

_REQUESTS_WITHOUT_IDS = f"""
SELECT * REPLACE (NULL::BIGINT AS customer_id, NULL::BIGINT AS terminal_id)
FROM ({DECODED_REQUESTS}) WHERE missing_fields = ''"""

FORM_OUTCOMES = f"""
WITH model_inputs AS MATERIALIZED (SELECT DISTINCT * FROM ({request_inputs_sql(_REQUESTS_WITHOUT_IDS)}))
SELECT request_id, missing_fields, prediction, probability, risk_tier, bar_features, bar_percents
FROM ({MISSING_FIELDS})
LEFT JOIN ({scored_rows_sql("FROM model_inputs", "forest9")}) USING (request_id)
LEFT JOIN (
    SELECT request_id, string_agg(feature, ',' ORDER BY rank_no) AS bar_features,
        string_agg(bar_percent::VARCHAR, ',' ORDER BY rank_no) AS bar_percents
    FROM ({_attribution_bars_sql("FROM model_inputs")}) GROUP BY request_id) USING (request_id)"""
