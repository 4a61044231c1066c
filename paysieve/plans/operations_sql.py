"""DuckDB reference queries for the jobs that operate a deployed service."""

from paysieve.plans.features_sql import TRANSACTIONS, extended_inputs_sql
from paysieve.plans.ingestion_sql import VALID_LINES
from paysieve.plans.lookups_sql import merged_customers_sql, merged_terminals_sql
from paysieve.plans.requests_sql import DECODED_REQUESTS, request_inputs_sql
from paysieve.plans.scoring_sql import PRIMARY_SCORES, scored_rows_sql
from paysieve.schemas import EXTENDED_FEATURES

TUNED_VERDICTS = f"""
WITH points AS (
    SELECT p, sum(sum(tx_fraud)) OVER above AS tp, sum(count(*)) OVER above AS flagged
    FROM ({scored_rows_sql(extended_inputs_sql(TRANSACTIONS, "tx_fraud"), "boosted16", EXTENDED_FEATURES)})
    WHERE tx_fraud IS NOT NULL GROUP BY p WINDOW above AS (ORDER BY p DESC)),
thresholds AS (
    SELECT floor_percent, first(p ORDER BY tp DESC, p DESC) AS threshold
    FROM (SELECT unnest([50, 80, 94]) AS floor_percent) LEFT JOIN points ON 100 * tp >= floor_percent * flagged
    GROUP BY floor_percent)
SELECT line_id, floor_percent, file_date, p, threshold, coalesce(p >= threshold, p > 0.5)::INT AS prediction,
    if(coalesce(p >= threshold, p > 0.5), 'Fraud', 'Legitimate') AS label, (p > 0.5)::INT AS default_prediction,
    risk_tier
FROM (SELECT *, unnest([50, 80, 94]) AS floor_percent FROM ({PRIMARY_SCORES})) JOIN thresholds USING (floor_percent)"""

_UPDATED_TRANSACTIONS = f"""
SELECT * FROM ({TRANSACTIONS}) WHERE file_date NOT IN (SELECT file_date FROM daily_file_lines)
UNION ALL BY NAME SELECT * FROM ({VALID_LINES})"""


def _scores_after_merge_sql(transactions_sql: str) -> str:
    lookup_queries = merged_customers_sql(transactions_sql), merged_terminals_sql(
        transactions_sql
    )
    return scored_rows_sql(
        request_inputs_sql(DECODED_REQUESTS, *lookup_queries), "forest9"
    )


REFRESHED_RESPONSES = f"""
SELECT request_id, cust_avg_amount, cust_tx_count, terminal_tx_count, terminal_fraud_rate, p_before, p, prediction,
    risk_tier
FROM ({_scores_after_merge_sql(_UPDATED_TRANSACTIONS)})
JOIN (SELECT DISTINCT request_id, p AS p_before FROM ({_scores_after_merge_sql(TRANSACTIONS)})) USING (request_id)"""
