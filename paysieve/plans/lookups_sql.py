"""DuckDB reference queries for the lookup jobs."""

from paysieve.plans.features_sql import (
    DEDUPLICATED_CUSTOMER_LOOKUP,
    DEDUPLICATED_TERMINAL_LOOKUP,
    TRANSACTIONS,
)

CUSTOMER_PROFILES = f"""
SELECT customer_id, avg(tx_amount) AS avg_amount, count(tx_amount) AS tx_count
FROM ({TRANSACTIONS}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TERMINAL_PROFILES = f"""
SELECT terminal_id, count(tx_amount) AS tx_count, avg(tx_amount) AS avg_amount, avg(tx_fraud) AS fraud_rate
FROM ({TRANSACTIONS}) WHERE terminal_id IS NOT NULL GROUP BY terminal_id"""


def _join_saved_and_new_sql(
    lookup_sql: str, join_key: str, transactions_sql: str = TRANSACTIONS
) -> str:
    return f"""
    (SELECT *, true AS present FROM ({lookup_sql})) saved
    FULL JOIN (
        SELECT {join_key}, count(*) AS payments, count(tx_amount) AS amounts, sum(tx_amount) AS total,
            count(tx_fraud) AS labels, sum(tx_fraud) AS frauds
        FROM ({transactions_sql}) WHERE {join_key} IS NOT NULL GROUP BY {join_key}) USING ({join_key})"""


def _merged_mean_sql(saved_mean: str, new_sum: str, new_count: str) -> str:
    weight = f"if(saved.tx_count > 0 AND {saved_mean} IS NOT NULL, saved.tx_count, 0)"
    return f"(coalesce({weight} * {saved_mean}, 0) + coalesce({new_sum}, 0)) / nullif({weight} + coalesce({new_count}, 0), 0)"


_MERGE_OUTCOME_EXPR = "CASE WHEN present IS NULL THEN 'inserted' WHEN payments IS NULL THEN 'kept' ELSE 'updated' END"


def merged_customers_sql(transactions_sql: str) -> str:
    """Build a query that merges a batch of transactions into the saved customer lookup."""
    return f"""
    SELECT customer_id, {_merged_mean_sql("saved.avg_amount", "total", "amounts")} AS avg_amount,
        if(saved.tx_count > 0 AND saved.avg_amount IS NOT NULL, saved.tx_count, 0) + coalesce(amounts, 0) AS tx_count,
        {_MERGE_OUTCOME_EXPR} AS outcome
    FROM {_join_saved_and_new_sql(DEDUPLICATED_CUSTOMER_LOOKUP, "customer_id", transactions_sql)}"""


def merged_terminals_sql(transactions_sql: str) -> str:
    """Build a query that merges a batch of transactions into the saved terminal lookup."""
    return f"""
    SELECT terminal_id, if(saved.tx_count > 0, saved.tx_count, 0) + coalesce(amounts, 0) AS tx_count,
        {_merged_mean_sql("saved.avg_amount", "total", "amounts")} AS avg_amount,
        {_merged_mean_sql("saved.fraud_rate", "frauds", "labels")} AS fraud_rate,
        {_MERGE_OUTCOME_EXPR} AS outcome
    FROM {_join_saved_and_new_sql(DEDUPLICATED_TERMINAL_LOOKUP, "terminal_id", transactions_sql)}"""


MERGED_CUSTOMERS = merged_customers_sql(TRANSACTIONS)

MERGED_TERMINALS = merged_terminals_sql(TRANSACTIONS)

TERMINAL_DRIFT = f"""
SELECT terminal_id, fraud_rate AS saved_rate, frauds / nullif(labels, 0) AS current_rate,
    coalesce(payments, 0) AS n_rows,
    CASE
        WHEN present IS NULL THEN 'new'
        WHEN payments IS NULL THEN 'gone'
        WHEN current_rate > 0.05 AND saved_rate > 0.05 THEN 'still_risky'
        WHEN current_rate > 0.05 THEN 'became_risky'
        WHEN saved_rate > 0.05 THEN 'became_safe'
        ELSE 'still_safe'
    END AS drift
FROM {_join_saved_and_new_sql(DEDUPLICATED_TERMINAL_LOOKUP, "terminal_id")}"""
