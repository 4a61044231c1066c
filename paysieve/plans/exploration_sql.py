"""DuckDB reference queries for the exploration jobs."""

from paysieve import schemas
from paysieve.plans.features_sql import SPLIT_TRANSACTIONS, TRANSACTIONS

_COUNT_EXPRS = "count(*) AS n_rows, count(tx_fraud) AS labelled, count(*) FILTER (tx_fraud = 1) AS frauds"

STAGE_SUMMARY = f"""
WITH split AS ({SPLIT_TRANSACTIONS}),
real_stages AS (
    SELECT 'loaded' AS stage, count(DISTINCT file_date) AS n_files, {_COUNT_EXPRS} FROM split
    UNION ALL SELECT 'train', count(DISTINCT file_date), {_COUNT_EXPRS} FROM split WHERE split_name = 'train'
    UNION ALL SELECT 'test', count(DISTINCT file_date), {_COUNT_EXPRS} FROM split WHERE split_name = 'test')
SELECT *, frauds / nullif(labelled, 0) AS fraud_rate
FROM (
    SELECT * FROM real_stages
    UNION ALL
    SELECT 'resampled', NULL, labelled + added, labelled + added, frauds + added
    FROM (SELECT *, greatest(0, (labelled - frauds) // 10 - frauds) AS added FROM real_stages)
    WHERE stage = 'train')"""

CLASS_SHARES = """
SELECT tx_fraud, count(*) AS n_rows, n_rows / (SELECT count(tx_fraud) FROM card_transactions) AS class_share,
    row_number() OVER (ORDER BY count(*) DESC, tx_fraud)::INT AS rank_no
FROM card_transactions WHERE tx_fraud IS NOT NULL GROUP BY tx_fraud"""

MISSING_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, {index} AS column_no, '{data_type}' AS data_type,
        count({name}) AS present, count(*) - count({name}) AS missing FROM ({TRANSACTIONS})"""
    for index, (name, data_type) in enumerate(
        column.split() for column in schemas.TRANSACTIONS.split(",")
    )
)

EARLIEST_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY tx_datetime NULLS LAST, tx_id) - 1)::INT AS time_position,
    * EXCLUDE (file_date)
FROM ({TRANSACTIONS}) QUALIFY time_position < 5"""

BOX_STATS = f"""
WITH amounts AS (SELECT tx_fraud, tx_amount FROM ({TRANSACTIONS}) WHERE tx_fraud + tx_amount IS NOT NULL),
boxes AS (
    SELECT tx_fraud, quantile_cont(tx_amount, 0.25) AS q1, quantile_cont(tx_amount, 0.5) AS q2,
        quantile_cont(tx_amount, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM amounts GROUP BY tx_fraud)
SELECT tx_fraud, count(*) AS n_rows, q1, q2, q3,
    min(tx_amount) FILTER (tx_amount >= low) AS whisker_low,
    max(tx_amount) FILTER (tx_amount <= high) AS whisker_high,
    count(*) FILTER (tx_amount < low) AS outliers_low,
    count(*) FILTER (tx_amount > high) AS outliers_high
FROM amounts JOIN boxes USING (tx_fraud) GROUP BY tx_fraud, q1, q2, q3"""

HOURS_OF_THE_WEEK = f"""
SELECT (slot // 24)::INT AS tx_dayofweek, (slot % 24)::INT AS tx_hour, count(tx_id) AS n_rows,
    count(tx_fraud) AS labelled, count(*) FILTER (tx_fraud = 1) AS frauds, avg(tx_fraud) AS fraud_rate,
    avg(tx_amount) AS avg_amount
FROM range(168) week(slot)
LEFT JOIN ({TRANSACTIONS}) ON slot = (isodow(tx_datetime) - 1) * 24 + hour(tx_datetime)
GROUP BY slot"""

RISKY_EPISODES = """
WITH placed AS (
    SELECT *, date_trunc('week', tx_datetime)::DATE AS monday FROM card_transactions
    WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL),
risky AS (
    SELECT terminal_id, monday,
        lag(monday) OVER (PARTITION BY terminal_id ORDER BY monday) IS DISTINCT FROM monday - 7 AS opens
    FROM placed GROUP BY terminal_id, monday HAVING 20 * sum(tx_fraud) > count(tx_fraud)),
episodes AS (
    SELECT *, max(monday) FILTER (opens) OVER (PARTITION BY terminal_id ORDER BY monday) AS first_week FROM risky)
SELECT terminal_id, first_week, count(DISTINCT monday)::INT AS n_weeks, count(*) AS n_rows,
    count(*) FILTER (tx_fraud = 1) AS frauds, avg(tx_fraud) AS fraud_rate,
    count(DISTINCT customer_id) AS customers_exposed
FROM placed JOIN episodes USING (terminal_id, monday) GROUP BY terminal_id, first_week"""
