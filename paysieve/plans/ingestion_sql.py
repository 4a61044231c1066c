"""DuckDB reference queries for the ingestion jobs."""

from paysieve.plans.features_sql import TRANSACTIONS


def json_members_sql(table: str, json_col: str) -> str:
    """Build a query adding each strict JSON object's keys (``names``) and values (``contents``) in reverse order."""
    masked_json = rf"""regexp_replace({json_col}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_strict = rf"NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"""
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS contents
    FROM (
        SELECT *, if(json_valid({json_col}) AND {is_strict} AND regexp_matches({json_col}, '^\\s*\\{{'), {json_col}, NULL)
            AS document
        FROM {table})"""


def json_member_sql(key: str) -> str:
    """Build an expression for the raw JSON value of ``key``, or null if it is missing or JSON null."""
    return f"nullif(contents[list_position(names, '{key}')]::VARCHAR, 'null')"


def _parse_integer_sql(column: str) -> str:
    decimal_expr = f"TRY_CAST({column} AS DECIMAL(38, 18))"
    return f"if({decimal_expr} = floor({decimal_expr}), TRY_CAST({decimal_expr} AS BIGINT), NULL)"


_TIME_PATTERN = (
    r'" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *"'
)

PARSED_LINES = f"""
WITH texts AS (
    SELECT line_id, file_date, document,
        {json_member_sql("TX_DATETIME")} AS time_text, {json_member_sql("CUSTOMER_ID")} AS customer_text,
        {json_member_sql("TERMINAL_ID")} AS terminal_text, {json_member_sql("TX_AMOUNT")} AS amount_text,
        {json_member_sql("TX_FRAUD")} AS label_text
    FROM ({json_members_sql("daily_file_lines", "line_text")})),
typed AS (
    SELECT line_id, file_date,
        if(regexp_full_match(time_text, '{_TIME_PATTERN}'), TRY_CAST(trim(time_text, '" ') AS TIMESTAMP), NULL)
            AS paid_at,
        {_parse_integer_sql("customer_text")} AS customer,
        {_parse_integer_sql("terminal_text")} AS terminal,
        if(isfinite(TRY_CAST(amount_text AS DOUBLE)), TRY_CAST(amount_text AS DOUBLE), NULL) AS amount,
        CASE TRY_CAST(label_text AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS fraud,
        CASE
            WHEN document IS NULL THEN 'bad_json'
            WHEN time_text IS NOT NULL AND paid_at IS NULL THEN 'bad_time'
            WHEN list_count([customer_text, terminal_text, amount_text, label_text])
                > list_count([customer, terminal, amount, fraud]) THEN 'bad_value'
        END AS error
    FROM texts)
SELECT line_id, file_date, error,
    if(error IS NULL, row_number() OVER (ORDER BY error NULLS FIRST, file_date, line_id) - 1, NULL) AS tx_id,
    if(error IS NULL, paid_at, NULL) AS tx_datetime,
    if(error IS NULL, customer, NULL) AS customer_id,
    if(error IS NULL, terminal, NULL) AS terminal_id,
    if(error IS NULL, amount, NULL) AS tx_amount,
    if(error IS NULL, fraud, NULL) AS tx_fraud
FROM typed"""

VALID_LINES = (
    f"SELECT * EXCLUDE (error, tx_id) FROM ({PARSED_LINES}) WHERE error IS NULL"
)

COLUMN_PRESENCE = f"""
WITH objects AS (SELECT * FROM ({json_members_sql("daily_file_lines", "line_text")}) WHERE document IS NOT NULL)
SELECT file_date, column_name, count(*) AS n_rows,
    count(*) FILTER (list_contains(names, column_name)) AS with_key,
    count(*) FILTER (contents[list_position(names, column_name)]::VARCHAR != 'null') AS filled
FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(names))) FROM objects)) AS column_name FROM objects)
GROUP BY ALL"""

DELIVERY_OUTCOMES = f"""
WITH stored AS ({TRANSACTIONS}), delivered AS ({PARSED_LINES}),
everything AS (
    SELECT file_date, tx_amount, tx_fraud, true AS was_stored,
        file_date NOT IN (SELECT file_date FROM delivered) AS stays
    FROM stored
    UNION ALL
    SELECT file_date, tx_amount, tx_fraud, false, error IS NULL FROM delivered)
SELECT file_date,
    CASE WHEN bool_and(was_stored) THEN 'kept' WHEN bool_or(was_stored) THEN 'replaced' ELSE 'added' END AS outcome,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored AND NOT stays) AS quarantined,
    count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (stays AND tx_fraud = 1) AS frauds_after,
    count(*) FILTER (stays AND tx_fraud IS NULL) AS unlabelled_after,
    coalesce(sum(tx_amount) FILTER (stays), 0) AS amount_after
FROM everything GROUP BY file_date"""

SORTED_POSITIONS = """
SELECT tx_id, tx_datetime, customer_id,
    row_number() OVER (ORDER BY tx_datetime NULLS LAST, tx_id) - 1 AS time_position,
    row_number() OVER (ORDER BY customer_id NULLS LAST, tx_datetime NULLS LAST, tx_id) - 1 AS customer_position
FROM card_transactions"""
