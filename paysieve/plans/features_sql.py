"""DuckDB reference queries for the feature jobs."""

from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES


def _nan_to_null_sql(column: str) -> str:
    """Convert NaN to null by text match: DuckDB may optimize ``isnan`` away, as Parquet statistics omit NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"


TRANSACTIONS = (
    f"SELECT * REPLACE ({_nan_to_null_sql('tx_amount')}) FROM card_transactions"
)

SPLIT_TRANSACTIONS = f"""
SELECT *, if(row_number() OVER (ORDER BY tx_datetime NULLS LAST, tx_id) <= count(*) OVER () * 4 // 5,
             'train', 'test') AS split_name
FROM ({TRANSACTIONS})"""

DEDUPLICATED_CUSTOMER_LOOKUP = f"""
SELECT customer_id, {_nan_to_null_sql("avg_amount")}, tx_count
FROM customer_lookup WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY entry_id) = 1"""

DEDUPLICATED_TERMINAL_LOOKUP = f"""
SELECT terminal_id, tx_count, {_nan_to_null_sql("avg_amount")}, {_nan_to_null_sql("fraud_rate")}
FROM terminal_lookup WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY entry_id) = 1"""

_CALENDAR_EXPRS = """
    hour(tx_datetime)::INT AS tx_hour,
    day(tx_datetime)::INT AS tx_day,
    (isodow(tx_datetime) - 1)::INT AS tx_dayofweek,
    if(isodow(tx_datetime) IN (6, 7), 1, 0) AS is_weekend,
    if(hour(tx_datetime) < 6, 1, 0) AS is_night"""


def _fill_nulls_sql(features) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in features)


def _entity_stats_sql(source_sql: str, frame: str = "", counts: str = "true") -> str:
    """Build a query adding calendar features, plus customer and terminal statistics over rows matching ``counts``."""

    def window_expr(agg_expr: str, key: str) -> str:
        return f"if({key} IS NULL, NULL, {agg_expr} FILTER ({counts}) OVER (PARTITION BY {key} {frame}))"

    return f"""
    SELECT *, {_CALENDAR_EXPRS},
        {window_expr("avg(tx_amount)", "customer_id")} AS cust_avg_amount,
        {window_expr("count(tx_amount)", "customer_id")} AS cust_tx_count,
        tx_amount - cust_avg_amount AS amount_deviation,
        {window_expr("count(tx_amount)", "terminal_id")} AS terminal_tx_count,
        {window_expr("avg(tx_amount)", "terminal_id")} AS terminal_avg_amount,
        {window_expr("avg(tx_fraud)", "terminal_id")} AS terminal_fraud_rate
    FROM ({source_sql})"""


TIME_FEATURES = f"SELECT tx_id, {_CALENDAR_EXPRS} FROM card_transactions"

BASIC_FEATURES = f"SELECT tx_id, {', '.join(SERVING_FEATURES)}, tx_fraud FROM ({_entity_stats_sql(TRANSACTIONS)})"

SERVING_INPUTS = f"""
SELECT tx_id, tx_datetime, {_fill_nulls_sql(SERVING_FEATURES)}, tx_fraud FROM ({_entity_stats_sql(TRANSACTIONS)})"""


def _extended_features_sql(stats_sql: str) -> str:
    return f"""
    SELECT *,
        cust_avg_amount AS cust_avg_amount_7d, cust_avg_amount AS cust_avg_amount_30d,
        cust_tx_count AS cust_tx_count_7d, cust_tx_count AS cust_tx_count_30d,
        tx_amount - cust_avg_amount AS amount_deviation_7d, tx_amount - cust_avg_amount AS amount_deviation_30d,
        coalesce(tx_amount / nullif(cust_avg_amount, 0), 1) AS amount_to_cust_avg_ratio,
        coalesce(tx_amount / nullif(terminal_avg_amount, 0), 1) AS amount_to_term_avg_ratio
    FROM ({stats_sql})"""


def history_inputs_sql(source_sql: str, leading_cols: str, trailing_cols: str) -> str:
    """Build a query selecting ``leading_cols``, the full-history extended features and ``trailing_cols``."""
    return f"SELECT {leading_cols}, {_fill_nulls_sql(EXTENDED_FEATURES)}, {trailing_cols} FROM ({_extended_features_sql(_entity_stats_sql(source_sql))})"


HISTORY_FEATURES = history_inputs_sql(
    TRANSACTIONS, "tx_id, tx_datetime, customer_id, terminal_id", "tx_fraud"
)


def _customer_window_sql(suffix: str, null_condition: str, frame: str) -> str:
    window = f"OVER (PARTITION BY customer_id ORDER BY {frame})"
    return f"""
        if({null_condition}, NULL, avg(tx_amount) {window}) AS cust_avg_amount_{suffix},
        if({null_condition}, NULL, count(tx_amount) {window}) AS cust_tx_count_{suffix},
        tx_amount - cust_avg_amount_{suffix} AS amount_deviation_{suffix}"""


ROLLING_FEATURES = f"""
SELECT tx_id, {", ".join(EXTENDED_FEATURES)}, tx_fraud
FROM (
    SELECT *,
        {_customer_window_sql("7d", "customer_id IS NULL", "tx_datetime NULLS LAST, tx_id ROWS 4 PRECEDING")},
        {_customer_window_sql("30d", "customer_id IS NULL", "tx_datetime NULLS LAST, tx_id ROWS 9 PRECEDING")},
        tx_amount / nullif(cust_avg_amount_7d + 1, 0) AS amount_to_cust_avg_ratio,
        tx_amount / nullif(terminal_avg_amount + 1, 0) AS amount_to_term_avg_ratio
    FROM ({_entity_stats_sql(TRANSACTIONS)}))"""

LEAK_FREE_FEATURES = f"""
SELECT tx_id, split_name, {_fill_nulls_sql(SERVING_FEATURES)}, tx_fraud
FROM ({_entity_stats_sql(SPLIT_TRANSACTIONS, counts="split_name = 'train'")})"""

_STRICTLY_EARLIER_FRAME = (
    "ORDER BY tx_datetime NULLS FIRST RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"
)

POINT_IN_TIME_FEATURES = f"""
SELECT tx_id, {_fill_nulls_sql(SERVING_FEATURES)}, tx_fraud
FROM ({_entity_stats_sql(TRANSACTIONS, _STRICTLY_EARLIER_FRAME, counts="tx_datetime IS NOT NULL")})"""

_MISSING_CUSTOMER_OR_TIME = "customer_id IS NULL OR tx_datetime IS NULL"

CUSTOMER_TIME_WINDOWS = f"""
SELECT tx_id,
    {_customer_window_sql("7d", _MISSING_CUSTOMER_OR_TIME, "tx_datetime RANGE INTERVAL 168 HOURS PRECEDING")},
    {_customer_window_sql("30d", _MISSING_CUSTOMER_OR_TIME, "tx_datetime RANGE INTERVAL 720 HOURS PRECEDING")}
FROM ({TRANSACTIONS})"""

TERMINAL_TIME_WINDOWS = f"""
SELECT tx_id,
    if(placed, count(tx_amount) OVER month, NULL) AS terminal_tx_count_30d,
    if(placed, avg(tx_amount) OVER month, NULL) AS terminal_avg_amount_30d,
    if(placed, avg(tx_fraud) OVER month, NULL) AS terminal_fraud_rate_30d
FROM (SELECT *, terminal_id IS NOT NULL AND tx_datetime IS NOT NULL AS placed FROM ({TRANSACTIONS}))
WINDOW month AS (
    PARTITION BY terminal_id ORDER BY tx_datetime
    RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""


def _join_lookups_sql(source_sql: str) -> str:
    return f"""
    SELECT payment.*, {_CALENDAR_EXPRS},
        customer.customer_id IS NOT NULL AS customer_known,
        terminal.terminal_id IS NOT NULL AS terminal_known,
        customer.avg_amount AS cust_avg_amount,
        customer.tx_count AS cust_tx_count,
        coalesce(tx_amount, 0) - coalesce(customer.avg_amount, 0) AS amount_deviation,
        terminal.tx_count AS terminal_tx_count,
        terminal.avg_amount AS terminal_avg_amount,
        terminal.fraud_rate AS terminal_fraud_rate
    FROM ({source_sql}) payment
    LEFT JOIN ({DEDUPLICATED_CUSTOMER_LOOKUP}) customer ON customer.customer_id = payment.customer_id
    LEFT JOIN ({DEDUPLICATED_TERMINAL_LOOKUP}) terminal ON terminal.terminal_id = payment.terminal_id"""


def live_inputs_sql(source_sql: str, passthrough_cols: str) -> str:
    """Build a query selecting ``passthrough_cols`` and the serving features derived from the saved lookups."""
    return f"SELECT {passthrough_cols}, {_fill_nulls_sql(SERVING_FEATURES)} FROM ({_join_lookups_sql(source_sql)})"


def extended_inputs_sql(source_sql: str, passthrough_cols: str) -> str:
    """Build a query selecting ``passthrough_cols`` and the extended features derived from the saved lookups."""
    return f"SELECT {passthrough_cols}, {_fill_nulls_sql(EXTENDED_FEATURES)} FROM ({_extended_features_sql(_join_lookups_sql(source_sql))})"


LIVE_FEATURES = live_inputs_sql(TRANSACTIONS, "tx_id, customer_known, terminal_known")
