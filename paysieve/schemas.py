"""Table schemas and ordered model feature lists."""

TRANSACTIONS = (
    "tx_id bigint, tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, "
    "tx_amount double, tx_fraud int, file_date date"
)
DAILY_LINES = "line_id bigint, file_date date, line_text string"
REQUESTS = "request_id bigint, received_at timestamp_ntz, body string"
CUSTOMER_LOOKUP = (
    "entry_id bigint, customer_id bigint, avg_amount double, tx_count bigint"
)
TERMINAL_LOOKUP = "entry_id bigint, terminal_id bigint, tx_count bigint, avg_amount double, fraud_rate double"
HOLDOUT_SCORES = "case_id bigint, model_name string, true_label int, p double"
SAVED_MODELS = "model_name string, model_kind string, feature_names array<string>, base_margin double"
MODEL_NODES = (
    "model_name string, tree_no bigint, node_no bigint, feature_no int, threshold double, "
    "left_no bigint, right_no bigint, cover double, leaf_value double"
)
LIVE_LOOKUPS = "entity string, entity_id bigint, tx_count bigint, avg_amount double, fraud_rate double"
THRESHOLDS = "model_name string, floor_percent int, threshold double, fraud_precision double, fraud_recall double"
CALIBRATION = "model_name string, p double, calibrated_p double"

TABLES = {
    "card_transactions": TRANSACTIONS,
    "daily_file_lines": DAILY_LINES,
    "scoring_requests": REQUESTS,
    "customer_lookup": CUSTOMER_LOOKUP,
    "terminal_lookup": TERMINAL_LOOKUP,
    "holdout_scores": HOLDOUT_SCORES,
    "saved_models": SAVED_MODELS,
    "model_nodes": MODEL_NODES,
    "decision_thresholds": THRESHOLDS,
    "calibration": CALIBRATION,
}

# Columns of a payment record in a daily file.
PAYMENT_COLUMNS = ("tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud")

# Serving model features, in model input order. These are the only features a scoring request can supply.
SERVING_FEATURES = (
    "tx_amount",
    "tx_hour",
    "tx_dayofweek",
    "is_weekend",
    "cust_avg_amount",
    "cust_tx_count",
    "amount_deviation",
    "terminal_tx_count",
    "terminal_fraud_rate",
)

# Extended model features, in model input order.
EXTENDED_FEATURES = (
    "tx_amount",
    "tx_hour",
    "tx_dayofweek",
    "is_weekend",
    "is_night",
    "cust_avg_amount_7d",
    "cust_tx_count_7d",
    "amount_deviation_7d",
    "cust_avg_amount_30d",
    "cust_tx_count_30d",
    "amount_deviation_30d",
    "terminal_tx_count",
    "terminal_fraud_rate",
    "terminal_avg_amount",
    "amount_to_cust_avg_ratio",
    "amount_to_term_avg_ratio",
)
