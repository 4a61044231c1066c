"""Detect patterns in known fraud: compromised terminals, leaked credentials and isolated high-value transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.reasons import RISKY_TERMINAL_RATE
from paysieve.functions.times import week_start
from paysieve.operators.skew import join_lookup
from paysieve.operators.summaries import label_counts
from paysieve.runtime import pin

# Burst detection looks this many days before and after each fraud. The rate thresholds differ because much of a
# compromised terminal's volume is fraud, while fraud on a leaked card is mixed with the owner's normal payments.
BURST_WINDOW_DAYS = 7
COMPROMISED_RATE, LEAKED_RATE = 0.2, 0.05

# Default amount that a fraud must exceed to be classified as high-value.
HIGH_VALUE_THRESHOLD = 200.0


def risky_episodes(
    transactions: DataFrame, rate_threshold: float = RISKY_TERMINAL_RATE
) -> DataFrame:
    """Find each maximal run of calendar weeks in which a terminal's fraud rate exceeded ``rate_threshold``.

    Rows are aggregated by week first, so even the busiest terminal has only one row per week.
    """
    valid_df = transactions.filter(
        "terminal_id IS NOT NULL AND tx_datetime IS NOT NULL"
    ).select(
        "terminal_id",
        week_start("tx_datetime").alias("week"),
        "customer_id",
        "tx_fraud",
    )
    # Gaps and islands: consecutive weeks have a constant offset from their row number.
    run_id = "unix_date(week) - 7 * row_number() OVER (PARTITION BY terminal_id ORDER BY week)"
    run_window = "OVER (PARTITION BY terminal_id, run)"
    risky_weeks = (
        valid_df.groupBy("terminal_id", "week")
        .agg(F.expr("avg(tx_fraud) AS fraud_rate"))
        .filter(f"fraud_rate > {rate_threshold}D")
        .selectExpr("terminal_id", "week", f"{run_id} AS run")
        .selectExpr(
            "*",
            f"min(week) {run_window} AS first_week",
            f"int(count(*) {run_window}) AS n_weeks",
        )
        .drop("run")
    )
    return (
        join_lookup(valid_df, risky_weeks, ["terminal_id", "week"])
        .filter("first_week IS NOT NULL")
        .groupBy("terminal_id", "first_week", "n_weeks")
        .agg(
            *label_counts(), F.expr("count(DISTINCT customer_id) AS customers_exposed")
        )
        .drop("labelled")
    )


def _detect_bursts(
    labelled_df: DataFrame,
    frauds: DataFrame,
    key: str,
    rate_threshold: float,
    prefix: str,
) -> DataFrame:
    """Compute the windowed fraud rate for each key and day in ``frauds``.

    A window is a burst if its rate exceeds ``rate_threshold`` after excluding one fraud.
    """
    window_frame = (
        f"RANGE BETWEEN {BURST_WINDOW_DAYS} PRECEDING AND {BURST_WINDOW_DAYS} FOLLOWING"
    )
    window = f"OVER (PARTITION BY {key} ORDER BY day {window_frame})"
    return (
        labelled_df.selectExpr(key, "day", "false AS is_counted")
        .unionByName(frauds.selectExpr(key, "day", "true AS is_counted"))
        .filter(f"{key} IS NOT NULL AND day IS NOT NULL")
        .groupBy(key, "day")
        .agg(
            F.expr("count_if(NOT is_counted) AS labelled"),
            F.expr("count_if(is_counted) AS frauds"),
        )
        .selectExpr(
            "*",
            f"sum(frauds) {window} / sum(labelled) {window} AS {prefix}_share",
            f"sum(frauds) {window} - 1 > {rate_threshold}D * (sum(labelled) {window} - 1) AS {prefix}_burst",
        )
        .filter("frauds > 0")
        .drop("frauds", "labelled")
    )


def fraud_scenarios(
    transactions: DataFrame, amount_threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Classify each known fraud by its most likely ``scenario``.

    In priority order: a fraud in a terminal burst is 'terminal_compromise', one in a card burst is
    'leaked_credentials', and an isolated one above ``amount_threshold`` is 'high_value'. The rest are
    'terminal_compromise' if the terminal's windowed fraud rate exceeds the card's, otherwise 'leaked_credentials'.
    """
    labelled_df = transactions.filter("tx_fraud IS NOT NULL").selectExpr(
        "*", "unix_date(to_date(tx_datetime)) AS day"
    )
    frauds = labelled_df.filter("tx_fraud = 1")
    terminal_bursts = _detect_bursts(
        labelled_df, frauds, "terminal_id", COMPROMISED_RATE, "terminal"
    )
    frauds = pin(join_lookup(frauds, terminal_bursts, ["terminal_id", "day"]))
    card_bursts = _detect_bursts(
        labelled_df,
        frauds.filter("terminal_burst IS NOT TRUE"),
        "customer_id",
        LEAKED_RATE,
        "card",
    )
    scenario_expr = f"""CASE
        WHEN terminal_burst THEN 'terminal_compromise'
        WHEN card_burst THEN 'leaked_credentials'
        WHEN tx_amount > {amount_threshold}D THEN 'high_value'
        WHEN terminal_share > coalesce(card_share, 0) THEN 'terminal_compromise'
        ELSE 'leaked_credentials'
    END AS scenario"""
    return join_lookup(frauds, card_bursts, ["customer_id", "day"]).selectExpr(
        *transactions.columns, scenario_expr
    )
