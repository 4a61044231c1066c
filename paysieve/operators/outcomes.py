"""Reports on scored transactions: rows with a label, an amount, ``p``, ``prediction`` and ``reason_codes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.amounts import ratio_or_zero
from paysieve.functions.names import aliased_columns
from paysieve.functions.reasons import REASON_CODES
from paysieve.runtime import pin, create_small_dataframe

_TX_DATE_EXPR = "to_date(tx_datetime) AS tx_date"
_CAUGHT = "tx_fraud = 1 AND prediction = 1"
_MISSED = "tx_fraud = 1 AND prediction = 0"
_FRAUD_AMOUNT_EXPRS = {
    "amount_caught": f"sum(IF({_CAUGHT}, tx_amount, 0))",
    "amount_missed": f"sum(IF({_MISSED}, tx_amount, 0))",
}


def reason_code_stats(labelled_df: DataFrame) -> DataFrame:
    """Compute each reason code's hit counts, precision and recall, and the frauds it flags that the model misses."""
    count_exprs = {
        "hits": "sum(fired)",
        "sole_hits": "sum(IF(reason_codes = reason_code, fired, 0))",
        "frauds": "sum(tx_fraud * fired)",
        "frauds_model_missed": f"sum(IF({_MISSED}, fired, 0))",
        "all_frauds": "sum(tx_fraud * n_rows)",
    }
    code_counts = (
        labelled_df.groupBy("reason_codes", "tx_fraud", "prediction")
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("reason_code", F.explode(F.lit(list(REASON_CODES))))
        .withColumn(
            "fired", F.expr("IF(find_in_set(reason_code, reason_codes) > 0, n_rows, 0)")
        )
        .groupBy("reason_code")
        .agg(*aliased_columns(count_exprs))
    )
    all_codes = create_small_dataframe(
        labelled_df.sparkSession, zip(REASON_CODES), "reason_code string"
    )
    metrics = {
        "fraud_precision": ratio_or_zero("frauds", "hits"),
        "fraud_recall": ratio_or_zero("frauds", "all_frauds"),
    }
    return (
        all_codes.join(code_counts, "reason_code", "left")
        .fillna(0)
        .withColumns(metrics)
        .drop("all_frauds")
    )


def review_queue(transactions: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring transactions per day, breaking ties by descending amount.

    Spark applies the per-day limit within each task before the shuffle, so a full day never goes to one task.
    """
    rank_expr = "row_number() OVER (PARTITION BY tx_date ORDER BY p DESC, tx_amount DESC, tx_id) AS rank_no"
    columns = ("tx_id", "tx_amount", "p", "prediction", "risk_tier", "reason_codes")
    return (
        transactions.selectExpr(_TX_DATE_EXPR, *columns)
        .selectExpr("tx_date", rank_expr, *columns)
        .filter(f"rank_no <= {top_k}")
    )


def card_precision(labelled_df: DataFrame, top_k: int) -> DataFrame:
    """Compute daily card precision and recall for the ``top_k`` highest-scoring customers."""
    cards = pin(
        labelled_df.groupBy(F.expr(_TX_DATE_EXPR), "customer_id").agg(
            *aliased_columns({"risk": "max(p)", "hit": "max(tx_fraud)"})
        )
    )
    daily_totals = cards.groupBy("tx_date").agg(
        *aliased_columns({"n_cards": "count(*)", "defrauded_cards": "sum(hit)"})
    )
    top_k_totals = (
        cards.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY tx_date ORDER BY risk DESC, customer_id) AS rank_no",
        )
        .filter(f"rank_no <= {top_k}")
        .groupBy("tx_date")
        .agg(*aliased_columns({"called_cards": "count(*)", "caught_cards": "sum(hit)"}))
    )
    metrics = {
        "card_precision": ratio_or_zero("caught_cards", "called_cards"),
        "card_recall": ratio_or_zero("caught_cards", "defrauded_cards"),
    }
    return daily_totals.join(top_k_totals, "tx_date").withColumns(metrics)


def daily_performance(transactions: DataFrame) -> DataFrame:
    """Compute daily volume, flag counts, confusion counts over labelled rows, and fraud amounts caught and missed."""
    count_exprs = {
        "n_rows": "count(*)",
        "flagged": "sum(prediction)",
        "tp": f"count_if({_CAUGHT})",
        "fp": "count_if(tx_fraud = 0 AND prediction = 1)",
        "fn": f"count_if({_MISSED})",
        "tn": "count_if(tx_fraud = 0 AND prediction = 0)",
    }
    metrics = {
        "fraud_precision": ratio_or_zero("tp", "tp + fp"),
        "fraud_recall": ratio_or_zero("tp", "tp + fn"),
    }
    daily_totals = transactions.groupBy(F.expr(_TX_DATE_EXPR)).agg(
        *aliased_columns(count_exprs | _FRAUD_AMOUNT_EXPRS)
    )
    return daily_totals.withColumns(metrics).selectExpr(
        "tx_date", *count_exprs, *metrics, *_FRAUD_AMOUNT_EXPRS
    )


def detection_rates(frauds: DataFrame, group_col: str) -> DataFrame:
    """Compute recall and the count and amount of frauds caught and missed, grouped by ``group_col``."""
    agg_exprs = {
        "frauds": "count(*)",
        "caught": f"count_if({_CAUGHT})",
        "missed": f"count_if({_MISSED})",
        "fraud_recall": "avg(prediction)",
        "avg_amount": "avg(tx_amount)",
    }
    return frauds.groupBy(group_col).agg(
        *aliased_columns(agg_exprs | _FRAUD_AMOUNT_EXPRS)
    )
