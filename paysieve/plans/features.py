"""Jobs that compute model features for every transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.times import calendar_parts
from paysieve.operators import features
from paysieve.operators.lookups import build_lookups
from paysieve.operators.split import split_name, training_period_condition
from paysieve.operators.time_windows import TimeWindow, with_time_window_stats
from paysieve.runtime import output_folder, pin
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES
from paysieve.sources.daily_files import read_pickled_days
from paysieve.sources.lookup_store import load_lookups, save_lookups
from paysieve.sources.releases import publishing
from paysieve.sources.tables import (
    clean_amounts,
    rebalance_by_file_date,
    load_transactions,
    read_transactions,
    table_path,
    write_table,
)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day of month, day of week, weekend flag and night flag of each transaction."""
    calendar_cols = calendar_parts("tx_datetime")
    return (
        read_transactions(spark, data_dir)
        .withColumns(calendar_cols)
        .selectExpr("tx_id", *calendar_cols)
    )


def features_basic9(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the nine serving features from full customer and terminal history, leaving missing values null.

    Writes ``basic_features``.
    """
    features_df = features.basic_features(read_transactions(spark, data_dir))
    output_df = features_df.selectExpr("tx_id", *SERVING_FEATURES, "tx_fraud")
    return write_table(output_df, output_folder(spark, out_dir), "basic_features")


def features_history16(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the 16 extended features from full-history statistics and zero-safe ratios, filling nulls with 0.

    Writes ``history_features``, which also includes any extra input columns.
    """
    transactions = load_transactions(
        spark, table_path(data_dir, "card_transactions"), extra_columns=True
    )
    output_df = write_table(
        features.history_features(transactions),
        output_folder(spark, out_dir),
        "history_features",
    )
    return output_df.selectExpr(
        "tx_id",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        *EXTENDED_FEATURES,
        "tx_fraud",
    )


def derive_from_pickles(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    trusted: bool = False,
    further_columns: str = "",
) -> DataFrame:
    """Compute the 16 extended features directly from trusted daily pickle files, keeping ``further_columns``.

    Writes ``history_features``, partitioned by ``file_date``, and returns the written table.
    """
    transactions = pin(
        clean_amounts(read_pickled_days(spark, input_dir, trusted, further_columns))
    )
    features_df = rebalance_by_file_date(features.history_features(transactions))
    return write_table(features_df, out_dir, "history_features", divided_by="file_date")


def features_rolling16(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the 16 extended features over each customer's last 5 and last 10 transactions, with smoothed ratios.

    Writes ``rolling_features``.
    """
    features_df = features.rolling_features(read_transactions(spark, data_dir))
    output_df = features_df.selectExpr("tx_id", *EXTENDED_FEATURES, "tx_fraud")
    return write_table(output_df, output_folder(spark, out_dir), "rolling_features")


def features_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine serving features from the saved lookups, as the live service would."""
    features_df = features.live_features(
        read_transactions(spark, data_dir), load_lookups(spark, data_dir)
    )
    return features_df.selectExpr(
        "tx_id", "customer_known", "terminal_known", *SERVING_FEATURES
    )


def features_leak_free(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the nine serving features from training-period statistics only, to prevent holdout label leakage.

    Writes ``customer_lookup`` and ``terminal_lookup`` for the training period.
    """
    transactions = read_transactions(spark, data_dir)
    is_training = training_period_condition(transactions)
    with publishing(spark, output_folder(spark, out_dir)) as staging:
        lookups = save_lookups(build_lookups(transactions.filter(is_training)), staging)
    features_df = features.serving_features(transactions, lookups).withColumn(
        "split_name", split_name(is_training)
    )
    return features_df.selectExpr("tx_id", "split_name", *SERVING_FEATURES, "tx_fraud")


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine serving features using only the history before each transaction."""
    features_df = features.point_in_time_features(read_transactions(spark, data_dir))
    return features_df.selectExpr("tx_id", *SERVING_FEATURES, "tx_fraud")


def customer_time_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's mean amount, transaction count and amount deviation over 7- and 30-day range windows."""
    transactions = read_transactions(spark, data_dir)
    drop_cols = [name for name in transactions.columns if name != "tx_id"]
    return features.customer_window_features(transactions).drop(*drop_cols)


def terminal_time_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terminal's transaction count, mean amount and fraud rate over the 30 days before each transaction."""
    windows = {"month": TimeWindow(days=30, with_present=False)}
    stats = (
        f"month.{name} AS terminal_{name}_30d"
        for name in ("tx_count", "avg_amount", "fraud_rate")
    )
    return with_time_window_stats(
        read_transactions(spark, data_dir), "terminal_id", windows
    ).selectExpr("tx_id", *stats)
