"""Jobs that prepare training data: chronological split, class weights and SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import imbalance
from paysieve.operators.features import history_features
from paysieve.operators.lookups import build_lookups
from paysieve.operators.neighbours import nearest_neighbours
from paysieve.operators.split import (
    approximate_cutoff_time,
    split_name,
    training_period_condition,
    with_split,
)
from paysieve.operators.summaries import label_counts
from paysieve.runtime import (
    output_folder,
    pin,
    create_small_dataframe,
    repartition_if_small,
)
from paysieve.schemas import EXTENDED_FEATURES
from paysieve.sources.tables import read_table, read_transactions, write_table


def chronological_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split transactions chronologically: exactly the first 80% for training and the rest as the holdout set.

    Writes ``split_transactions``, partitioned by ``split_name`` so that each split can be read separately.
    """
    split_df = repartition_if_small(
        with_split(read_table(spark, data_dir, "card_transactions")), "tx_id"
    )
    written_df = write_table(
        split_df,
        output_folder(spark, out_dir),
        "split_transactions",
        divided_by="split_name",
    )
    return written_df.select("tx_id", "tx_datetime", "split_name")


def chronological_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff time for an approximate 80/20 train/test split, with exact row counts per split."""
    transactions = read_transactions(spark, data_dir)
    cutoff_time = approximate_cutoff_time(transactions)
    split_col = split_name(F.col("tx_datetime") <= cutoff_time).alias("split_name")
    counts = transactions.groupBy(split_col).agg(*label_counts())
    splits = create_small_dataframe(
        spark, [("train",), ("test",)], "split_name string"
    ).join(counts, "split_name", "left")
    total_rows = F.expr("sum(n_rows) OVER () AS total_rows")
    return splits.fillna(0).select(
        "split_name", cutoff_time.alias("cut_time"), "n_rows", "frauds", total_rows
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled training row's class weights, as used by the boosted trees and the random forest."""
    transactions = read_transactions(spark, data_dir)
    train_df = transactions.filter(training_period_condition(transactions)).filter(
        "tx_fraud IS NOT NULL"
    )
    class_counts = imbalance.count_classes(train_df)
    return train_df.select(
        "tx_id",
        "tx_fraud",
        imbalance.fraud_boost_weight(class_counts).alias("boost_weight"),
        imbalance.balanced_weight(class_counts).alias("balanced_weight"),
    )


def _training_features(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    """Compute extended features for the training rows matching ``condition``, using full-table statistics."""
    transactions = read_transactions(spark, data_dir)
    train_df = transactions.filter(training_period_condition(transactions)).filter(
        condition
    )
    features_df = history_features(train_df, build_lookups(transactions))
    return pin(features_df.selectExpr("tx_id", *EXTENDED_FEATURES, "tx_fraud"))


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training fraud's five nearest training frauds. SMOTE interpolates between these pairs."""
    return nearest_neighbours(
        _training_features(spark, data_dir, "tx_fraud = 1"), EXTENDED_FEATURES
    )


def smote_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest training frauds for each training fraud by searching fewer cells."""
    return nearest_neighbours(
        _training_features(spark, data_dir, "tx_fraud = 1"),
        EXTENDED_FEATURES,
        exact=False,
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Oversample the training set with SMOTE until the ratio of fraud to legitimate rows is 1:10.

    Writes the original and synthetic rows to ``resampled_training`` and returns the synthetic rows.
    """
    resampled_df = imbalance.oversample(
        _training_features(spark, data_dir, "tx_fraud IS NOT NULL"), EXTENDED_FEATURES
    )
    written_df = write_table(
        resampled_df, output_folder(spark, out_dir), "resampled_training"
    )
    return written_df.filter("synthetic_no IS NOT NULL").drop("tx_id")
