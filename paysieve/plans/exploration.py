"""Exploratory analysis jobs for transactions and fraud patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import summaries
from paysieve.operators.patterns import risky_episodes
from paysieve.operators.split import with_split
from paysieve.sources.tables import read_table, read_transactions


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, row count and fraud rate for the loaded, training, holdout and oversampled data."""
    return summaries.stage_summary(with_split(read_transactions(spark, data_dir)))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each class, most frequent first."""
    return summaries.class_shares(read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction column's data type and its counts of present and missing values."""
    return summaries.missing_values(read_table(spark, data_dir, "card_transactions"))


def earliest_transactions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the first ``count`` transactions by timestamp."""
    return summaries.earliest(
        read_transactions(spark, data_dir).drop("file_date"), count
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for fraudulent and legitimate transaction amounts."""
    return summaries.box_stats(read_transactions(spark, data_dir))


def amount_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per class, using approximate quartiles to avoid a sort."""
    return summaries.box_stats(read_transactions(spark, data_dir), exact=False)


def fraud_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud rate and mean amount by day of week and hour."""
    return summaries.hours_of_the_week(read_transactions(spark, data_dir))


def risky_terminal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely terminal compromises (consecutive high-risk weeks) and count the customers exposed in each."""
    return risky_episodes(read_transactions(spark, data_dir))
