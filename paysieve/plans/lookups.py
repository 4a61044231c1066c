"""Jobs that build, refresh and monitor the customer and terminal lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.lookups import (
    customer_profiles,
    terminal_drift,
    terminal_profiles,
)
from paysieve.runtime import output_folder
from paysieve.sources.lookup_store import load_lookup, save_lookup
from paysieve.sources.merged_lookups import merge_into_lookups
from paysieve.sources.releases import open_release, publishing
from paysieve.sources.tables import read_transactions, table_path


def customer_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``customer_lookup`` (mean amount and transaction count) and return the written table."""
    with publishing(spark, output_folder(spark, out_dir)) as staging:
        return save_lookup(
            customer_profiles(read_transactions(spark, data_dir)), staging, "customer"
        )


def terminal_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``terminal_lookup`` (transaction count, mean amount and fraud rate) and return the written table."""
    with publishing(spark, output_folder(spark, out_dir)) as staging:
        return save_lookup(
            terminal_profiles(read_transactions(spark, data_dir)), staging, "terminal"
        )


def _merge_entity_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: str
) -> DataFrame:
    saved_lookups = {entity: load_lookup(spark, data_dir, entity)}
    table_name = f"{entity}_lookup"
    release = open_release(spark, output_folder(spark, out_dir))
    release = merge_into_lookups(
        release, saved_lookups, read_transactions(spark, data_dir)
    )
    return spark.read.parquet(table_path(release.home(table_name), table_name)).drop(
        "entry_id"
    )


def merge_customer_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new transactions into a stored copy of the customer lookup, counting each transaction once."""
    return _merge_entity_lookup(spark, data_dir, out_dir, "customer")


def merge_terminal_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new transactions into a stored copy of the terminal lookup, including its fraud rates."""
    return _merge_entity_lookup(spark, data_dir, out_dir, "terminal")


def terminal_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved and current terminal fraud rates and flag terminals that crossed the risk threshold."""
    return terminal_drift(
        load_lookup(spark, data_dir, "terminal"), read_transactions(spark, data_dir)
    )
