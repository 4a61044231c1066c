"""Readers for the scoring request log."""

from pyspark.sql import DataFrame, SparkSession

from paysieve import schemas
from paysieve.operators.requests import parse_bodies
from paysieve.runtime import repartition_if_small
from paysieve.sources.tables import table_path


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    """Load scoring requests from ``path`` and parse their bodies."""
    return parse_bodies(
        repartition_if_small(spark.read.schema(schemas.REQUESTS).parquet(path))
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``scoring_requests`` table from ``data_dir`` and parse the request bodies."""
    return load_requests(spark, table_path(data_dir, "scoring_requests"))
