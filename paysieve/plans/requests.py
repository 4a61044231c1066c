"""Jobs that parse, validate and monitor the scoring request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import requests
from paysieve.operators.drift import feature_drift
from paysieve.operators.features import serving_features
from paysieve.runtime import run_concurrently, output_folder, pin
from paysieve.schemas import SERVING_FEATURES
from paysieve.sources.lookup_store import load_lookups
from paysieve.sources.request_log import read_requests
from paysieve.sources.tables import read_transactions, write_table


def parse_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every request body and coerce its ten known fields to numbers.

    Writes malformed and empty requests to ``rejects``.
    """
    parsed = requests.materialize_requests(
        read_requests(spark, data_dir).drop("missing_fields")
    )
    write_table(
        requests.get_rejected_requests(parsed), output_folder(spark, out_dir), "rejects"
    )
    return parsed.selectExpr("request_id", "accepted", *requests.FIELD_NAMES)


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check accepted requests for the seven required form fields.

    Writes ``complete_requests`` and ``held_back_requests``.
    """
    out_dir = output_folder(spark, out_dir)
    accepted = (
        read_requests(spark, data_dir)
        .filter("accepted")
        .drop("accepted", *requests.FIELD_NAMES)
    )
    validated = pin(accepted.selectExpr("*", "missing_fields != '' AS held_back"))
    complete, incomplete = run_concurrently(
        spark,
        lambda: write_table(
            validated.filter("NOT held_back"), out_dir, "complete_requests"
        ),
        lambda: write_table(
            validated.filter("held_back"), out_dir, "held_back_requests"
        ),
    )
    return complete.unionByName(incomplete).select(
        "request_id", "missing_fields", "held_back"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine serving features per accepted request, using lookups if it has IDs, else supplied values."""
    return requests.model_inputs(
        read_requests(spark, data_dir), load_lookups(spark, data_dir)
    )


def request_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each request field is missing, silently defaulted or out of range."""
    return requests.field_quality(read_requests(spark, data_dir))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookup hits, misses (which default to zeros) and requests that use caller-supplied values."""
    return requests.daily_lookup_coverage(
        read_requests(spark, data_dir), load_lookups(spark, data_dir)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the nine serving features between historical training data and scoring requests."""
    baseline = serving_features(read_transactions(spark, data_dir))
    return feature_drift(baseline, request_features(spark, data_dir), SERVING_FEATURES)
