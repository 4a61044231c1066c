"""Streaming scoring of requests and payments, using a snapshot of the model and lookups taken at startup.

Each micro-batch is joined to the lookups as a static DataFrame, so skew handling also covers newly hot keys.
"""

from pyspark.sql import DataFrame, SparkSession

from paysieve import schemas
from paysieve.models import answers
from paysieve.models.ensemble import SERVING_FOREST
from paysieve.models.service import Service, load_service
from paysieve.operators.requests import (
    materialize_requests,
    model_inputs,
    parse_bodies,
    get_rejected_requests,
)
from paysieve.runtime import run_concurrently, create_small_dataframe
from paysieve.sources.lookup_store import snapshot_lookups
from paysieve.sources.tables import table_path
from paysieve.streaming.runner import (
    FILES_PER_BATCH,
    append_batch_idempotent,
    read_appended_batches,
    read_parquet_stream,
    read_transactions_stream,
    run_batches,
)


def answer_landed_requests(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    lookup_dir: str,
    out_dir: str,
    model_name: str = SERVING_FOREST,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score incoming requests and append each full response to ``responses``.

    Invalid bodies are routed to ``rejects`` without failing the stream. Returns a flat summary of both tables.
    """
    model, lookups = load_service(
        spark, model_dir, lookup_dir, model_name, schemas.SERVING_FEATURES
    )
    lookups = snapshot_lookups(lookups)
    responses_path = table_path(out_dir, "responses")
    rejects_path = table_path(out_dir, "rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize_requests(batch_df)
        run_concurrently(
            spark,
            lambda: append_batch_idempotent(
                answers.build_responses(model_inputs(parsed_df, lookups), model),
                responses_path,
                batch_id,
            ),
            lambda: append_batch_idempotent(
                get_rejected_requests(parsed_df), rejects_path, batch_id
            ),
        )

    stream_df = parse_bodies(
        read_parquet_stream(spark, landing_dir, schemas.REQUESTS, files_per_batch)
    ).drop("missing_fields")
    run_batches(stream_df, process_batch, out_dir, "responses", follow)
    empty_df = create_small_dataframe(spark, [], stream_df.schema.toNullable().toDDL())
    responses = read_appended_batches(
        answers.build_responses(model_inputs(empty_df, lookups=None), model),
        responses_path,
    )
    return answers.outcomes(
        responses, read_appended_batches(get_rejected_requests(empty_df), rejects_path)
    )


def raise_alerts(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    lookup_dir: str,
    out_dir: str,
    model_name: str = SERVING_FOREST,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score incoming payments and append those flagged as fraud, with their reason codes, to ``alerts``.

    The model can use either the serving or the extended feature set. Returns all alerts raised so far.
    """
    model, lookups = load_service(spark, model_dir, lookup_dir, model_name)
    service = Service(model, snapshot_lookups(lookups))
    path = table_path(out_dir, "alerts")

    def build_alerts(payments: DataFrame) -> DataFrame:
        alerts = service.assess(payments).filter("prediction = 1")
        return alerts.select(
            "tx_id",
            "tx_datetime",
            "customer_id",
            "terminal_id",
            "p",
            "risk_tier",
            "reason_codes",
        )

    empty_alerts = build_alerts(create_small_dataframe(spark, [], schemas.TRANSACTIONS))
    stream_df = read_transactions_stream(spark, landing_dir, files_per_batch)
    run_batches(
        stream_df,
        lambda batch_df, batch_id: append_batch_idempotent(
            build_alerts(batch_df), path, batch_id
        ),
        out_dir,
        "alerts",
        follow,
    )
    return read_appended_batches(empty_alerts, path)
