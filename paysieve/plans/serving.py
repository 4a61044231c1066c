"""Batch jobs that process scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.attributions import bar_percents
from paysieve.models import answers
from paysieve.models.ensemble import SERVING_FOREST, load_serving_model
from paysieve.models.service import load_service
from paysieve.operators.requests import (
    materialize_requests,
    model_inputs,
    get_rejected_requests,
)
from paysieve.plans.requests import request_features
from paysieve.runtime import run_concurrently, output_folder
from paysieve.schemas import SERVING_FEATURES
from paysieve.sources.request_log import load_requests, read_requests
from paysieve.sources.tables import table_path, write_json_lines, write_table


def answer_requests(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    lookup_dir: str,
    out_dir: str,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Score raw JSON requests, producing a prediction, probability, risk tier, reasons and feature attributions.

    Writes one JSON line per accepted request to ``responses``, and rejected requests to ``rejects``. Returns a
    flat summary of both. Fails fast if the model's features differ from those a request provides.
    """
    model, lookups = load_service(
        spark, model_dir, lookup_dir, model_name, SERVING_FEATURES
    )
    parsed_df = materialize_requests(
        load_requests(spark, requests_path).drop("missing_fields")
    )
    responses = answers.build_responses(model_inputs(parsed_df, lookups), model)
    written_dfs = run_concurrently(
        spark,
        lambda: write_json_lines(responses, out_dir, "responses"),
        lambda: write_table(get_rejected_requests(parsed_df), out_dir, "rejects"),
    )
    return answers.outcomes(*written_dfs)


def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``answer_requests`` with the requests, serving forest and lookups in ``data_dir``."""
    requests_path = table_path(data_dir, "scoring_requests")
    return answer_requests(
        spark, requests_path, data_dir, data_dir, output_folder(spark, out_dir)
    )


def write_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Write the exact JSON response for each request, whether a result or an error, to ``replies``.

    Returns the responses read back from storage.
    """
    model, lookups = load_service(
        spark, data_dir, data_dir, model_name, SERVING_FEATURES
    )
    parsed_df = materialize_requests(
        read_requests(spark, data_dir).drop("missing_fields")
    )
    responses = answers.build_responses(model_inputs(parsed_df, lookups), model)
    all_responses = responses.unionByName(
        get_rejected_requests(parsed_df), allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "error IS NULL AS accepted",
        f"struct(error, {', '.join(answers.RESPONSE_FIELDS)}) AS response",
    )
    read_schema = "request_id bigint, accepted boolean, response string"
    written_df = write_json_lines(
        all_responses, output_folder(spark, out_dir), "replies", read_as=read_schema
    )
    return written_df.withColumnRenamed("response", "response_json")


def score_form_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = SERVING_FOREST,
) -> DataFrame:
    """Quarantine incomplete web form submissions and score the rest from the submitted values, without lookups.

    Writes ``held_back_submissions`` and ``form_answers``. Returns their union, with attribution bar lengths.
    """
    out_dir = output_folder(spark, out_dir)
    model = load_serving_model(spark, data_dir, model_name)
    accepted_df = materialize_requests(
        read_requests(spark, data_dir).filter("accepted"),
        needs_body="missing_fields != ''",
    )
    incomplete_df = accepted_df.filter("missing_fields != ''").select(
        "request_id", "body", "missing_fields"
    )
    responses = answers.build_responses(
        model_inputs(accepted_df.filter("missing_fields = ''"), lookups=None), model
    )
    scored_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(
            responses.withColumn("bars", bar_percents("shap_values")),
            out_dir,
            "form_answers",
        ),
        lambda: write_table(incomplete_df, out_dir, "held_back_submissions"),
    )
    summary_df = scored_df.selectExpr(
        "request_id",
        "'' AS missing_fields",
        "prediction",
        "probability",
        "risk_tier",
        "array_join(shap_values.feature, ',') AS bar_features",
        "array_join(bars, ',') AS bar_percents",
    )
    return summary_df.unionByName(quarantined_df.drop("body"), allowMissingColumns=True)


def label_attributions(
    spark: SparkSession, data_dir: str, model_name: str = SERVING_FOREST
) -> DataFrame:
    """Return each request's nine feature attributions with the rank, label and bar length the service displays."""
    explained_df = answers.explain(
        request_features(spark, data_dir),
        load_serving_model(spark, data_dir, model_name),
    )
    return (
        explained_df.withColumn("bars", bar_percents("shap_values"))
        .selectExpr(
            "request_id", "bars", "posexplode_outer(shap_values) AS (place, entry)"
        )
        .selectExpr(
            "request_id",
            "entry.feature",
            "place + 1 AS rank_no",
            "entry.label AS feature_label",
            "entry.shap_value",
            "entry.input_value",
            "entry.direction",
            "bars[place] AS bar_percent",
        )
    )
