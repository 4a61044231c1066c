"""Build responses to scoring requests. All transformations are row-wise, so batch and streaming jobs share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.attributions import labelled_attributions, ranked_attributions
from paysieve.functions.reasons import reason_codes, reason_sentences
from paysieve.functions.verdicts import prediction_columns
from paysieve.models.ensemble import Ensemble
from paysieve.models.scoring import with_probability, with_shapley_values
from paysieve.schemas import SERVING_FEATURES

SHAP_PLACES = 5
RESPONSE_FIELDS = (
    "prediction",
    "label",
    "probability",
    "risk_tier",
    "shap_values",
    "reason_codes",
    "reasons",
    "features_used",
)


def assess(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Score rows of serving features, adding ``p``, the prediction columns and comma-separated ``reason_codes``."""
    return with_probability(features_df, model).withColumns(
        {**prediction_columns("p"), "reason_codes": reason_codes()}
    )


def explain(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``shap_values``: the rounded and labelled attributions, largest first."""
    ranked = ranked_attributions("shap", model.features, SHAP_PLACES)
    return (
        with_shapley_values(features_df, model)
        .withColumn("ranked", ranked)
        .withColumn("shap_values", labelled_attributions("ranked"))
        .drop("base_value", "shap", "ranked")
    )


def build_responses(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Return the ``request_id`` and all response fields for each row of model inputs."""
    details = {
        "reason_codes": F.expr("split(reason_codes, ',')"),
        "reasons": reason_sentences(),
        "features_used": F.expr(f"struct({', '.join(SERVING_FEATURES)})"),
    }
    return (
        assess(explain(features_df, model), model)
        .withColumns(details)
        .selectExpr("request_id", *RESPONSE_FIELDS)
    )


def outcomes(responses_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return one flat row per request with either its error or its prediction, reason codes and top attribution."""
    scored_df = responses_df.selectExpr(
        "request_id",
        "string(NULL) AS error",
        "prediction",
        "label",
        "probability",
        "risk_tier",
        "array_join(reason_codes, ',') AS reason_codes",
        "shap_values[0].feature AS top_feature",
        "shap_values[0].shap_value AS top_shap_value",
    )
    return scored_df.unionByName(
        rejected_df.select("request_id", "error"), allowMissingColumns=True
    )
