"""Jobs that explain saved models' scores with exact Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.attributions import ranked_attributions, shap_columns
from paysieve.functions.verdicts import prediction
from paysieve.models.ensemble import (
    EXTENDED_BOOSTED,
    SERVING_BOOSTED,
    SERVING_FOREST,
    load_ensemble,
    load_serving_model,
)
from paysieve.models.scoring import (
    attribution_summary,
    with_probability,
    with_shapley_values,
)
from paysieve.operators.features import history_features, serving_features
from paysieve.schemas import EXTENDED_FEATURES
from paysieve.sources.tables import read_transactions

RANKING_DECIMALS = 6


def tree_shap(
    spark: SparkSession, data_dir: str, model_name: str = SERVING_FOREST
) -> DataFrame:
    """Compute each feature's SHAP contribution to a serving model's fraud score for every transaction."""
    model = load_serving_model(spark, data_dir, model_name)
    inputs = serving_features(read_transactions(spark, data_dir))
    shap_df = with_probability(with_shapley_values(inputs, model), model)
    return shap_df.select(
        "tx_id", "base_value", "p", *shap_columns("shap", model.features)
    )


def rank_attributions(
    spark: SparkSession, data_dir: str, model_name: str = EXTENDED_BOOSTED
) -> DataFrame:
    """Rank features by absolute SHAP value for each transaction flagged by a 16-feature model."""
    model = load_ensemble(spark, data_dir, model_name, EXTENDED_FEATURES)
    scored_df = with_probability(
        history_features(read_transactions(spark, data_dir)), model
    )
    shap_df = with_shapley_values(scored_df.filter(prediction("p") == 1), model)
    attributions = F.posexplode_outer(
        ranked_attributions("shap", model.features, RANKING_DECIMALS)
    ).alias("place", "entry")
    return shap_df.select("tx_id", attributions).selectExpr(
        "tx_id",
        "entry.feature",
        "place + 1 AS rank_no",
        "entry.shap_value",
        "entry.input_value",
    )


def global_attribution(
    spark: SparkSession, data_dir: str, model_name: str = SERVING_BOOSTED
) -> DataFrame:
    """Summarize a serving model's SHAP feature importance over all transactions and over known frauds."""
    model = load_serving_model(spark, data_dir, model_name)
    return attribution_summary(
        serving_features(read_transactions(spark, data_dir)), model
    )
