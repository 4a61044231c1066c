"""Feature drift between a model's training data and its serving inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.names import aliased_columns

# Conventional population stability index (PSI) severity levels and their lower bounds.
DRIFT_LEVELS = {"severe": 0.25, "moderate": 0.1, "none": 0.0}

# Calendar features get one bin per value. All others use log-scale bins, with rates converted to percentages.
_CALENDAR = ("tx_hour", "tx_dayofweek", "is_weekend", "is_night")


def _bin_expression(feature: str) -> str:
    if feature in _CALENDAR:
        return f"bigint(least(greatest({feature}, -1), 24))"
    value = f"{feature} * {100 if feature.endswith('_rate') else 1}D"
    return f"bigint(sign({value})) * floor(2 * log1p(abs({value})))"


def feature_drift(
    history: DataFrame, live: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's row count and mean in both datasets, its PSI and its drift level.

    The bins are fixed, so each dataset is scanned once. A pseudocount of 0.5 per bin keeps the PSI finite.
    If either dataset is empty, the PSI and drift level are null.
    """
    stack_args = ", ".join(
        f"'{name}', {_bin_expression(name)}, double({name})" for name in features
    )
    unpivot = f"stack({len(features)}, {stack_args}) AS (feature, bin, value)"
    combined = history.selectExpr(unpivot, "false AS is_live").unionByName(
        live.selectExpr(unpivot, "true AS is_live")
    )
    bin_aggs = {
        "history_rows": "count_if(NOT is_live)",
        "live_rows": "count_if(is_live)",
        "history_sum": "sum(IF(is_live, 0, value))",
        "live_sum": "sum(IF(is_live, value, 0))",
    }
    share_exprs = (
        f"({dataset}_rows + 0.5D) / sum({dataset}_rows + 0.5D) OVER (PARTITION BY feature) AS {dataset}_share"
        for dataset in ("history", "live")
    )
    psi = "sum((live_share - history_share) * ln(live_share / history_share))"
    metrics = {
        "history_rows": "sum(history_rows)",
        "live_rows": "sum(live_rows)",
        "history_mean": "try_divide(sum(history_sum), sum(history_rows))",
        "live_mean": "try_divide(sum(live_sum), sum(live_rows))",
        "stability_index": f"IF(sum(history_rows) > 0 AND sum(live_rows) > 0, {psi}, NULL)",
    }
    levels = " ".join(
        f"WHEN stability_index >= {min_psi}D THEN '{level}'"
        for level, min_psi in DRIFT_LEVELS.items()
    )
    bins = (
        combined.groupBy("feature", "bin")
        .agg(*aliased_columns(bin_aggs))
        .selectExpr("*", *share_exprs)
    )
    return (
        bins.groupBy("feature")
        .agg(*aliased_columns(metrics))
        .withColumn("drift", F.expr(f"CASE {levels} END"))
    )
