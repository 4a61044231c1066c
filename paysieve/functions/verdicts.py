"""Derive the predicted class, class label and risk tier from a fraud probability."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payment is flagged when its probability is strictly above this threshold.
FLAG_THRESHOLD = 0.5

CLASS_LABELS = ("Legitimate", "Fraud")

# Minimum probability (inclusive) for each risk tier.
RISK_TIERS = {"critical": 0.80, "high": 0.50, "medium": 0.25, "low": 0.0}


def _is_flagged(prob_col: str, threshold: str | None) -> str:
    default_condition = f"{prob_col} > {FLAG_THRESHOLD}D"
    return (
        f"coalesce({prob_col} >= {threshold}, {default_condition})"
        if threshold
        else default_condition
    )


def prediction(prob_col: str, threshold: str | None = None) -> Column:
    """Return 1 for a flagged payment, else 0. A non-null ``threshold`` overrides the default and is inclusive."""
    return F.expr(f"int({_is_flagged(prob_col, threshold)})")


def risk_tier(prob_col: str) -> Column:
    """Return the risk tier of the unrounded probability. Exactly 0.5 is 'high' although it is not flagged."""
    cases = " ".join(
        f"WHEN {prob_col} >= {lower_bound}D THEN '{tier}'"
        for tier, lower_bound in RISK_TIERS.items()
    )
    return F.expr(f"CASE {cases} END")


def prediction_columns(
    prob_col: str, threshold: str | None = None
) -> dict[str, Column]:
    """Return the prediction, label, probability (as a percentage) and risk tier columns, keyed by name."""
    legitimate_label, fraud_label = CLASS_LABELS
    return {
        "prediction": prediction(prob_col, threshold),
        "label": F.expr(
            f"IF({_is_flagged(prob_col, threshold)}, '{fraud_label}', '{legitimate_label}')"
        ),
        "probability": F.expr(f"round(100 * {prob_col}, 2)"),
        "risk_tier": risk_tier(prob_col),
    }
