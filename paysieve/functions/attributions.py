"""Format per-row SHAP values for display: rounding, ranking by magnitude, labelling and bar chart scaling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels for the serving features.
FEATURE_LABELS = {
    "tx_amount": "Transaction amount",
    "tx_hour": "Hour of transaction",
    "tx_dayofweek": "Day of week",
    "is_weekend": "Weekend flag",
    "cust_avg_amount": "Customer avg spend",
    "cust_tx_count": "Customer tx count",
    "amount_deviation": "Amount vs customer avg",
    "terminal_tx_count": "Terminal tx volume",
    "terminal_fraud_rate": "Terminal fraud rate",
}

INPUT_PLACES = 4
# Floating-point error can put a mean just below a rounding midpoint; values within this tolerance still round up.
_HALF_TOLERANCE = 1e-9


def shap_columns(shap_col: str, features: Sequence[str]) -> list[Column]:
    """Expand an array of SHAP values into one ``shap_<feature>`` column per feature."""
    return [
        F.expr(f"{shap_col}[{index}] AS shap_{feature}")
        for index, feature in enumerate(features)
    ]


def ranked_attributions(
    shap_col: str, features: Sequence[str], decimals: int
) -> Column:
    """Return an array of ``(feature, shap_value, input_value, direction)``, sorted by descending magnitude.

    Sorting uses the rounded magnitude, so values that display as equal are ties and keep the model's feature order.
    The direction is based on the unrounded value.
    """
    entries = []
    for index, feature in enumerate(features):
        rounded = f"(rint({shap_col}[{index}] * 1e{decimals}) / 1e{decimals} + 0D)"
        entries.append(f"""named_struct(
                'falling_size', -abs({rounded}),
                'feature_no', {index},
                'feature', '{feature}',
                'shap_value', {rounded},
                'input_value', round({feature} + sign({feature}) * {_HALF_TOLERANCE}, {INPUT_PLACES}),
                'direction', IF({shap_col}[{index}] >= 0, 'up', 'down'))""")
    return F.expr(f"sort_array(array({', '.join(entries)}))")


def labelled_attributions(ranked_col: str) -> Column:
    """Format ranked attributions for a response, adding each feature's display label."""
    label_cases = " ".join(
        f"WHEN '{feature}' THEN '{label}'" for feature, label in FEATURE_LABELS.items()
    )
    return F.expr(f"""transform({ranked_col}, entry -> named_struct(
            'feature', entry.feature,
            'label', CASE entry.feature {label_cases} ELSE entry.feature END,
            'shap_value', entry.shap_value,
            'input_value', entry.input_value,
            'direction', entry.direction))""")


def bar_percents(ranked_col: str) -> Column:
    """Return each ranked attribution's magnitude as an integer percentage of the largest, or all 0 if that is 0."""
    ratio = f"coalesce(try_divide(abs(entry.shap_value), abs({ranked_col}[0].shap_value)), 0D)"
    return F.expr(f"transform({ranked_col}, entry -> int(floor({ratio} * 100 + 0.5D)))")
