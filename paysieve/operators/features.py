"""Feature engineering for transactions.

Every function preserves all input rows and columns and adds the features, replacing any column of the same
name. Amounts must have NaN replaced by null, as the readers in :mod:`paysieve.sources.tables` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.amounts import amount_deviation, safe_ratio, smoothed_ratio
from paysieve.functions.names import quote_identifiers
from paysieve.functions.times import calendar_parts
from paysieve.operators.lookups import (
    Lookups,
    build_lookups,
    terminal_profiles,
    with_lookup_stats,
    with_terminal_stats,
)
from paysieve.operators.row_windows import with_rolling_stats
from paysieve.operators.time_windows import TimeWindow, with_time_window_stats
from paysieve.runtime import repartition_if_small
from paysieve.schemas import EXTENDED_FEATURES, PAYMENT_COLUMNS, SERVING_FEATURES

_RESERVED_COLUMNS = ("tx_id", "line_id", *PAYMENT_COLUMNS)


def fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing features with 0, the value the models expect for "unknown"."""
    return df.fillna(0, subset=list(features))


def _safe_aliases(transactions: DataFrame) -> list[str]:
    """Return aliases for the input columns that keep passthrough columns from colliding with helper columns."""
    return [
        name if name.lower() in _RESERVED_COLUMNS else f"_further{n}"
        for n, name in enumerate(transactions.columns)
    ]


def _with_safe_aliases(transactions: DataFrame) -> DataFrame:
    return transactions.toDF(*_safe_aliases(transactions))


def _with_features(
    derived: DataFrame, transactions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Select the non-feature input columns under their original names, followed by ``features`` in model order."""
    names = zip(
        transactions.columns,
        quote_identifiers(transactions.columns),
        _safe_aliases(transactions),
    )
    passthrough = (
        f"{alias} AS {quoted}"
        for name, quoted, alias in names
        if name.lower() not in features
    )
    calendar = {
        name: part
        for name, part in calendar_parts("tx_datetime").items()
        if name in features
    }
    return derived.withColumns(calendar).selectExpr(*passthrough, *features)


def _with_history_stats(transactions: DataFrame, lookups: Lookups | None) -> DataFrame:
    df = repartition_if_small(
        _with_safe_aliases(transactions),
        *(name for name in ("tx_id", "line_id") if name in transactions.columns),
    )
    return with_lookup_stats(
        df, lookups or build_lookups(transactions, with_traffic=True)
    )


def _with_amount_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "amount_deviation", amount_deviation("tx_amount", "cust_avg_amount")
    )


def _customer_feature_columns(
    suffix: str, mean_col: str, count_col: str
) -> dict[str, Column]:
    return {
        f"cust_avg_amount_{suffix}": F.expr(mean_col),
        f"cust_tx_count_{suffix}": F.expr(count_col),
        f"amount_deviation_{suffix}": amount_deviation("tx_amount", mean_col),
    }


def basic_features(
    transactions: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Add the nine serving features, leaving missing values as null.

    Without ``lookups`` the statistics cover all of ``transactions``, so each row's terminal fraud rate
    includes its own label and later ones. Pass lookups from an earlier period to prevent this label leakage.
    """
    derived = _with_amount_deviation(_with_history_stats(transactions, lookups))
    return _with_features(derived, transactions, SERVING_FEATURES)


def serving_features(
    transactions: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Compute :func:`basic_features`, then fill nulls with 0 so the result is ready for a model."""
    return fill_features(basic_features(transactions, lookups), SERVING_FEATURES)


def history_features(
    transactions: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Add the 16 extended features from full-history statistics, then fill nulls with 0.

    Despite their names, the ``_7d`` and ``_30d`` columns both cover the full history.
    """
    derived = _with_history_stats(transactions, lookups).withColumns(
        {
            **_customer_feature_columns("7d", "cust_avg_amount", "cust_tx_count"),
            **_customer_feature_columns("30d", "cust_avg_amount", "cust_tx_count"),
            "amount_to_cust_avg_ratio": safe_ratio("tx_amount", "cust_avg_amount"),
            "amount_to_term_avg_ratio": safe_ratio("tx_amount", "terminal_avg_amount"),
        }
    )
    return fill_features(
        _with_features(derived, transactions, EXTENDED_FEATURES), EXTENDED_FEATURES
    )


def with_serving_aliases(history: DataFrame) -> DataFrame:
    """Add aliases for the three :func:`history_features` columns that serving models expect under other names."""
    aliases = (name for name in SERVING_FEATURES if name not in EXTENDED_FEATURES)
    return history.withColumns({name: F.col(f"{name}_7d") for name in aliases})


def rolling_features(transactions: DataFrame) -> DataFrame:
    """Add the 16 extended features, using the last 5 payments for ``_7d`` and the last 10 for ``_30d``.

    Ratios are smoothed, and missing values are left as null.
    """
    rolling_stats = with_rolling_stats(_with_safe_aliases(transactions), sizes=(5, 10))
    derived = with_terminal_stats(
        rolling_stats, terminal_profiles(transactions, with_traffic=True)
    ).withColumns(
        {
            **_customer_feature_columns("7d", "avg_last5", "count_last5"),
            **_customer_feature_columns("30d", "avg_last10", "count_last10"),
            "amount_to_cust_avg_ratio": smoothed_ratio("tx_amount", "avg_last5"),
            "amount_to_term_avg_ratio": smoothed_ratio(
                "tx_amount", "terminal_avg_amount"
            ),
        }
    )
    return _with_features(derived, transactions, EXTENDED_FEATURES)


def point_in_time_features(transactions: DataFrame) -> DataFrame:
    """Add the nine serving features using only strictly earlier payments, then fill nulls with 0."""
    window = TimeWindow(days=None, with_present=False)
    with_customer = with_time_window_stats(
        _with_safe_aliases(transactions), "customer_id", {"customer_past": window}
    )
    derived = with_time_window_stats(
        with_customer, "terminal_id", {"terminal_past": window}, origin=transactions
    ).selectExpr(
        "*",
        "customer_past.avg_amount AS cust_avg_amount",
        "customer_past.tx_count AS cust_tx_count",
        "terminal_past.tx_count AS terminal_tx_count",
        "terminal_past.fraud_rate AS terminal_fraud_rate",
    )
    features = _with_features(
        _with_amount_deviation(derived), transactions, SERVING_FEATURES
    )
    return fill_features(features, SERVING_FEATURES)


def customer_window_features(
    transactions: DataFrame, days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add the customer's mean, count and deviation over trailing windows of ``days``, including the current payment."""
    windows = {
        f"last_{n_days}d": TimeWindow(n_days, with_present=True) for n_days in days
    }
    columns = {}
    for name, window in windows.items():
        columns |= _customer_feature_columns(
            f"{window.days}d", f"{name}.avg_amount", f"{name}.tx_count"
        )
    derived = with_time_window_stats(
        _with_safe_aliases(transactions), "customer_id", windows
    ).withColumns(columns)
    return _with_features(derived, transactions, list(columns))


def live_features(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the nine features as the live service computes them, plus flags for whether each id is in the lookups.

    Unlike in training, nulls are filled before the deviation is computed, so an unknown customer's
    deviation is the full amount.
    """
    known_flags = ["customer_known", "terminal_known"]
    enriched = with_lookup_stats(_with_safe_aliases(transactions), lookups).fillna(
        False, subset=known_flags
    )
    derived = _with_amount_deviation(
        fill_features(enriched, ["tx_amount", "cust_avg_amount"])
    )
    return fill_features(
        _with_features(derived, transactions, [*known_flags, *SERVING_FEATURES]),
        SERVING_FEATURES,
    )


def build_model_features(
    model_features: Sequence[str],
    transactions: DataFrame,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Build a serving or extended model's features from saved ``lookups``, or from ``transactions`` if omitted.

    The result always includes the nine serving features, which the reason rules depend on.
    """
    if set(model_features) <= set(SERVING_FEATURES):
        return (
            live_features(transactions, lookups)
            if lookups
            else serving_features(transactions)
        )
    if set(model_features) <= set(EXTENDED_FEATURES):
        return with_serving_aliases(history_features(transactions, lookups))
    raise ValueError(
        f"A model takes {list(model_features)}, which is neither the serving nor the extended features"
    )
