"""Additive totals per id, used to update a lookup incrementally as payments are added or retracted."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Amounts are summed in tiers: integer multiples of each unit, plus the remainder. Sums of integer multiples are
# exact, so retracting an extreme outlier leaves no residual floating-point error.
_TIER_UNITS = (2.0**26, 1.0)


def _amount_tier_exprs(amount_sql: str) -> list[str]:
    remainders = [
        f"({amount_sql})",
        *(f"({amount_sql}) % {unit}D" for unit in _TIER_UNITS),
        "0",
    ]
    return [
        f"{value} - {remainder} AS amount_tier{n}"
        for n, (value, remainder) in enumerate(pairwise(remainders))
    ]


def lookup_to_totals(lookup: DataFrame, key: str) -> DataFrame:
    """Convert a saved customer or terminal lookup to additive totals.

    Each saved mean is weighted by its count, so the original history is not needed. Null values get
    zero weight. A customer's count is only the weight of its mean and is zeroed if the mean is null,
    whereas a terminal's count measures transaction volume and is kept.
    """
    has_rate = "fraud_rate" in lookup.columns
    count_condition = (
        "tx_count > 0" if has_rate else "tx_count > 0 AND avg_amount IS NOT NULL"
    )
    rate_sql = "fraud_rate" if has_rate else "double(NULL)"
    return lookup.selectExpr(
        key,
        "1L AS saved",
        "0L AS payments",
        f"IF({count_condition}, tx_count, 0) AS volume",
        "IF(avg_amount IS NULL, 0, volume) AS amounts",
        *_amount_tier_exprs("avg_amount * volume"),
        f"IF({rate_sql} IS NULL, 0, volume) AS labels",
        f"{rate_sql} * volume AS saved_frauds",
        "0L AS frauds",
    )


def apply_payment_deltas(totals: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Update the totals by adding ``payments`` whose ``sign`` is 1 and retracting those whose ``sign`` is -1."""
    deltas = payments.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        "0L AS saved",
        "sign AS payments",
        "IF(tx_amount IS NULL, 0, sign) AS volume",
        "volume AS amounts",
        *_amount_tier_exprs("sign * tx_amount"),
        "IF(tx_fraud IS NULL, 0, sign) AS labels",
        "0D AS saved_frauds",
        "sign * tx_fraud AS frauds",
    )
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in totals.columns
        if name != key
    )
    return (
        totals.unionByName(deltas)
        .groupBy(key)
        .agg(*sums)
        .filter("saved > 0 OR payments > 0")
    )


def totals_to_lookup(totals: DataFrame, columns: list[str]) -> DataFrame:
    """Convert totals to a lookup with the given ``columns`` and each id's upsert ``outcome``."""
    amount_sql = " + ".join(f"amount_tier{n}" for n in range(len(_TIER_UNITS) + 1))
    derived_columns = {
        "tx_count": F.col("volume"),
        "avg_amount": F.expr(f"try_divide({amount_sql}, amounts)"),
        "fraud_rate": F.expr("try_divide(saved_frauds + frauds, labels)"),
        "outcome": F.expr(
            "CASE WHEN saved = 0 THEN 'inserted' WHEN payments = 0 THEN 'kept' ELSE 'updated' END"
        ),
    }
    return totals.withColumns(derived_columns).select(*columns, "outcome")
