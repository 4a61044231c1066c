"""Build customer and terminal lookups, join them to transactions, and monitor drift."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.names import aliased_columns
from paysieve.functions.reasons import RISKY_TERMINAL_RATE
from paysieve.operators.skew import join_lookup

# A profile built from the rows it is joined to can carry their count per key, which the join uses to detect hot keys.
_TRAFFIC_COLUMN = "traffic"

_JOIN_KEYS = ("customer_id", "terminal_id")


class Lookups(NamedTuple):
    """Customer and terminal lookup tables, each keyed by a unique, non-null id."""

    customers: DataFrame
    terminals: DataFrame


def _aggregate_profiles(
    transactions: DataFrame, key: str, agg_exprs: dict[str, str], with_traffic: bool
) -> DataFrame:
    traffic_exprs = {_TRAFFIC_COLUMN: "count(*)"} if with_traffic else {}
    return (
        transactions.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_columns(agg_exprs | traffic_exprs))
    )


def customer_profiles(transactions: DataFrame, with_traffic: bool = False) -> DataFrame:
    """Compute the mean amount and non-null amount count per customer."""
    agg_exprs = {"avg_amount": "avg(tx_amount)", "tx_count": "count(tx_amount)"}
    return _aggregate_profiles(transactions, "customer_id", agg_exprs, with_traffic)


def terminal_profiles(transactions: DataFrame, with_traffic: bool = False) -> DataFrame:
    """Compute the non-null amount count, mean amount and fraud rate (over labelled rows) per terminal."""
    agg_exprs = {
        "tx_count": "count(tx_amount)",
        "avg_amount": "avg(tx_amount)",
        "fraud_rate": "avg(tx_fraud)",
    }
    return _aggregate_profiles(transactions, "terminal_id", agg_exprs, with_traffic)


def build_lookups(transactions: DataFrame, with_traffic: bool = False) -> Lookups:
    """Build both lookups. ``with_traffic`` saves two scans when they are joined back to the same transactions."""
    return Lookups(
        customer_profiles(transactions, with_traffic),
        terminal_profiles(transactions, with_traffic),
    )


def sums_by_period(transactions: DataFrame, period_col: str) -> Lookups:
    """Pre-aggregate customer and terminal totals by ``period_col``, for :func:`build_lookups_for_periods`."""
    sums = {"amounts": "count(tx_amount)", "spent": "sum(tx_amount)"}
    sums |= {"labels": "count(tx_fraud)", "frauds": "sum(tx_fraud)"}
    return Lookups(
        *(
            transactions.dropna(subset=key)
            .groupBy(key, period_col)
            .agg(*aliased_columns(sums))
            for key in _JOIN_KEYS
        )
    )


def build_lookups_for_periods(
    period_sums: Lookups, is_included: Column, is_joined: Column | None = None
) -> Lookups:
    """Build both lookups for the included periods from pre-aggregated totals, without rescanning transactions.

    ``is_joined`` selects the periods whose labelled rows the lookups will be joined to, which saves two scans in
    that join. An id that appears only in those periods gets an entry with null statistics.
    """
    agg_exprs = {
        "tx_count": "sum(own.amounts)",
        "avg_amount": "try_divide(sum(own.spent), sum(own.amounts))",
        "fraud_rate": "try_divide(sum(own.frauds), sum(own.labels))",
    }
    included_sums = F.when(
        is_included, F.struct("amounts", "spent", "labels", "frauds")
    )
    is_needed, agg_cols = is_included, [*aliased_columns(agg_exprs)]
    if is_joined is not None:
        is_needed |= is_joined
        agg_cols.append(
            F.sum(F.when(is_joined, F.col("labels"))).alias(_TRAFFIC_COLUMN)
        )
    filtered_dfs = (
        df.filter(is_needed).withColumn("own", included_sums) for df in period_sums
    )
    return Lookups(
        *(df.groupBy(key).agg(*agg_cols) for df, key in zip(filtered_dfs, _JOIN_KEYS))
    )


def deduplicate_lookup(lookup_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a saved lookup, keeping the earliest entry per id and replacing NaN with null.

    Nulls in the earliest entry are not backfilled from later entries.
    """
    value_exprs = {
        name: f"nanvl({name}, NULL)" if dtype == "double" else name
        for name, dtype in lookup_df.dtypes
        if name not in (key, "entry_id")
    }
    earliest_values = (
        F.expr(f"min_by({expr}, entry_id) AS {name}")
        for name, expr in value_exprs.items()
    )
    return lookup_df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*earliest_values)


def _join_stats(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    stats: list[str],
    origin: DataFrame | None,
) -> DataFrame:
    if _TRAFFIC_COLUMN not in lookup_df.columns:
        return join_lookup(df, lookup_df.selectExpr(key, *stats), [key], origin)
    weighted_df = lookup_df.selectExpr(key, *stats, f"{_TRAFFIC_COLUMN} AS _traffic")
    return join_lookup(
        df, weighted_df, [key], traffic=weighted_df, weight="_traffic"
    ).drop("_traffic")


def with_customer_stats(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``cust_avg_amount``, ``cust_tx_count`` and ``customer_known``; all are null for unmatched rows."""
    stats = [
        "avg_amount AS cust_avg_amount",
        "tx_count AS cust_tx_count",
        "true AS customer_known",
    ]
    return _join_stats(df, customers, "customer_id", stats, origin=None)


def with_terminal_stats(
    df: DataFrame, terminals: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Add the terminal's count, mean amount, fraud rate and ``terminal_known``; all are null for unmatched rows.

    ``origin`` is an upstream DataFrame with the same rows that is cheaper to scan for hot keys.
    """
    stats = [
        f"{name} AS terminal_{name}"
        for name in ("tx_count", "avg_amount", "fraud_rate")
    ]
    return _join_stats(
        df, terminals, "terminal_id", [*stats, "true AS terminal_known"], origin
    )


def with_lookup_stats(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add customer and terminal statistics without dropping or duplicating rows."""
    return with_terminal_stats(
        with_customer_stats(df, lookups.customers), lookups.terminals, origin=df
    )


def terminal_drift(terminals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Classify each terminal's drift by comparing its saved and current fraud rates with the risk threshold."""
    saved_df = terminals.selectExpr(
        "terminal_id", "fraud_rate AS saved_rate", "true AS is_saved"
    )
    current_df = (
        transactions.filter("terminal_id IS NOT NULL")
        .groupBy("terminal_id")
        .agg(
            F.expr("avg(tx_fraud) AS current_rate"), F.expr("count(*) AS current_rows")
        )
    )
    was_risky, is_risky = (
        f"{rate} > {RISKY_TERMINAL_RATE}D" for rate in ("saved_rate", "current_rate")
    )
    return saved_df.join(current_df, "terminal_id", "full").selectExpr(
        "terminal_id",
        "saved_rate",
        "current_rate",
        "coalesce(current_rows, 0) AS n_rows",
        f"""CASE
            WHEN is_saved IS NULL THEN 'new'
            WHEN current_rows IS NULL THEN 'gone'
            WHEN {was_risky} THEN IF({is_risky}, 'still_risky', 'became_safe')
            ELSE IF({is_risky}, 'became_risky', 'still_safe')
        END AS drift""",
    )
