"""Skew-tolerant rolling statistics over each customer's last n transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.operators.ordering import asc_nulls_last, with_position
from paysieve.operators.skew import hot_key_test

# Number of consecutive rows of a hot key per window partition.
HOT_CHUNK_ROWS = 10_000


def _rolling_stat_exprs(key: str, window: str, sizes: Sequence[int]) -> list[str]:
    return [
        f"IF({key} IS NULL, NULL, {statistic}(tx_amount) OVER ({window} ROWS {size - 1} PRECEDING))"
        f" AS {statistic}_last{size}"
        for size in sizes
        for statistic in ("avg", "count")
    ]


def _rolling_stats_by_key(
    df: DataFrame, key: str, order: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Compute rolling statistics with one window partition per key. Null keys are split by ``tx_id`` to avoid skew."""
    order_by = ", ".join(f"{name} NULLS LAST" for name in order)
    window = f"PARTITION BY {key}, IF({key} IS NULL, tx_id, NULL) ORDER BY {order_by}"
    return df.selectExpr("*", *_rolling_stat_exprs(key, window, sizes))


def _rolling_stats_by_chunk(
    df: DataFrame, key: str, order: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Compute rolling statistics in ordered chunks, each overlapping the previous one so windows stay complete."""
    overlap_rows = max(sizes) - 1
    chunk_rows = max(HOT_CHUNK_ROWS, overlap_rows)
    chunk_id = f"_position DIV {chunk_rows}"
    return (
        with_position(df, asc_nulls_last(key, *order), "_position")
        .selectExpr(
            "*",
            f"explode(sequence({chunk_id}, (_position + {overlap_rows}) DIV {chunk_rows})) AS _chunk",
        )
        .selectExpr(
            "*",
            *_rolling_stat_exprs(
                key, f"PARTITION BY {key}, _chunk ORDER BY _position", sizes
            ),
        )
        .filter(f"_chunk = {chunk_id}")
        .drop("_position", "_chunk")
    )


def with_rolling_stats(
    transactions: DataFrame,
    key: str = "customer_id",
    order: Sequence[str] = ("tx_datetime", "tx_id"),
    sizes: Sequence[int] = (5, 10),
) -> DataFrame:
    """Add ``avg_last<n>`` and ``count_last<n>`` of the amounts in each key's last n rows, including the current row.

    Rows with a null amount still count towards the window size, and rows with a null key get null statistics.
    Hot keys are split across tasks without changing the result.
    """
    is_hot = hot_key_test(transactions.filter(f"{key} IS NOT NULL"), [key])
    if is_hot is None:
        return _rolling_stats_by_key(transactions, key, order, sizes)
    non_hot_df = _rolling_stats_by_key(transactions.filter(~is_hot), key, order, sizes)
    return non_hot_df.unionByName(
        _rolling_stats_by_chunk(transactions.filter(is_hot), key, order, sizes)
    )
