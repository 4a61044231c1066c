"""Trailing time window statistics per customer or terminal, computed for each transaction.

A window's total is the difference of two running totals. This takes constant work per row, whereas a
sliding frame would be re-aggregated for every row.

Hot keys, such as an online gateway, are salted by time of day (the ``_lane`` column). Windows span whole
days, so both bounds of a row's window share its salt and can be resolved within that window partition.
The other salts' contribution depends only on the day and salt, and is joined from a small aggregate table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.names import quote_identifiers
from paysieve.functions.times import MICROS_PER_DAY, epoch_micros
from paysieve.operators.skew import hot_key_test, join_lookup
from paysieve.runtime import pin, get_shuffle_partitions

# Use several salts per shuffle partition to balance peak and off-peak hours.
LANES_PER_PARTITION, MAX_LANES = 16, 32_768

# Amounts are summed in three magnitude ranges, so that an extreme outlier cannot cause floating-point
# precision loss for normal amounts in subsequent running totals.
_MEASURES = {
    "_small_sum": "IF(abs(tx_amount) < 1e6, tx_amount, 0D)",
    "_large_sum": "IF(abs(tx_amount) >= 1e6 AND abs(tx_amount) < 1e12, tx_amount, 0D)",
    "_vast_sum": "IF(abs(tx_amount) >= 1e12, tx_amount, 0D)",
    "_amounts": "int(tx_amount IS NOT NULL)",
    "_frauds": "coalesce(tx_fraud, 0)",
    "_labels": "int(tx_fraud IS NOT NULL)",
}


class TimeWindow(NamedTuple):
    """A trailing time window that ends at a transaction.

    It looks back ``days`` times 24 hours, start inclusive, or is unbounded if ``days`` is None.
    ``with_present`` controls whether it includes the current transaction and others with the same timestamp.
    """

    days: int | None
    with_present: bool

    @property
    def end_lag(self) -> int:
        """Offset in microseconds from the window's inclusive upper bound to the transaction."""
        return 0 if self.with_present else 1

    @property
    def start_lag(self) -> int | None:
        """Offset in microseconds from the window's exclusive lower bound to the transaction."""
        return None if self.days is None else self.days * MICROS_PER_DAY + 1


def _sum_measures() -> list[Column]:
    return [F.expr(f"sum({measure}) AS {measure}") for measure in _MEASURES]


def _lagged_total_expr(measure: str, window: str, offset: int) -> str:
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset}L PRECEDING"
    return f"coalesce(sum({measure}) OVER ({window} {frame}), 0)"


def _salted_totals(df: DataFrame, key: str, lags: Sequence[int]) -> DataFrame:
    """Add ``<measure>_<lag>``: the running total per key and salt up to ``lag`` microseconds before each row."""
    salt_window = f"PARTITION BY {key}, _lane ORDER BY _clock"
    total_exprs = (
        f"{_lagged_total_expr(name, salt_window, lag)} AS {name}_{lag}"
        for lag in lags
        for name in _MEASURES
    )
    return df.selectExpr("*", *total_exprs)


def _salted_totals_by_timestamp(
    df: DataFrame, key: str, lags: Sequence[int]
) -> DataFrame:
    """Compute :func:`_salted_totals` for salts skewed by duplicate timestamps, pre-aggregating by timestamp."""
    timestamp_totals = _salted_totals(
        df.groupBy(key, "_lane", "_clock").agg(*_sum_measures()), key, lags
    )
    return join_lookup(df, timestamp_totals.drop("_lane", *_MEASURES), [key, "_clock"])


def _other_salt_totals(
    buckets: DataFrame, key: str, lags: Sequence[int], num_salts: int
) -> DataFrame:
    """Compute ``_other<measure>_<lag>`` per day and salt: the running total of the key's other salts."""
    key_window, salt_window = (
        f"PARTITION BY {keys} ORDER BY _bucket" for keys in (key, f"{key}, _lane")
    )
    total_exprs = []
    for lag in lags:
        offset = lag // MICROS_PER_DAY * num_salts + 1
        total_exprs += [
            f"{_lagged_total_expr(name, key_window, offset)} - {_lagged_total_expr(name, salt_window, offset)}"
            f" AS _other{name}_{lag}"
            for name in _MEASURES
        ]
    return buckets.selectExpr(key, "_bucket", *total_exprs)


def _with_measures(transactions: DataFrame, is_valid: str) -> DataFrame:
    """Add epoch microseconds, a default salt of 0 and the measures. Invalid rows get zero measures and their own salt."""
    measure_exprs = (
        f"IF({is_valid}, {expr}, 0) AS {name}" for name, expr in _MEASURES.items()
    )
    with_micros = transactions.withColumn("_clock", epoch_micros("tx_datetime"))
    return with_micros.selectExpr(
        "*", f"IF({is_valid}, 0, tx_id) AS _lane", *measure_exprs
    )


def _salt_hot_keys(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Salt hot keys by time of day and add ``_bucket``, a sequential index of each (day, salt) pair."""
    time_of_day = f"pmod(_clock, {MICROS_PER_DAY})"
    bucket = f"(_clock - {time_of_day}) DIV {MICROS_PER_DAY} * {num_salts} + {time_of_day} * {num_salts} DIV {MICROS_PER_DAY}"
    bucketed = df.withColumn("_bucket", F.when(is_hot, F.expr(bucket)))
    return bucketed.withColumn(
        "_lane", F.expr(f"coalesce(pmod(_bucket, {num_salts}), _lane)")
    )


def _skew_aware_totals(
    df: DataFrame, origin: DataFrame, key: str, lags: Sequence[int], is_hot: Column
) -> DataFrame:
    """Compute running totals with hot keys salted, equivalent to :func:`_salted_totals` with one salt per key."""
    num_salts = min(
        LANES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_LANES
    )
    by_bucket = (
        _salt_hot_keys(origin, is_hot, num_salts)
        .filter("_bucket IS NOT NULL")
        .groupBy(key, "_lane", "_bucket")
    )
    buckets = pin(by_bucket.agg(F.expr("count(*) AS n_rows"), *_sum_measures()))

    df = _salt_hot_keys(df, is_hot, num_salts)
    is_hot_salt = hot_key_test(buckets, [key, "_lane"], weight="n_rows")
    if is_hot_salt is None:
        totals = _salted_totals(df, key, lags)
    else:
        hot_salt_totals = _salted_totals_by_timestamp(df.filter(is_hot_salt), key, lags)
        totals = _salted_totals(df.filter(~is_hot_salt), key, lags).unionByName(
            hot_salt_totals
        )

    other_totals = _other_salt_totals(buckets, key, lags, num_salts)
    total_columns = [f"{name}_{lag}" for lag in lags for name in _MEASURES]
    return join_lookup(
        totals, other_totals, [key, "_bucket"], traffic=buckets, weight="n_rows"
    ).withColumns(
        {name: F.expr(f"{name} + coalesce(_other{name}, 0)") for name in total_columns}
    )


def _window_stats_expr(time_window: TimeWindow) -> str:
    def total_expr(measure: str) -> str:
        subtract_start = (
            ""
            if time_window.start_lag is None
            else f" - {measure}_{time_window.start_lag}"
        )
        return f"({measure}_{time_window.end_lag}{subtract_start})"

    amount_sum = " + ".join(map(total_expr, ("_small_sum", "_large_sum", "_vast_sum")))
    return f"""named_struct(
        'tx_count', {total_expr("_amounts")},
        'avg_amount', try_divide({amount_sum}, {total_expr("_amounts")}),
        'fraud_rate', try_divide({total_expr("_frauds")}, {total_expr("_labels")}))"""


def with_time_window_stats(
    transactions: DataFrame,
    key: str,
    windows: Mapping[str, TimeWindow],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column per named window with the key's ``tx_count``, ``avg_amount`` and ``fraud_rate``.

    Rows with a null key or timestamp are excluded from all windows and get null structs. ``origin`` is an
    optional upstream DataFrame with the same transactions that is cheaper to read.
    """
    origin = transactions if origin is None else origin
    is_valid = f"{key} IS NOT NULL AND tx_datetime IS NOT NULL"
    lags = sorted(
        {
            lag
            for window in windows.values()
            for lag in (window.end_lag, window.start_lag)
        }
        - {None}
    )
    df = _with_measures(transactions, is_valid)
    is_hot = hot_key_test(origin.filter(is_valid), [key])
    if is_hot is None:
        totals = _salted_totals(df, key, lags)
    else:
        totals = _skew_aware_totals(
            df, _with_measures(origin, is_valid), key, lags, is_hot
        )
    stats_exprs = (
        f"IF({is_valid}, {_window_stats_expr(window)}, NULL) AS {name}"
        for name, window in windows.items()
    )
    return totals.selectExpr(*quote_identifiers(transactions.columns), *stats_exprs)
