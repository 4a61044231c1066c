"""Chronological train/test split, so that a model is always tested on data that follows its training set."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paysieve.functions.times import EPOCH, epoch_micros
from paysieve.operators.ordering import asc_nulls_last

TRAIN_FRACTION = 0.8

# Once at most this many candidate rows remain, they are sorted directly to find the cutoff.
MAX_CUT_CANDIDATES = 100_000
SKETCH_ACCURACY = 10_000

# Histogram levels from coarse to fine, as (column, log2 of bin width): about three days, four seconds
# and 64 microseconds, then the exact timestamp, then the transaction ID to break ties.
_HISTOGRAM_LEVELS = (
    ("clock", 38),
    ("clock", 22),
    ("clock", 6),
    ("clock", 0),
    ("tx_id", 48),
    ("tx_id", 32),
    ("tx_id", 16),
)


def _timestamp_expr(micros: int) -> str:
    return f"({EPOCH} + {micros}L * INTERVAL '0.000001' SECOND)"


def _bin_predicate(column: str, bits: int, number: int | None) -> str:
    """Express a bin as a range predicate on the stored column, so the scan can skip most files."""
    if number is None:
        return "tx_datetime IS NULL"
    lower = number << bits
    upper = ((number + 1) << bits) - 1
    if column == "clock":
        return (
            f"tx_datetime BETWEEN {_timestamp_expr(lower)} AND {_timestamp_expr(upper)}"
        )
    return f"{column} BETWEEN {lower}L AND {upper}L"


def _find_last_training_row(transactions: DataFrame, share: Fraction) -> Row | None:
    """Find the cutoff row without a global sort, narrowing the search to one bin per histogram level."""
    candidates = transactions.select(
        "tx_datetime", "tx_id", epoch_micros("tx_datetime").alias("clock")
    )
    rank = None
    for column, bits in _HISTOGRAM_LEVELS:
        bin_counts = dict(
            candidates.groupBy(F.expr(f"{column} >> {bits}")).count().collect()
        )
        if rank is None:
            rank = math.floor(share * sum(bin_counts.values()))
        if rank == 0:
            return None
        for number in sorted(bin_counts, key=lambda number: (number is None, number)):
            if rank <= bin_counts[number]:
                break
            rank -= bin_counts[number]
        candidates = candidates.filter(_bin_predicate(column, bits, number))
        if bin_counts[number] <= MAX_CUT_CANDIDATES:
            break
    return (
        candidates.select("clock", "tx_id")
        .orderBy(*asc_nulls_last("clock", "tx_id"))
        .offset(rank - 1)
        .first()
    )


def training_period_condition(
    transactions: DataFrame, share: float = TRAIN_FRACTION
) -> Column:
    """Return a predicate matching exactly the first ``floor(share * n)`` rows by timestamp (nulls last), then ID.

    The predicate only compares against literals, so applying it needs no shuffle and allows file pruning.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The training share must lie between 0 and 1, not {share}")
    last_row = _find_last_training_row(transactions, Fraction(str(share)))
    if last_row is None:
        return F.lit(False)
    if last_row.clock is None:
        return F.expr(f"tx_datetime IS NOT NULL OR tx_id <= {last_row.tx_id}L")
    cutoff = _timestamp_expr(last_row.clock)
    within_cutoff = f"tx_datetime < {cutoff} OR (tx_datetime = {cutoff} AND tx_id <= {last_row.tx_id}L)"
    return F.expr(f"tx_datetime IS NOT NULL AND ({within_cutoff})")


def split_name(is_training: Column) -> Column:
    """Return 'train' where the condition is true, otherwise 'test'."""
    return F.when(is_training, "train").otherwise("test")


def with_split(transactions: DataFrame, share: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split_name``: 'train' for rows matching :func:`training_period_condition`, 'test' for the holdout."""
    return transactions.withColumn(
        "split_name", split_name(training_period_condition(transactions, share))
    )


def approximate_cutoff_time(
    transactions: DataFrame, share: float = TRAIN_FRACTION
) -> Column:
    """Estimate the ``share`` quantile of the non-null timestamps with a single-pass sketch."""
    (cutoff_micros,) = transactions.select(
        F.percentile_approx(epoch_micros("tx_datetime"), share, SKETCH_ACCURACY)
    ).first()
    return F.expr(
        "CAST(NULL AS timestamp_ntz)"
        if cutoff_micros is None
        else _timestamp_expr(cutoff_micros)
    )
