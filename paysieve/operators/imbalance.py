"""Class imbalance handling: class weights and SMOTE oversampling (Chawla et al., 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.neighbours import nearest_neighbours
from paysieve.operators.ordering import asc_nulls_last, with_position
from paysieve.operators.skew import join_lookup
from paysieve.runtime import run_concurrently, pin, get_shuffle_partitions

# Target ratio of frauds to legitimate payments after oversampling.
FRAUD_RATIO = 0.1


class ClassCounts(NamedTuple):
    """The number of labelled rows in each class."""

    legitimate: int
    frauds: int

    @property
    def total(self) -> int:
        """The total number of labelled rows."""
        return self.legitimate + self.frauds

    def shortfall(self, ratio: float = FRAUD_RATIO) -> int:
        """Return the number of extra frauds needed to reach ``ratio``; negative if it is already exceeded."""
        return math.floor(self.legitimate * Fraction(str(ratio))) - self.frauds


def count_classes(df: DataFrame) -> ClassCounts:
    """Count the legitimate payments and the frauds."""
    return ClassCounts(
        *df.selectExpr("count_if(tx_fraud = 0)", "count_if(tx_fraud = 1)").first()
    )


def equal_weight(classes: ClassCounts) -> Column:
    """Assign a weight of 1 to every row."""
    return F.lit(1.0)


def fraud_boost_weight(classes: ClassCounts) -> Column:
    """Assign legitimate rows a weight of 1 and upweight frauds so both classes have the same total weight."""
    return F.expr(
        f"IF(tx_fraud = 1, try_divide({classes.legitimate}L, {classes.frauds}L), 1D)"
    )


def balanced_weight(classes: ClassCounts) -> Column:
    """Assign each class half of the total weight, with a mean row weight of 1."""
    return F.expr(
        f"try_divide({classes.total}L, 2 * IF(tx_fraud = 1, {classes.frauds}L, {classes.legitimate}L))"
    )


def generate_synthetic_frauds(
    train: DataFrame,
    features: Sequence[str],
    ratio: float = FRAUD_RATIO,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate SMOTE samples by interpolating between a fraud in ``train`` and one of its k nearest fraud neighbours.

    Returns ``synthetic_no`` (1-based), both parent ids, the interpolation factor ``gap``, the features and the label.
    Integer features are truncated toward zero. Each random draw is a hash of the seed and ``synthetic_no``, so
    the result is deterministic regardless of input partitioning or task retries.
    """
    spark = train.sparkSession
    classes, frauds = run_concurrently(
        spark,
        lambda: count_classes(train),
        lambda: pin(train.filter("tx_fraud = 1").selectExpr("tx_id", *features)),
    )
    if classes.frauds <= k:
        raise ValueError(
            f"Oversampling needs at least {k + 1} training frauds, but there are {classes.frauds}"
        )
    n_synthetic = classes.shortfall(ratio)
    if n_synthetic < 0:
        raise ValueError(
            f"Frauds already exceed {ratio} of the legitimate payments: {classes}"
        )

    struct_sql = f"struct({', '.join(features)})"
    bases, neighbours = run_concurrently(
        spark,
        lambda: with_position(
            frauds.selectExpr("tx_id", f"{struct_sql} AS base"),
            asc_nulls_last("tx_id"),
            "base_no",
        ),
        lambda: pin(nearest_neighbours(frauds, features, k).drop("distance")),
    )
    draws = spark.range(
        1, n_synthetic + 1, numPartitions=get_shuffle_partitions(spark)
    ).selectExpr(
        "id AS synthetic_no",
        f"pmod(xxhash64({seed}L, id, 'base'), {classes.frauds}L) AS base_no",
        f"int(pmod(xxhash64({seed}L, id, 'neighbour'), {k})) + 1 AS rank_no",
        f"shiftrightunsigned(xxhash64({seed}L, id, 'gap'), 11) / {2**53}D AS gap",
    )
    pairs = draws.join(bases, "base_no").join(neighbours, ["tx_id", "rank_no"])
    # Bases are sampled uniformly, but the neighbour join key can be skewed: many frauds may share one neighbour.
    targets = frauds.selectExpr("tx_id AS neighbour_tx_id", f"{struct_sql} AS target")
    dtypes = dict(frauds.dtypes)
    interpolated = (
        f"CAST(base.{name} + gap * (double(target.{name}) - base.{name}) AS {dtypes[name]}) AS {name}"
        for name in features
    )
    return join_lookup(pairs, targets, ["neighbour_tx_id"]).selectExpr(
        "synthetic_no",
        "tx_id AS base_tx_id",
        "neighbour_tx_id",
        "gap",
        *interpolated,
        "1 AS tx_fraud",
    )


def oversample(train: DataFrame, features: Sequence[str], **options) -> DataFrame:
    """Union the labelled rows of ``train`` with :func:`generate_synthetic_frauds` rows, whose ``tx_id`` is null."""
    labelled = train.filter("tx_fraud IS NOT NULL").selectExpr(
        "tx_id", *features, "tx_fraud"
    )
    return generate_synthetic_frauds(train, features, **options).unionByName(
        labelled, allowMissingColumns=True
    )
