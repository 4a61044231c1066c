"""Exact, distributed isotonic calibration that avoids collecting a model's scores in one partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.metrics import score_counts
from paysieve.operators.ordering import (
    SLICE_COLUMN,
    assign_slices,
    repartition_by_slice,
)
from paysieve.runtime import get_parallelism, get_shuffle_partitions

# Number of adjacent score ranges combined in each merge step.
MERGE_FAN_IN = 64

_POOL_SCHEMA = "model_name string, p double, first_slice int, last_slice int, n_rows bigint, frauds bigint"


def _pool_adjacent_violators(pools: DataFrame, range_key: Column) -> DataFrame:
    """Merge adjacent pools within each model and score range until their fraud rates strictly increase."""

    def pool_adjacent_violators(table):
        table = table.sort_by("p")
        cum_rows, cum_frauds = (
            np.append(0, table[name].to_numpy().cumsum())
            for name in ("n_rows", "frauds")
        )
        # Pool boundaries form the lower convex hull of the cumulative counts; a new pool can only start at a fraud.
        candidates = np.unique(
            [0, *np.flatnonzero(np.diff(cum_frauds)), table.num_rows]
        )
        hull = []
        for index, x, y in zip(
            candidates, cum_rows[candidates].tolist(), cum_frauds[candidates].tolist()
        ):
            while len(hull) > 1:
                (_, x0, y0), (_, x1, y1) = hull[-2:]
                if (y1 - y0) * (x - x1) < (y - y1) * (x1 - x0):
                    break
                hull.pop()
            hull.append((index, x, y))
        bounds = np.array([index for index, _, _ in hull])
        starts = {
            name: table[name].take(bounds[:-1])
            for name in ("model_name", "p", "first_slice")
        }
        ends = {"last_slice": table["last_slice"].take(bounds[1:] - 1)}
        return pa.table(
            {
                **starts,
                **ends,
                "n_rows": np.diff(cum_rows[bounds]),
                "frauds": np.diff(cum_frauds[bounds]),
            }
        )

    return pools.groupBy("model_name", range_key).applyInArrow(
        pool_adjacent_violators, _POOL_SCHEMA
    )


def isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``frauds`` and the isotonic ``calibrated_p`` for each model and distinct score.

    Pooling adjacent violators gives the same fit in any order, so each slice is pooled independently.
    Only the resulting pools are merged, and there are few of them because their rates are all distinct.
    """
    counts = score_counts(scores).selectExpr(
        "model_name", "p", "frauds + legitimate AS n_rows", "frauds"
    )
    sliced = assign_slices(counts, ["model_name", "p"])
    initial_pools = repartition_by_slice(sliced, like=sliced).selectExpr(
        "*", f"{SLICE_COLUMN} AS first_slice", f"{SLICE_COLUMN} AS last_slice"
    )
    pools = _pool_adjacent_violators(initial_pools, F.col(SLICE_COLUMN))
    slices_per_group = 1
    while slices_per_group < max(
        get_shuffle_partitions(scores.sparkSession),
        get_parallelism(scores.sparkSession),
    ):
        slices_per_group *= MERGE_FAN_IN
        pools = _pool_adjacent_violators(
            pools, F.expr(f"first_slice DIV {slices_per_group}")
        )

    # Replicate each pool to every slice it overlaps, then forward-fill its rate onto the scores.
    pool_starts = pools.selectExpr(
        "model_name",
        "p",
        f"explode(sequence(first_slice, last_slice)) AS {SLICE_COLUMN}",
        "frauds / n_rows AS rate",
    )
    window_sql = f"PARTITION BY model_name, {SLICE_COLUMN} ORDER BY p, rate NULLS LAST ROWS UNBOUNDED PRECEDING"
    return (
        repartition_by_slice(
            sliced.unionByName(pool_starts, allowMissingColumns=True), like=sliced
        )
        .selectExpr(
            *counts.columns, f"last(rate, true) OVER ({window_sql}) AS calibrated_p"
        )
        .filter("n_rows IS NOT NULL")
    )


def calibration_knots(scores: DataFrame) -> DataFrame:
    """Return the knots of each model's isotonic fit: the minimum and maximum ``p`` per ``calibrated_p``."""
    grouped = isotonic_calibration(scores).groupBy("model_name", "calibrated_p")
    endpoints = grouped.agg(F.expr("array_distinct(array(min(p), max(p))) AS ends"))
    return endpoints.selectExpr("model_name", "explode(ends) AS p", "calibrated_p")


def apply_calibration(score_col: str, knots: pa.Table) -> Column:
    """Interpolate linearly between a model's knots, clamping at both ends. Without knots, return the raw score."""
    if not knots.num_rows:
        return F.col(score_col)
    scores, rates = (
        knots.sort_by("p")[name].to_numpy() for name in ("p", "calibrated_p")
    )

    def interpolate(values):
        values = values.to_numpy()
        # Prevent rounding error from pushing a result above the next knot's rate.
        upper_bound = rates[np.minimum(np.searchsorted(scores, values), len(rates) - 1)]
        return pa.array(np.minimum(np.interp(values, scores, rates), upper_bound))

    return F.arrow_udf(interpolate, "double")(score_col)
