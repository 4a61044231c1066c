"""Training utilities shared by the small text classifiers: deterministic sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``doc_id`` values by hash, independent of partitioning and row order."""
    return (
        df.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to zero, and parameters are clipped to at least ``lower_bound``.
    """
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / n_steps) * direction, lower_bound
        )
    return params
