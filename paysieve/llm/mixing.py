"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r * n * p[k]`` tokens
to domain ``k``. Rates are fitted by accelerated projected gradient descent (Beck and Teboulle, 2009) to minimise
the squared error against the domain targets, subject to ``r >= 0``. Each step updates a rate by the dot product
of its posterior and one small vector, so only those vectors are stored and each pass over the corpus is a sum.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import publish_text, read_text
from paysieve.llm.arrays import struct_column
from paysieve.llm.domains import DomainClassifier
from paysieve.llm.frames import (
    apply_in_chunks,
    materialise,
    text_version,
    unused_column_name,
)
from paysieve.runtime import scratch_scope, repartition_if_small

log = logging.getLogger(__name__)

# Stop early if the last _PATIENCE steps reduced the maximum error by less than the fraction _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 8, 0.02


@dataclass(frozen=True)
class MixTargets:
    """Target domain mixture and stopping criteria.

    ``weights`` sets each domain's share; unlisted domains get zero. Without ``weights``, shares are proportional to
    domain size raised to ``smoothing``, which upweights small domains. The target total is ``budget`` times the
    corpus token count. A domain that cannot reach its share at ``max_rate`` is capped, and the shortfall is spread
    proportionally over the others. Fitting stops when every domain's error is within ``tolerance`` (a fraction of
    the target total), when the error plateaus, or after ``max_steps``.
    """

    weights: Mapping[str, float] | None = None
    smoothing: float = 0.7
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 100

    def tokens(self, domains: tuple[str, ...], available: np.ndarray) -> np.ndarray:
        """Return each domain's target token count, given its expected token count in the corpus."""
        if unknown_domains := set(self.weights or ()) - set(domains):
            raise ValueError(
                f"The classifier knows no domains {sorted(unknown_domains)}"
            )
        raw_weights = (
            [self.weights.get(domain, 0.0) for domain in domains]
            if self.weights
            else available**self.smoothing
        )
        if min(raw_weights) < 0 or sum(raw_weights) <= 0:
            raise ValueError("Weights must not be negative, and one must be positive")
        weights = np.array(raw_weights, float)
        max_tokens = self.max_rate * available
        target_tokens = np.zeros(len(domains))
        allocation_order = sorted(
            np.flatnonzero(weights), key=lambda k: max_tokens[k] / weights[k]
        )
        for i, domain in enumerate(allocation_order):
            share = weights[domain] / weights[allocation_order[i:]].sum()
            target_tokens[domain] = min(
                max_tokens[domain],
                share * (self.budget * available.sum() - target_tokens.sum()),
            )
        return target_tokens


@dataclass(frozen=True)
class RateSchedule:
    """The momentum and gradient of each descent step, from which any document's sampling rate can be computed."""

    start: float = 1.0
    max_rate: float = np.inf
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates for the given posteriors by replaying the gradient descent steps."""
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, gradient in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
        return rates


def _posterior_matrix(posteriors: pa.ListArray) -> np.ndarray:
    values = posteriors.flatten().to_numpy()
    return values.reshape(len(posteriors), len(values) // len(posteriors))


def _compute_sampling_rates(
    texts: pa.Array, classifier: DomainClassifier, schedule: RateSchedule
) -> pa.StructArray:
    n_tokens, posterior = classifier.describe_chunk(texts).flatten()
    return struct_column(
        n_tokens=n_tokens,
        posterior=posterior,
        rate=schedule.rates(_posterior_matrix(posterior)),
    )


def _expected_tokens(
    classified_docs: DataFrame, schedule: RateSchedule, n_domains: int
) -> np.ndarray:
    """Return each domain's expected token count across all documents at the schedule's sampling rates."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_domains)
        for batch in batches:
            posteriors = _posterior_matrix(batch["posterior"])
            totals += (
                schedule.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(n_domains), "tokens": totals})

    totals = dict(
        classified_docs.mapInArrow(sum_partition, "domain bigint, tokens double")
        .groupBy("domain")
        .sum("tokens")
        .collect()
    )
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])


@dataclass(frozen=True)
class DomainMix:
    """Fitted sampling rates, with each domain's ``available``, target (``wanted``) and ``expected`` token counts."""

    classifier: DomainClassifier
    schedule: RateSchedule
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray

    def plan(self, documents: DataFrame, seed: int = 42) -> DataFrame:
        """Add or replace the columns ``n_tokens``, ``posterior`` (a map keyed by domain), ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of seed, id and text, so it is unbiased and
        reproducible, and duplicate rows get the same value. Null text is treated as empty; null ids are hashed too.
        """
        temp_col = unused_column_name(documents)
        kernel = partial(
            _compute_sampling_rates, classifier=self.classifier, schedule=self.schedule
        )
        posterior = F.col(temp_col)["posterior"]
        uniform_sample = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_version()), 11
        ) / (1 << 53)
        domains = F.array(*map(F.lit, self.classifier.domains)).cast("array<string>")
        return (
            repartition_if_small(documents)
            .withColumn(
                temp_col,
                apply_in_chunks(
                    kernel,
                    "text",
                    "n_tokens bigint, posterior array<double>, rate double",
                ),
            )
            .withColumns(
                {
                    "n_tokens": F.col(temp_col)["n_tokens"],
                    "posterior": F.map_from_arrays(domains, posterior),
                }
            )
            .withColumn("rate", F.col(temp_col)["rate"])
            .withColumn("copies", F.floor(F.col("rate") + uniform_sample).cast("int"))
            .drop(temp_col)
        )

    def draw(self, documents: DataFrame, seed: int = 42) -> DataFrame:
        """Resample the corpus, emitting each row ``copies`` times (see :meth:`plan`) with only its original columns."""
        packed = documents.select("doc_id", "text", F.struct("*").alias("row"))
        return (
            self.plan(packed, seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
            .select("row.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the mix to a new JSON file so that more epochs can be sampled without refitting."""
        publish_text(spark, path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DomainMix:
        """Load a mix written by :meth:`save`."""
        saved = json.loads(read_text(spark, path))
        classifier = saved.pop("classifier")
        schedule = saved.pop("schedule")
        steps = tuple(
            (momentum, np.array(gradient)) for momentum, gradient in schedule["steps"]
        )
        return cls(
            DomainClassifier(
                tuple(classifier["domains"]), np.array(classifier["weights"])
            ),
            RateSchedule(schedule["start"], schedule["max_rate"], steps),
            **{name: np.array(tokens) for name, tokens in saved.items()},
        )


def fit_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
) -> DomainMix:
    """Fit per-document sampling rates on the full ``text`` of ``documents``. Other columns are ignored.

    If the targets are infeasible, logs a warning and returns a best-effort fit. With no rows, tokens or domains,
    every rate is 1. A text with no words does not affect the fit but still gets a rate from its posterior.
    """
    n_domains = len(classifier.domains)
    with scratch_scope(documents.sparkSession):
        classified_docs = materialise(
            repartition_if_small(documents)
            .select(classifier.describe("text").alias("about"))
            .select("about.*")
        )
        available = _expected_tokens(classified_docs, RateSchedule(), n_domains)
        if not available.any():
            return DomainMix(
                classifier, RateSchedule(), available, available, available
            )
        target_tokens = targets.tokens(classifier.domains, available)
        schedule = RateSchedule(target_tokens.sum() / available.sum(), targets.max_rate)
        expected = prev_expected = available * schedule.start
        error_history = []
        while (
            max_error := np.abs(expected - target_tokens).max()
        ) > targets.tolerance * target_tokens.sum():
            error_history.append(max_error)
            has_stalled = min(error_history) > (1 - _LEAST_GAIN) * min(
                error_history[:-_PATIENCE], default=np.inf
            )
            if has_stalled or len(schedule.steps) == targets.max_steps:
                log.warning(
                    "The mix reaches %s tokens instead of %s",
                    expected.round(),
                    target_tokens.round(),
                )
                break
            # Dividing each residual by the domain size bounds the curvature by 1, so a step size of 1 is safe.
            momentum = len(schedule.steps) / (len(schedule.steps) + 3)
            gradient = (
                expected + momentum * (expected - prev_expected) - target_tokens
            ) / available
            schedule = replace(schedule, steps=(*schedule.steps, (momentum, gradient)))
            prev_expected, expected = expected, _expected_tokens(
                classified_docs, schedule, n_domains
            )
    return DomainMix(classifier, schedule, available, target_tokens, expected)
