"""Toxicity classifier trained on confirmed toxic and unlabelled texts, without labelled negatives.

Training minimises the non-negative positive-unlabelled (nnPU) risk of Kiryo et al. (2017). Unlabelled texts are
treated as clean, with a correction for the fraction of toxic texts given by the class prior:

    risk = prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean))

The model is linear in binary word and word-prefix features, so insults are not diluted by a long text. It is
fitted on a bounded sample in which each group of exact or near duplicates counts once, since duplicates add no
evidence about their words. Feature selection runs first in Spark, and all selected features are fitted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import publish_text, read_text
from paysieve.llm.arrays import (
    LOW_BYTE_MASKS,
    Words,
    run_start_mask,
    iter_chunks,
    list_column,
    mix64,
    segment_ids,
)
from paysieve.llm.frames import (
    STEP_SETTINGS,
    apply_in_chunks,
    materialise,
    materialised,
)
from paysieve.llm.learning import adam, sample_ids, sigmoid
from paysieve.llm.minhash import near_duplicates
from paysieve.runtime import scratch_scope, settings, repartition_if_small

# Byte lengths of the word prefixes used as features, so that inflected forms share evidence.
STEM_BYTES = (4, 5, 6, 7, 8)
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Long texts match more words by chance, so each of these byte-length thresholds is a feature that can only lower
# the score.
SIZE_STEPS = 1 << np.arange(10, 17)

# The log loss uses probabilities kept this far from 0 and 1. An unbounded loss would let a few very toxic texts
# turn a small error in the prior into a large error in the risk.
LOSS_FLOOR = 1e-5

# Maximum (text, feature) pairs to collect to the driver for training. Above this, Spark sums the same gradients.
COLLECTED_CELLS = 1 << 23

# Maps a parameter vector (the weights followed by the bias) to its gradient.
_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and training hyperparameters.

    The sample has at most ``max_toxic`` confirmed and ``max_unlabelled`` other documents. A feature is selected
    when the G statistic comparing its frequency in the two reaches ``min_evidence``. The penalties are in units of
    one confirmed document's loss.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 30_000
    min_evidence: float = 18.0
    steps: int = 300
    rate: float = 0.2
    l1_penalty: float = 0.1
    l2_penalty: float = 0.01


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit key of every lowercased word, word prefix and length feature in ``texts``."""
    words = Words.of(pc.utf8_lower(texts), _WORD_BYTES)
    rows = segment_ids(words.counts())
    lengths = words.ends - words.starts
    prefixes = words.heads()
    long_rows, threshold_idx = np.nonzero(
        pc.binary_length(texts).fill_null(0).to_numpy()[:, None] >= SIZE_STEPS
    )
    feature_rows = [rows, long_rows]
    keys = [words.hashes(), SIZE_STEPS[threshold_idx].astype(np.uint64)]
    for prefix_length in STEM_BYTES:
        feature_rows.append(rows[lengths >= prefix_length])
        keys.append(
            mix64(prefixes[lengths >= prefix_length] & LOW_BYTE_MASKS[prefix_length])
        )
    return np.concatenate(feature_rows), np.concatenate(keys).view(np.int64)


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (row, column) pairs."""
    packed_pairs = np.sort(rows << 32 | columns)
    return np.divmod(packed_pairs[run_start_mask(packed_pairs)], 1 << 32)


def _feature_indices(texts: pa.Array, keys: np.ndarray) -> pa.ListArray:
    """Return the indices into ``keys`` of the features present in each text."""
    rows, extracted_keys = _extract_features(texts)
    columns = pd.Index(keys).get_indexer(extracted_keys)
    rows, columns = _distinct_pairs(rows[columns >= 0], columns[columns >= 0])
    return list_column(
        np.searchsorted(rows, np.arange(len(texts) + 1)), columns.astype(np.int32)
    )


def _sparse_coordinates(feature_indices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        segment_ids(feature_indices.value_lengths().to_numpy()),
        feature_indices.flatten().to_numpy(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with one weight per feature key. ``bias`` is the log-odds of a text with no features."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, columns = _sparse_coordinates(_feature_indices(texts, self.keys))
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, based on the text alone. Null is scored as empty."""
        return apply_in_chunks(self._scores, F.make_valid_utf8(text), "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that later batches are scored identically."""
        publish_text(spark, path, json.dumps(vars(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        saved = json.loads(read_text(spark, path))
        return cls(
            np.array(saved["keys"], np.int64), np.array(saved["weights"]), saved["bias"]
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk of the sample, in confirmed toxic texts and overall."""
    for batch in batches:
        for is_toxic in (True, False):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic))
            ):
                rows, extracted_keys = _extract_features(texts)
                columns, keys = pd.factorize(extracted_keys)
                doc_counts = np.bincount(_distinct_pairs(rows, columns)[1])
                yield pa.record_batch(
                    {"key": keys, "toxic": doc_counts * is_toxic, "total": doc_counts}
                )


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_texts: int, options: TrainingSettings
) -> pa.Table:
    """Select features that separate confirmed texts from the rest by G-test. ``side`` is the association's sign."""
    contingency_cells = [
        ("toxic", "total", n_toxic),
        ("total - toxic", "total", n_texts - n_toxic),
        (f"{n_toxic} - toxic", f"{n_texts} - total", n_toxic),
        (
            f"{n_texts - n_toxic} - total + toxic",
            f"{n_texts} - total",
            n_texts - n_toxic,
        ),
    ]
    terms = (
        f"if({obs} > 0, ({obs}) * ln(({obs}) * {n_texts} / (({a}) * {b})), 0)"
        for obs, a, b in contingency_cells
    )
    return (
        sample_df.select("text", "is_toxic")
        .mapInArrow(
            _count_document_frequencies, "key bigint, toxic bigint, total bigint"
        )
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .withColumn("evidence", 2 * F.expr(" + ".join(terms)))
        .where(
            (F.col("evidence") >= options.min_evidence)
            & ~F.col("key").isin(SIZE_STEPS.tolist())
        )
        .selectExpr("key", f"sign(toxic * {n_texts} - total * {n_toxic}) AS side")
        .toArrow()
        .sort_by("key")
    )


def clean_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at each margin for the clean label. Negate the margins for the toxic label."""
    scores = sigmoid(margins)
    scale = (1 - 2 * LOSS_FLOOR) / (1 - LOSS_FLOOR)
    return -np.log1p(-scale * scores), scale * scores * (1 - scores) / (
        1 - scale * scores
    )


def _risk_components(
    margins: np.ndarray,
    toxic_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return these texts' contribution to the clean risk, and the margin gradients of the clean and toxic risks."""
    (losses, grads), clean_weights = (
        clean_loss(margins),
        unlabelled_weights - prior * toxic_weights,
    )
    return (
        clean_weights @ losses,
        clean_weights * grads,
        -prior * toxic_weights * clean_loss(-margins)[1],
    )


def _non_negative_risk_gradient(
    clean_risk: float, clean_grad: np.ndarray, toxic_grad: np.ndarray
) -> np.ndarray:
    return -clean_grad if clean_risk < 0 else clean_grad + toxic_grad


def risk_gradients(
    margins: np.ndarray,
    toxic_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the nnPU gradient with respect to each text's margin.

    ``toxic_weights`` and ``unlabelled_weights`` are sample weights that each sum to 1. If the estimated risk on
    clean texts is negative, which indicates overfitting, the descent step increases that risk instead.
    """
    return _non_negative_risk_gradient(
        *_risk_components(margins, toxic_weights, unlabelled_weights, prior)
    )


class _Examples:
    """A batch of training examples: sparse features, plus toxic and unlabelled sample weights (``shares``)."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.size, (self.rows, self.columns) = len(batch), _sparse_coordinates(
            batch["features"]
        )
        self.shares = batch["toxic"].to_numpy(), batch["unlabelled"].to_numpy()

    def margins(self, params: np.ndarray) -> np.ndarray:
        """Return each text's log-odds. ``params`` holds the weights followed by the bias."""
        return params[-1] + np.bincount(self.rows, params[self.columns], self.size)

    def by_parameter(self, margin_grads: np.ndarray, n_params: int) -> np.ndarray:
        """Backpropagate the margin gradients to the ``n_params`` parameters."""
        return np.append(
            np.bincount(self.columns, margin_grads[self.rows], n_params - 1),
            margin_grads.sum(),
        )


def _collected_gradient(examples: DataFrame, prior: float) -> _GradientFn:
    """Return a driver-side gradient function. Examples are collected once, so no step needs a Spark job."""
    batch = _Examples(
        examples.toArrow().sort_by("doc_id").combine_chunks().to_batches()[0]
    )
    return lambda params: batch.by_parameter(
        risk_gradients(batch.margins(params), *batch.shares, prior), len(params)
    )


def _distributed_gradient(examples: DataFrame, prior: float) -> _GradientFn:
    """Return a gradient function that aggregates each step in Spark.

    Tasks sum the risk components separately, because the step direction depends on the global clean risk.
    """

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + 2 * len(params))
            for batch in map(_Examples, batches):
                clean_risk, *grads = _risk_components(
                    batch.margins(params), *batch.shares, prior
                )
                sums += np.concatenate(
                    [
                        [clean_risk],
                        *(batch.by_parameter(grad, len(params)) for grad in grads),
                    ]
                )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        totals_df = (
            examples.mapInArrow(sum_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        with settings(examples.sparkSession, STEP_SETTINGS):
            sums = totals_df.toArrow().sort_by("place")["sum(value)"].to_numpy()
        return _non_negative_risk_gradient(sums[0], *np.split(sums[1:], 2))

    return compute_gradient


def _fit(
    sample_df: DataFrame, signs: np.ndarray, prior: float, options: TrainingSettings
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Weights are constrained to ``signs``, and the L1 penalty zeroes out unneeded ones."""
    count_exprs = (
        F.count_if("is_toxic"),
        F.count_if("is_unlabelled"),
        F.sum(F.size("features")),
    )
    n_toxic, n_unlabelled, n_nonzero = sample_df.agg(*count_exprs).first()
    weight_exprs = (
        f"int(is_toxic) / {n_toxic} AS toxic",
        f"int(is_unlabelled) / {n_unlabelled} AS unlabelled",
    )
    examples = sample_df.selectExpr("doc_id", "features", *weight_exprs)
    risk_gradient = (
        _collected_gradient if n_nonzero <= COLLECTED_CELLS else _distributed_gradient
    )(examples, prior)
    param_signs = np.append(signs, 1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        penalty_grad = (
            prior / n_toxic * (options.l1_penalty + options.l2_penalty * params[:-1])
        )
        return param_signs * risk_gradient(param_signs * params) + np.append(
            penalty_grad, 0
        )

    initial_params, lower_bounds = (
        np.append(np.zeros(len(signs)), bias) for bias in (_log_odds(prior), -np.inf)
    )
    fitted_params = adam(
        compute_gradient, initial_params, options.steps, options.rate, lower_bounds
    )
    return signs * fitted_params[:-1], float(fitted_params[-1])


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


@materialised
def copy_groups(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its ``group`` of exact and near duplicates (null for texts without words)."""
    group = F.min(F.when(F.col("n_shingles") > 0, F.col("component_id"))).alias("group")
    return (
        near_duplicates(documents)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(group)
    )


def _sample_group_representatives(
    members_df: DataFrame, max_groups: int, flag_col: str
) -> DataFrame:
    """Sample up to ``max_groups`` groups and return the smallest id in each, with ``flag_col`` set to true."""
    representatives_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample_ids(representatives_df, max_groups).withColumn(flag_col, F.lit(True))


def train_toxicity_model(
    documents: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    options: TrainingSettings = TrainingSettings(),
    groups: DataFrame | None = None,
) -> ToxicityModel:
    """Train on ``documents (doc_id, text)``, treating all as unlabelled and the ids in ``confirmed_df`` as toxic.

    Duplicates are grouped before sampling, so they do not displace other texts; pass ``groups`` to reuse the output
    of :func:`copy_groups`. Each group counts once among the unlabelled texts and, through a confirmed member, once
    among the toxic ones. ``prior`` is the fraction of toxic texts after this deduplication.

    If an id has several texts, the one that sorts first is used. Rows with a null id and extra columns are ignored,
    and null text is treated as empty. If there is no training signal, such as no rows, no confirmed texts or no
    informative features, the model predicts the prior for every text.
    """
    with scratch_scope(documents.sparkSession):
        groups = copy_groups(documents) if groups is None else groups
        toxic_df = _sample_group_representatives(
            groups.join(confirmed_df.select("doc_id"), "doc_id", "left_semi"),
            options.max_toxic,
            "is_toxic",
        )
        labels_df = toxic_df.join(
            _sample_group_representatives(
                groups, options.max_unlabelled, "is_unlabelled"
            ),
            "doc_id",
            "full",
        )
        texts_df = documents.select("doc_id", "text").join(
            F.broadcast(labels_df.fillna(False)), "doc_id"
        )
        sample_df = materialise(
            texts_df.groupBy(*labels_df.columns).agg(
                F.make_valid_utf8(F.min("text")).alias("text")
            )
        )
        n_toxic, n_texts = sample_df.agg(F.count_if("is_toxic"), F.count("*")).first()
        selected_features = _select_features(
            repartition_if_small(sample_df), n_toxic, n_texts, options
        )
        keys = np.append(selected_features["key"].to_numpy(), SIZE_STEPS)
        if not len(selected_features):
            return ToxicityModel(keys, np.zeros(len(keys)), _log_odds(prior))
        features = apply_in_chunks(
            lambda texts: _feature_indices(texts, keys), "text", "array<int>"
        ).alias("features")
        signs = np.append(
            selected_features["side"].to_numpy(), -np.ones(len(SIZE_STEPS))
        )
        weights, bias = _fit(
            materialise(
                repartition_if_small(sample_df).select(*labels_df.columns, features)
            ),
            signs,
            prior,
            options,
        )
    return ToxicityModel(keys[weights != 0], weights[weights != 0], bias)
