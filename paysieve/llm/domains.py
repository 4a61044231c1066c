"""Domain classifier that predicts per-domain probabilities for a text using softmax regression on byte trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import Words, list_column, flatten_to_bytes, struct_column
from paysieve.llm.frames import apply_in_chunks
from paysieve.llm.learning import adam

TRIGRAM_BITS = 10
MAX_DOMAINS = 1000
_TEXT_BATCH_SIZE = 1024
_STEPS, _RATE, _L2_PENALTY = 150, 0.1, 0.1


def _trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed trigram frequencies: a unit vector, or zeros if under 3 bytes."""
    (data, offsets), n_buckets = flatten_to_bytes(texts), 1 << TRIGRAM_BITS
    padded = np.append(data, np.zeros(2, np.uint32))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - TRIGRAM_BITS)
    counts = np.zeros((len(texts), n_buckets), np.float32)
    for row, (start, end) in enumerate(
        zip(offsets, np.maximum(offsets[1:] - 2, offsets[:-1]))
    ):
        counts[row] = np.bincount(trigrams[start:end], minlength=n_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(
        logits - logits.max(axis=1, keepdims=True, initial=-np.inf), dtype=np.float64
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_column(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


@dataclass(frozen=True)
class DomainClassifier:
    """A softmax classifier. ``weights`` has a column per domain, a row per trigram bucket and a final intercept row."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def describe_chunk(self, texts: pa.Array) -> pa.StructArray:
        """Compute the result of :meth:`describe` for one chunk of texts within a task."""
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        logits = (
            np.concatenate(
                [_trigram_profiles(batch) @ self.weights[:-1] for batch in batches]
            )
            + self.weights[-1]
        )
        return struct_column(
            n_tokens=Words.of(texts).counts(),
            posterior=_matrix_to_lists(_softmax(logits)),
        )

    def describe(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``n_tokens`` (split on whitespace) and ``posterior``, in domain order."""
        return apply_in_chunks(
            self.describe_chunk, text, "n_tokens bigint, posterior array<double>"
        )


def _sample_examples(
    documents_df: DataFrame, labels_df: DataFrame, sizes: dict[str, int], limit: int
) -> pa.Table:
    """Sample up to ``limit`` labelled texts, roughly balanced by domain, with ``domain`` and trigram ``profile``."""
    domain_size = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col("domain")
    ]
    # The hash modulo the domain size approximates a random rank within the domain, avoiding a per-domain sort.
    sample_df = labels_df.orderBy(
        F.pmod(F.xxhash64("doc_id"), domain_size), "doc_id", "domain"
    ).limit(limit)
    texts_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    deduped_df = texts_df.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    profile = apply_in_chunks(
        lambda texts: _matrix_to_lists(_trigram_profiles(texts)), "text", "array<float>"
    ).alias("profile")
    return (
        deduped_df.select("doc_id", "domain", profile)
        .toArrow()
        .sort_by([(name, "ascending") for name in labels_df.columns])
    )


def _fit(examples: pa.Table, sizes: dict[str, int]) -> np.ndarray:
    """Fit softmax regression with a small L2 penalty, reweighting examples to the original domain frequencies."""
    profiles = (
        examples["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    mean_profile = profiles.mean(axis=0)
    features = np.column_stack(
        [profiles - mean_profile, np.ones(len(examples), np.float32)]
    )
    one_hot = examples["domain"].to_numpy()[:, None] == np.array(list(sizes), object)
    sample_weights = one_hot @ (
        np.array(list(sizes.values()))
        / sum(sizes.values())
        / np.maximum(one_hot.sum(axis=0), 1)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (_softmax(features @ weights) - one_hot) * sample_weights[:, None]
        return features.T @ errors.astype(np.float32) + _L2_PENALTY * weights / len(
            examples
        )

    weights = adam(
        compute_gradient,
        np.zeros((features.shape[1], len(sizes)), np.float32),
        _STEPS,
        _RATE,
    ).astype(np.float64)
    weights[-1] -= mean_profile @ weights[:-1]
    return weights


def train_domain_classifier(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int = 4000
) -> DomainClassifier:
    """Train a classifier on the rows of ``documents_df (doc_id, text)`` labelled in ``labels_df (doc_id, domain)``.

    Uses at most ``max_examples`` labelled rows. Null ids and domains are ignored, and labels are deduplicated.
    Without labels, the classifier has no domains. Raises ``ValueError`` for more than :data:`MAX_DOMAINS` domains.
    """
    valid_labels_df = (
        labels_df.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    valid_labels_df = valid_labels_df.join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    sizes = dict(
        valid_labels_df.groupBy("domain")
        .count()
        .orderBy("domain")
        .take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(
            f"There are more than {MAX_DOMAINS} domains; merge the small ones first"
        )
    if not sizes:
        return DomainClassifier((), np.zeros(((1 << TRIGRAM_BITS) + 1, 0)))
    return DomainClassifier(
        tuple(sizes),
        _fit(
            _sample_examples(documents_df, valid_labels_df, sizes, max_examples), sizes
        ),
    )
