"""Feature tables split into training and holdout sets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paysieve.operators.features import basic_features, fill_features, history_features
from paysieve.operators.imbalance import oversample
from paysieve.operators.lookups import Lookups, build_lookups
from paysieve.runtime import pin
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES


class Dataset(NamedTuple):
    """Training and holdout sets with ``tx_id``, ``features`` and ``tx_fraud``. Both may contain unlabelled rows."""

    train: DataFrame
    holdout: DataFrame
    features: Sequence[str]

    def oversampled(self) -> Dataset:
        """Return a copy with synthetic fraud rows added to the training set. The holdout is never resampled."""
        resampled_df = oversample(self.train, self.features).selectExpr(
            *self.train.columns, "synthetic_no"
        )
        return self._replace(train=pin(resampled_df))


def dataset(features_df: DataFrame, features: Sequence[str]) -> Dataset:
    """Fill missing feature values with 0, materialize the rows once, and split them by ``split_name``."""
    filled_df = pin(
        fill_features(features_df, features).selectExpr(
            "tx_id", *features, "tx_fraud", "split_name"
        )
    )
    train_df, holdout_df = (
        filled_df.filter(f"split_name = '{split_name}'").drop("split_name")
        for split_name in ("train", "test")
    )
    return Dataset(train_df, holdout_df, features)


def _training_lookups(split_df: DataFrame, leak_free: bool) -> Lookups | None:
    return build_lookups(split_df.filter("split_name = 'train'")) if leak_free else None


def build_serving_dataset(split_df: DataFrame, leak_free: bool = False) -> Dataset:
    """Build the nine serving features. Statistics use both splits, or only the training split if ``leak_free``."""
    return dataset(
        basic_features(split_df, _training_lookups(split_df, leak_free)),
        SERVING_FEATURES,
    )


def build_history_dataset(split_df: DataFrame, leak_free: bool = False) -> Dataset:
    """Build the 16 extended features. Statistics use both splits, or only the training split if ``leak_free``."""
    return dataset(
        history_features(split_df, _training_lookups(split_df, leak_free)),
        EXTENDED_FEATURES,
    )
