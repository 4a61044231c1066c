"""Train random forests and gradient-boosted trees as MLlib models."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models.boosting import MAX_BOOSTED_DEPTH, fit_boosted_trees
from paysieve.models.ensemble import BOOSTED, FOREST, Ensemble
from paysieve.models.forests import MAX_FOREST_DEPTH, grow_forest
from paysieve.models.growing import MAX_PACKED_BINS, bin_rows, get_cached_trees
from paysieve.models.scoring import fraud_probability
from paysieve.operators.imbalance import (
    ClassCounts,
    balanced_weight,
    count_classes,
    fraud_boost_weight,
)
from paysieve.runtime import (
    materialize_partitions,
    scratch_scope,
    create_small_dataframe,
)

# MLlib only splits at bin boundaries. Its default of 32 bins is too coarse for the rare large amounts.
MAX_BINS = 64

# Per-task memory budget for forest histograms, and the checkpoint interval (in trees) that truncates boosting lineage.
HISTOGRAM_MEGABYTES = 64
CHECKPOINT_TREES = 5

# Training runs one Spark job per tree level, so avoid tiny tasks and keep the task count low until tasks grow large.
# Partitioning determines which rows a tree samples, so it depends only on the data, never on the cluster.
MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 500_000
FEW_TASKS = 8

# MLlib has per-row object overhead. Above these row counts, trees are trained on packed blocks instead.
MLLIB_FOREST_ROWS = 100_000
MLLIB_BOOSTED_ROWS = 1_000_000

# One packed fit saturates the cluster. Concurrent fits would skew cached blocks onto whichever executor is free.
_LARGE_FIT_LOCK = threading.Lock()

_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "tx_fraud",
    "weightCol": "weight",
}

Weighting = Callable[[ClassCounts], Column]


@dataclass(frozen=True)
class RandomForest:
    """Hyperparameters for the random forest."""

    trees: int = 200
    depth: int = 10
    bins: int = MAX_BINS
    seed: int = 42
    weighting: Weighting = balanced_weight

    def is_packed(self, n_rows: int) -> bool:
        """Return whether to train on packed blocks rather than with MLlib, given ``n_rows`` training rows."""
        return n_rows > MLLIB_FOREST_ROWS and 0 < self.depth <= MAX_FOREST_DEPTH

    def estimator(self, n_rows: int) -> RandomForestClassifier:
        """Build the MLlib estimator from these hyperparameters, which do not depend on ``n_rows``."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="sqrt",
            maxBins=self.bins,
            maxMemoryInMB=HISTOGRAM_MEGABYTES,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for the gradient-boosted trees, which minimise log loss.

    MLlib does not regularise leaf values, so ``min_leaf_rows`` is what prevents overfitting to individual, heavily
    weighted frauds. On small datasets, that minimum is capped at ``min_leaf_share`` of the rows. MLlib gives the first
    tree a weight of 1 and applies ``learning_rate`` to subsequent trees.
    """

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 100
    min_leaf_share: float = 0.01
    bins: int = MAX_BINS
    seed: int = 42
    weighting: Weighting = fraud_boost_weight

    def is_packed(self, n_rows: int) -> bool:
        """Return whether to train on packed blocks rather than with MLlib, given ``n_rows`` training rows."""
        return n_rows > MLLIB_BOOSTED_ROWS and 0 < self.depth <= MAX_BOOSTED_DEPTH

    def estimator(self, n_rows: int) -> GBTClassifier:
        """Build the MLlib estimator from these hyperparameters for ``n_rows`` training rows."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.feature_share),
            minInstancesPerNode=min(
                self.min_leaf_rows, math.ceil(self.min_leaf_share * n_rows)
            ),
            maxBins=self.bins,
            checkpointInterval=CHECKPOINT_TREES,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


Learner = RandomForest | BoostedTrees


@dataclass(frozen=True)
class FittedModel:
    """An MLlib pipeline that maps feature columns to a fraud probability, with its training class counts."""

    pipeline: PipelineModel
    classes: ClassCounts


def _repartition_deterministically(
    labelled_df: DataFrame, n_rows: int, features: Sequence[str], id_cols: list[str]
) -> DataFrame:
    """Repartition and sort for reproducible training, since MLlib samples rows by their position in a partition."""
    n_partitions = max(
        min(FEW_TASKS, math.ceil(n_rows / MIN_TASK_ROWS)),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
    # Rows from the same terminal tend to take the same branches; sorting them together speeds up training by 20%.
    sort_cols = [
        name
        for name in ("terminal_tx_count", "terminal_fraud_rate", "tx_amount")
        if name in features
    ] + id_cols
    return materialize_partitions(
        labelled_df.repartition(n_partitions, *id_cols).sortWithinPartitions(*sort_cols)
    )


def fit(learner: Learner, df: DataFrame, features: Sequence[str]) -> FittedModel:
    """Fit a model on all labelled rows of ``df``. Features must not be null.

    Class weights are computed from the same rows, including synthetic frauds. Training is reproducible even after
    executor loss. Large datasets with ID columns are binned and packed first; all others are fitted by MLlib.
    """
    return fit_multiple([learner], df, features)[0]


def shared_settings(learner: Learner) -> Learner:
    """Return the hyperparameters that jointly fitted learners must share: all except boosting's ``min_leaf_rows``."""
    return (
        replace(learner, min_leaf_rows=1)
        if isinstance(learner, BoostedTrees)
        else learner
    )


def fit_multiple(
    learners: Sequence[Learner], df: DataFrame, features: Sequence[str]
) -> list[FittedModel]:
    """Fit one model per learner, as in :func:`fit`. All learners must have the same :func:`shared_settings`.

    The data is prepared only once, and boosted trees trained on packed blocks also share every pass over it.
    """
    if any(
        shared_settings(other) != shared_settings(learners[0]) for other in learners[1:]
    ):
        raise ValueError(
            f"Learners that are fitted together may differ only in their leaf floors, but got {learners}"
        )
    id_cols = [name for name in ("tx_id", "synthetic_no") if name in df.columns]
    labelled_df = df.filter("tx_fraud IS NOT NULL").selectExpr(
        *features, "tx_fraud", *id_cols
    )
    class_counts = count_classes(labelled_df)
    if not (class_counts.legitimate and class_counts.frauds):
        raise ValueError(
            f"Training needs both legitimate payments and frauds, but got {class_counts}"
        )

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    learner = learners[0]
    estimators = [variant.estimator(class_counts.total) for variant in learners]
    weight = learner.weighting(class_counts)
    is_forest = isinstance(learner, RandomForest)
    if (
        id_cols
        and learner.bins <= MAX_PACKED_BINS
        and learner.is_packed(class_counts.total)
    ):
        # xxhash64 skips nulls, so add a null flag to distinguish a payment from a synthetic fraud with the same ID.
        sampling_key = F.xxhash64(*id_cols, F.isnull(id_cols[0]), F.lit(learner.seed))
        with _LARGE_FIT_LOCK, scratch_scope(df.sparkSession):
            binned_data = bin_rows(
                labelled_df,
                class_counts.total,
                features,
                learner.bins,
                sampling_key,
                weight,
            )
            classifiers = (
                [grow_forest(forest, binned_data) for forest in estimators]
                if is_forest
                else fit_boosted_trees(estimators, binned_data)
            )
    else:
        train_df = assembler.transform(
            _repartition_deterministically(
                labelled_df, class_counts.total, features, id_cols
            )
        ).withColumn("weight", weight)
        classifiers = [estimator.fit(train_df) for estimator in estimators]
        if is_forest:
            # Drop the training summary: it references the SparkSession, which cannot always be serialized for scoring tasks.
            for classifier in classifiers:
                classifier._java_obj.setSummary(
                    df.sparkSession._jvm.scala.Option.empty()
                )
    return [
        FittedModel(PipelineModel([assembler, classifier]), class_counts)
        for classifier in classifiers
    ]


def feature_names(pipeline: PipelineModel) -> list[str]:
    """Return a fitted pipeline's input column names in model order."""
    return pipeline.stages[0].getInputCols()


def predict(pipeline: PipelineModel, df: DataFrame, output_col: str = "p") -> DataFrame:
    """Add a fitted pipeline's fraud probability as ``output_col``. Features must not be null or NaN.

    MLlib traverses all trees one row at a time, which is slow once they no longer fit in the CPU cache. Trees
    trained on packed blocks use vectorized scoring instead, evaluating a whole batch per tree.
    """
    classifier = pipeline.stages[-1]
    features = feature_names(pipeline)
    if (trees := get_cached_trees(classifier)) is not None:
        kind = (
            FOREST
            if isinstance(classifier, RandomForestClassificationModel)
            else BOOSTED
        )
        probability = fraud_probability(
            Ensemble(classifier.uid, kind, tuple(features), 0.0, trees)
        )
        has_missing = F.expr(
            " OR ".join(
                f"isnull({feature}) OR isnan(double({feature}))" for feature in features
            )
        )
        return df.withColumn(
            output_col,
            F.when(has_missing, F.raise_error("A feature is null or NaN")).otherwise(
                probability
            ),
        )
    # Clamp to [0, 1]: weighted class counts are derived by subtraction, so rounding can push a value just out of range.
    probability = F.least(
        F.greatest(vector_to_array(F.col("probability"))[1], F.lit(0.0)), F.lit(1.0)
    )
    return pipeline.transform(df).select(*df.columns, probability.alias(output_col))


def ranked_importances(spark: SparkSession, pipeline: PipelineModel) -> DataFrame:
    """Rank features by descending importance (normalised mean decrease in impurity), breaking ties by model order."""
    importances = zip(
        feature_names(pipeline),
        pipeline.stages[-1].featureImportances.toArray().tolist(),
    )
    ranked = [
        (*pair, rank)
        for rank, pair in enumerate(
            sorted(importances, key=lambda pair: -pair[1]), start=1
        )
    ]
    return create_small_dataframe(
        spark, ranked, "feature string, importance double, rank_no int"
    )
