"""What growing a forest and boosting share: rows packed into bins, and the way from grown nodes to an MLlib model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.models.histograms import BLOCK_SCHEMA, binned_blocks
from paysieve.models.trees import Trees
from paysieve.runtime import pin, create_small_dataframe, temporary_folder

# A bin's number is one byte.
MAX_PACKED_BINS = 256

# The edges of the bins are quantiles of about this many rows, ten times as many as MLlib takes.
BIN_EDGE_SAMPLE_ROWS = 100_000

_TREE_CACHE: WeakKeyDictionary[Model, Trees] = WeakKeyDictionary()

_SAVED_NODE_SQL = """named_struct(
    'id', int(node_no),
    'prediction', double(prediction),
    'impurity', impurity,
    'impurityStats', sums,
    'rawCount', bigint(n_rows),
    'gain', IF(left_no < 0, -1, gain),
    'leftChild', int(left_no),
    'rightChild', int(right_no),
    'split', named_struct(
        'featureIndex', IF(left_no < 0, -1, int(feature_no)),
        'leftCategoriesOrThreshold', IF(left_no < 0, array(), array(threshold)),
        'numCategories', -1)) AS nodeData"""


class BinnedRows(NamedTuple):
    """All training rows in ``blocks``, and the upper ``edges`` of their bins, as features by bins."""

    blocks: DataFrame
    n_rows: int
    edges: np.ndarray
    class_weights: tuple[float, float]

    @property
    def sizes(self) -> list[int]:
        """How many bins each feature uses."""
        return (np.isfinite(self.edges).sum(axis=1) + 1).tolist()


class Nodes(NamedTuple):
    """Grown trees, as arrays of trees by positions. Slot ``s`` of a level of ``n`` slots has the position ``n + s``.

    A node with a positive gain splits by its test, ``feature * bins + bin``: rows in higher bins go right.
    ``sums`` are the statistics that MLlib keeps for the tree's kind of impurity. ``covers`` are the nodes' training
    weights, and ``outputs`` what each gives as a leaf: a forest's share of fraud, or a boosted tree's log-odds.
    """

    tests: np.ndarray
    gains: np.ndarray
    n_rows: np.ndarray
    predictions: np.ndarray
    impurities: np.ndarray
    sums: np.ndarray
    covers: np.ndarray
    outputs: np.ndarray


def _compute_bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds between neighbouring values that make at most ``bins`` bins of about equal size."""
    values, counts = np.unique(sample, return_counts=True)
    cuts = np.arange(len(values) - 1)
    if len(values) > bins:
        cuts = np.unique(
            np.searchsorted(
                counts.cumsum(), len(sample) * np.arange(1, bins) / bins
            ).clip(max=cuts[-1])
        )
    middles = values[cuts] / 2 + values[cuts + 1] / 2
    return np.where(middles < values[cuts + 1], middles, values[cuts])


def bin_rows(
    rows: DataFrame,
    n_rows: int,
    features: Sequence[str],
    bins: int,
    key: Column,
    weight: Column,
) -> BinnedRows:
    """Pack all ``n_rows`` labelled ``rows`` into a scratch table, at one byte per feature and five more.

    ``key`` is a hash that tells rows apart and decides their draws. ``weight`` must follow from ``tx_fraud`` alone.
    """
    classes = create_small_dataframe(rows.sparkSession, [[0], [1]], "tx_fraud int")
    weights = dict(classes.select("tx_fraud", weight.cast("double")).collect())
    keyed = rows.select(
        key.alias("_key"),
        "tx_fraud",
        *(F.col(name).cast("double") for name in features),
    )
    sample = (
        keyed.filter(f"pmod(_key, {n_rows}L) < {BIN_EDGE_SAMPLE_ROWS}")
        .select(*features)
        .toArrow()
    )
    edges = [_compute_bin_edges(column.to_numpy(), bins) for column in sample.columns]
    blocks = pin(keyed.mapInArrow(partial(binned_blocks, edges=edges), BLOCK_SCHEMA))
    padded = np.stack(
        [np.pad(cuts, (0, bins - len(cuts)), constant_values=np.inf) for cuts in edges]
    )
    return BinnedRows(blocks, n_rows, padded, (weights[0], weights[1]))


def _tree_structure(nodes: Nodes) -> tuple[np.ndarray, ...]:
    """Marks each root and each child of a split; then, for every split, its tree, its position and its children's."""
    tree, parent = np.nonzero(nodes.gains > 0)
    children = parent + np.array([[1], [2]]) * 2 ** np.log2(parent).astype(int)
    kept = np.zeros(nodes.gains.shape, bool)
    kept[:, 1] = kept[tree, children] = True
    return kept, tree, parent, children


def _nodes_to_trees(nodes: Nodes, edges: np.ndarray) -> Trees:
    kept, tree, parent, children = _tree_structure(nodes)
    places = kept.cumsum().reshape(kept.shape) - 1
    depths = np.zeros(len(kept), int)
    links = np.stack([places, places], axis=2)
    links[tree, parent] = places[tree, children].T
    np.maximum.at(depths, tree, np.log2(parent).astype(int) + 1)
    is_split = nodes.gains[kept] > 0
    tests = nodes.tests[kept].astype(np.intp)
    return Trees(
        feature=np.where(is_split, tests // edges.shape[1], -1),
        threshold=np.where(is_split, edges.take(tests), 0),
        children=links[kept],
        cover=nodes.covers[kept],
        value=np.where(is_split, 0, nodes.outputs[kept]),
        roots=places[:, 1].copy(),
        depths=depths,
    )


def get_cached_trees(model: Model) -> Trees | None:
    """The trees as they were grown, before any saving, if :func:`as_model` made this model."""
    return _TREE_CACHE.get(model)


def _build_node_table(nodes: Nodes, edges: np.ndarray) -> pa.Table:
    """One row for each root and each child of a split, numbered within its tree."""
    kept, tree, parent, children = _tree_structure(nodes)
    links = np.full((2, *kept.shape), -1)
    numbers = kept.cumsum(axis=1) - 1
    links[:, tree, parent] = numbers[tree, children]
    return pa.table(
        {
            "tree_no": np.nonzero(kept)[0],
            "node_no": numbers[kept],
            "left_no": links[0][kept],
            "right_no": links[1][kept],
            "feature_no": nodes.tests[kept] // edges.shape[1],
            "threshold": edges.take(nodes.tests[kept]),
            "gain": nodes.gains[kept],
            "n_rows": nodes.n_rows[kept],
            "prediction": nodes.predictions[kept],
            "impurity": nodes.impurities[kept],
            "sums": nodes.sums[kept].tolist(),
        }
    )


def to_mllib_model(
    data: BinnedRows,
    nodes: Nodes,
    tree_weights: Sequence[float],
    estimator: Estimator,
    kind: type,
    tree_kind: type,
) -> Model:
    """Write the nodes as a saved MLlib model of this ``kind``, with the settings of ``estimator``, and load that."""

    def metadata(model: type, settings: dict) -> str:
        header = {
            "class": f"{model.__module__}.{model.__name__}".replace(
                "pyspark", "org.apache.spark"
            )
        }
        header |= {"uid": estimator.uid, "timestamp": 0, "sparkVersion": spark.version}
        header |= {"paramMap": settings, "defaultParamMap": {}}
        return json.dumps(
            header
            | {
                "numFeatures": len(data.edges),
                "numClasses": 2,
                "numTrees": len(tree_weights),
            }
        )

    spark = data.blocks.sparkSession
    path = temporary_folder(spark)
    settings = {key.name: value for key, value in estimator.extractParamMap().items()}
    create_small_dataframe(
        spark, [[metadata(kind, settings)]], "value string"
    ).write.text(f"{path}/metadata")
    trees = [
        (number, metadata(tree_kind, {}), weight)
        for number, weight in enumerate(tree_weights)
    ]
    create_small_dataframe(
        spark, trees, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    table = spark.createDataFrame(_build_node_table(nodes, data.edges))
    table.selectExpr("int(tree_no) AS treeID", _SAVED_NODE_SQL).write.parquet(
        f"{path}/data"
    )
    model = kind.load(path)
    _TREE_CACHE[model] = _nodes_to_trees(nodes, data.edges)
    return model
