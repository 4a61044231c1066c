"""Load saved tree ensembles from their model and node tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models.trees import Trees
from paysieve.runtime import run_concurrently
from paysieve.schemas import SERVING_FEATURES
from paysieve.sources.releases import Release, open_release

FOREST, BOOSTED = "forest", "boosted"

# Names of the saved models that jobs use by default.
SERVING_FOREST = "forest9"
SERVING_BOOSTED = "boosted9"
EXTENDED_BOOSTED = "boosted16"

# Session config key for the maximum node count per model, since every task holds a copy of the model. 200 full trees
# of depth 10 use a fifth of the default limit.
MAX_NODES_SETTING = "spark.paysieve.maxModelNodes"
DEFAULT_MAX_NODES = 2_000_000


@dataclass(frozen=True)
class Ensemble:
    """A random forest, which averages leaf probabilities, or a boosted model, which sums leaf log-odds."""

    name: str
    kind: str
    features: tuple[str, ...]
    base_margin: float
    trees: Trees

    @property
    def tree_weight(self) -> float:
        """The weight of each tree in the model's output (probability or log-odds)."""
        return 1 / len(self.trees.roots) if self.kind == FOREST else 1.0

    @property
    def digest(self) -> str:
        """A content hash that distinguishes this model from others, including a retrained one with the same name."""
        arrays = (
            self.trees.feature,
            self.trees.threshold,
            self.trees.children,
            self.trees.value,
        )
        header = repr((self.kind, self.features, self.base_margin)).encode()
        return hashlib.sha256(
            b"".join([header, *(array.tobytes() for array in arrays)])
        ).hexdigest()


def _node_depths(children: np.ndarray, roots: np.ndarray) -> np.ndarray:
    depths = np.zeros(len(roots), int)
    nodes, tree_indices = roots, np.arange(len(roots))
    while (is_split := children[nodes, 0] != nodes).any():
        depths[np.unique(tree_indices[is_split])] += 1
        nodes = children[nodes[is_split]].ravel()
        tree_indices = tree_indices[is_split].repeat(2)
    return depths


def _flatten_nodes(nodes: pa.Table) -> Trees:
    """Sort nodes by tree and node number, and convert child node numbers to array indices."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {
        name: nodes[name].to_numpy()
        for name in nodes.column_names
        if name != "model_name"
    }
    tree_offsets = columns["tree_no"] * (columns["node_no"].max() + 1)
    global_ids = tree_offsets + columns["node_no"]
    is_leaf = columns["feature_no"] < 0
    child_ids = [
        np.where(is_leaf, global_ids, tree_offsets + columns[child_col])
        for child_col in ("left_no", "right_no")
    ]
    children = np.searchsorted(global_ids, np.stack(child_ids, axis=1))
    roots = np.flatnonzero(columns["node_no"] == 0)
    return Trees(
        feature=columns["feature_no"].astype(np.intp),
        threshold=columns["threshold"],
        children=children,
        cover=columns["cover"],
        value=columns["leaf_value"],
        roots=roots,
        depths=_node_depths(children, roots),
    )


def collect_model_part(df: DataFrame, name: str) -> pa.Table:
    """Collect model rows that will be copied to every task, raising if they exceed :data:`MAX_NODES_SETTING`."""
    limit = int(df.sparkSession.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"Model {name!r} is too large to copy to every task; {MAX_NODES_SETTING} is {limit}"
        )
    return table


def ensemble_from_tables(models: DataFrame, nodes: DataFrame, name: str) -> Ensemble:
    """Build the named ensemble from a model table and a node table."""
    name_filter = F.col("model_name") == name
    metadata, model_nodes = run_concurrently(
        models.sparkSession,
        models.filter(name_filter).first,
        lambda: collect_model_part(nodes.filter(name_filter), name),
    )
    if metadata is None:
        raise LookupError(f"There is no model named {name!r} in {models.inputFiles()}")
    if metadata.model_kind not in (FOREST, BOOSTED) or model_nodes.num_rows == 0:
        raise ValueError(f"Model {name!r} is of unknown kind or has no nodes")
    return Ensemble(
        name,
        metadata.model_kind,
        tuple(metadata.feature_names),
        metadata.base_margin,
        _flatten_nodes(model_nodes),
    )


def ensemble_of(
    release: Release, name: str, features: Sequence[str] | None = None
) -> Ensemble:
    """Load one model from a release. If ``features`` is given, raise unless it matches the model's feature set."""
    model = ensemble_from_tables(
        release.table("saved_models"), release.table("model_nodes"), name
    )
    if features is not None and sorted(model.features) != sorted(features):
        raise ValueError(
            f"Model {name!r} takes {list(model.features)}, but this job gives {list(features)}"
        )
    return model


def load_ensembles(spark: SparkSession, folder: str) -> list[Ensemble]:
    """Load all models from the latest release in ``folder``, sorted by name."""
    release = open_release(spark, folder)
    names = sorted(release.table("saved_models").select("model_name").collect())
    return run_concurrently(
        spark, *(partial(ensemble_of, release, name) for (name,) in names)
    )


def load_ensemble(
    spark: SparkSession, folder: str, name: str, features: Sequence[str] | None = None
) -> Ensemble:
    """Load one model from the latest release in ``folder``. See :func:`ensemble_of`."""
    return ensemble_of(open_release(spark, folder), name, features)


def load_serving_model(
    spark: SparkSession, folder: str, name: str = SERVING_FOREST
) -> Ensemble:
    """Load a saved model and validate that it takes exactly the nine serving features of a request."""
    return load_ensemble(spark, folder, name, SERVING_FEATURES)
