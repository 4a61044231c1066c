"""Find near-duplicate embeddings with an exact all-pairs cosine similarity search, using dual cover tree traversal.

The upper levels of the traversal run on Spark. A group too large for one task is recursively split into balls
centred on some of its points, and ball pairs are pruned or accepted in full based on their covering radii. Each
leaf ball, a *cell*, gets a cover tree, and each remaining candidate pair of cells is traversed in one task.
Tasks emit link counts and a spanning forest, never the individual pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import list_column
from paysieve.llm.components import connected_components, min_reachable_ids
from paysieve.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build,
    normalise_vectors,
    cosine_to_distance,
    find_linked_nodes,
)
from paysieve.llm.frames import materialise, materialised

# Maximum number of points per cell, and maximum number of centres per ball split.
CELL_POINTS = 1500
MAX_CENTRES = 64


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _assign_nearest_centres(lane: pa.Table) -> pa.Table:
    """Find the nearest centre and the distance to it for each point in ``lane``, a salted partition of a ball.

    If one centre gets most of the partition, its points are split into sub-balls by the hash bucket ``lot``, so
    that balls shrink even when all points are identical or equidistant.
    """
    is_centre = lane["is_centre"].to_numpy()
    unit_vectors = normalise_vectors(_lists_to_matrix(lane["vector"]))
    points = unit_vectors[~is_centre]
    centres = unit_vectors[is_centre]
    members = lane.filter(~is_centre)
    nearest = (points @ centres.T).argmax(axis=1)
    is_skewed = 2 * np.bincount(nearest)[nearest] > len(points)
    return (
        members.select(["id", "weight", "vector", "ball"])
        .append_column("centre", lane["id"].filter(is_centre).take(nearest))
        .append_column(
            "twin", pa.array(np.where(is_skewed, members["lot"].to_numpy(), -1))
        )
        .append_column(
            "distance", pa.array(np.linalg.norm(points - centres[nearest], axis=1))
        )
    )


def _split_oversized_balls(
    points: DataFrame, oversized_df: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized balls, returning the reassigned points and the child balls. No task loads an entire ball."""
    members_df = points.join(oversized_df.select("ball", "size"), "ball").selectExpr(
        *points.columns,
        f"pmod(xxhash64(id, {depth}), least(ceil(1.5D * size / {CELL_POINTS}), {MAX_CENTRES})) AS lot",
        f"ceil(size / {CELL_POINTS}) AS lanes",
    )
    sample_df = members_df.groupBy("ball", "lot", "lanes").agg(
        F.expr("min_by(struct(id, weight, vector), hash(id)) AS point")
    )
    centres_df = materialise(sample_df.select("ball", "lot", "lanes", "point.*"))
    salted_df = members_df.selectExpr(
        "*", "false AS is_centre", "pmod(hash(id), lanes) AS lane"
    ).unionByName(
        centres_df.selectExpr(
            "*", "true AS is_centre", "explode(sequence(0L, lanes - 1)) AS lane"
        )
    )
    assigned_df = materialise(
        salted_df.groupBy("ball", "lane")
        .applyInArrow(
            _assign_nearest_centres,
            f"{points.schema.toDDL()}, centre bigint, twin bigint, distance double",
        )
        .withColumns(
            {
                "parent": F.col("ball"),
                "ball": F.concat_ws(":", F.lit(depth), "centre", "twin"),
            }
        )
    )
    balls_df = assigned_df.groupBy("parent", "ball", "centre").agg(
        *_ball_aggregates(), F.max("distance").alias("radius")
    )
    child_balls_df = balls_df.join(
        centres_df.selectExpr("id AS centre", "vector"), "centre"
    ).drop("centre")
    return assigned_df.select(*points.columns), child_balls_df


def _ball_aggregates() -> list:
    return [
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("id").alias("first"),
    ]


def _centre_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute row-wise distances between two vector columns after normalising. Dimensions may vary between rows."""
    dims = left.value_lengths().to_numpy()
    distances = np.zeros(len(left))
    for dim in np.unique(dims):
        mask = dims == dim
        left_unit, right_unit = (
            normalise_vectors(side.filter(mask).flatten().to_numpy().reshape(-1, dim))
            for side in (left, right)
        )
        distances[mask] = np.linalg.norm(left_unit - right_unit, axis=1)
    return pa.array(distances)


def _descend(
    pairs_df: DataFrame, balls_df: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ball pairs into the child pairs that could contain a link, flagging those that are fully linked."""
    side_dfs = (
        balls_df.select(F.col("parent").alias(key), F.struct("*").alias(f"{key}_ball"))
        for key in pairs_df.columns
    )
    child_pairs_df = reduce(
        lambda acc, side_df: acc.join(side_df, side_df.columns[0]), side_dfs, pairs_df
    )
    distance = F.arrow_udf(_centre_distances, "double").asNondeterministic()(
        "left_ball.vector", "right_ball.vector"
    )
    return materialise(
        child_pairs_df.withColumns(
            {
                "distance": distance,
                "reach": F.expr("left_ball.radius + right_ball.radius")
                + DISTANCE_TOLERANCE,
            }
        )
        .filter(F.expr("distance - reach") <= max_distance)
        .select(
            F.col("left_ball.ball").alias("left"),
            F.col("right_ball.ball").alias("right"),
            F.col("left_ball.first").alias("left_first"),
            F.col("right_ball.first").alias("right_first"),
            F.col("right_ball.weight").alias("right_weight"),
            (F.expr("distance + reach") <= max_distance).alias("is_linked"),
        )
    )


def _expand_ball_links(points: DataFrame, linked_pairs_df: DataFrame) -> DataFrame:
    """Expand fully linked ball pairs into per-point neighbour counts and partner edges that preserve connectivity."""
    neighbours_df = linked_pairs_df.groupBy(F.col("left").alias("ball")).agg(
        F.sum("right_weight").alias("neighbours"), F.min("right_first").alias("partner")
    )
    ball_edges_df = linked_pairs_df.selectExpr(
        "left_first AS id", "0L AS neighbours", "right_first AS partner"
    )
    return (
        points.join(materialise(neighbours_df), "ball")
        .select(*ball_edges_df.columns)
        .union(ball_edges_df)
    )


def _partition_into_cells(
    points: DataFrame, max_distance: float
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Split balls until every ball in a candidate pair fits in a cell.

    Returns the points, the candidate pairs in both directions, and the links found so far.
    """
    balls_df = materialise(
        points.groupBy("ball").agg(
            *_ball_aggregates(),
            F.lit(2.0).alias("radius"),
            F.min("vector").alias("vector"),
        )
    )
    pairs_df = balls_df.selectExpr("ball AS left", "ball AS right")
    link_dfs = []
    for depth in count():
        balls_df = balls_df.join(
            pairs_df.selectExpr("left AS ball"), "ball", "left_semi"
        )
        oversized_df = materialise(balls_df.filter(F.col("size") > CELL_POINTS))
        if not oversized_df.count():
            return points, pairs_df, link_dfs
        reassigned_df, child_balls_df = _split_oversized_balls(
            points, oversized_df, depth
        )
        cells_df = balls_df.filter(F.col("size") <= CELL_POINTS)
        points = materialise(
            points.join(cells_df, "ball", "left_semi").select(*reassigned_df.columns)
        ).union(reassigned_df)
        balls_df = materialise(
            child_balls_df.unionByName(cells_df.withColumn("parent", F.col("ball")))
        )
        child_pairs_df = _descend(pairs_df, balls_df, max_distance)
        link_dfs.append(_expand_ball_links(points, child_pairs_df.filter("is_linked")))
        pairs_df = child_pairs_df.filter("NOT is_linked").select("left", "right")


def _build_cover_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("id")
    ancestors = build(_lists_to_matrix(cell["vector"])).astype(np.int32)
    offsets = np.arange(len(cell) + 1) * ancestors.shape[1]
    return cell.append_column("ancestors", list_column(offsets, ancestors.ravel()))


def _traverse_cell_pair(cell_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Compare two cells, or a cell with itself; return each linked point's neighbour weight and smallest partner."""
    cell_pair = cell_pair.sort_by([("ball", "ascending"), ("id", "ascending")])
    balls, ids, weights = (
        cell_pair[name].to_numpy() for name in ("ball", "id", "weight")
    )
    vectors = _lists_to_matrix(cell_pair["vector"])
    ancestors = _lists_to_matrix(cell_pair["ancestors"])
    cell_indices = [np.flatnonzero(balls == ball) for ball in (balls[0], balls[-1])]
    trees = [
        CoverTree.of(vectors[indices], ancestors[indices]) for indices in cell_indices
    ]

    neighbours = np.zeros(len(cell_pair), np.int64)
    edges = []
    for level, *nodes in find_linked_nodes(*trees, min_cosine):
        edges.append((cell_indices[0][nodes[0]], cell_indices[1][nodes[1]]))
        for src, dst in [(0, 1)] if balls[0] == balls[-1] else [(0, 1), (1, 0)]:
            src_ancestors, indices = trees[src].ancestors[level], cell_indices[src]
            node_weights = np.bincount(
                trees[dst].ancestors[level], weights[cell_indices[dst]]
            )
            increments = np.bincount(
                nodes[src], node_weights[nodes[dst]], len(indices)
            )[src_ancestors].astype(np.int64)
            neighbours[indices] += increments
            edges.append(
                (indices[increments > 0], indices[src_ancestors[increments > 0]])
            )
    partners = min_reachable_ids(ids, *map(np.concatenate, zip(*edges)))
    return pa.table({"id": ids, "neighbours": neighbours, "partner": partners}).filter(
        neighbours > 0
    )


@materialised
def _find_similarity_links(points: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``id, neighbours, partner`` rows. Per id, ``neighbours`` sums to its linked weight, including its own."""
    points, pairs_df, link_dfs = _partition_into_cells(
        points, float(cosine_to_distance(min_cosine))
    )
    pair_keys_df = pairs_df.selectExpr(
        "left AS ball", "least(left, right) AS low", "greatest(left, right) AS high"
    )
    trees_df = materialise(
        points.join(pair_keys_df, "ball", "left_semi")
        .select(*points.columns)
        .groupBy("ball")
        .applyInArrow(
            _build_cover_tree, f"{points.schema.toDDL()}, ancestors array<int>"
        )
    )
    cell_pairs = trees_df.join(pair_keys_df, "ball").groupBy("low", "high")
    schema = "id bigint, neighbours bigint, partner bigint"
    return reduce(
        DataFrame.union,
        link_dfs,
        cell_pairs.applyInArrow(
            lambda pair: _traverse_cell_pair(pair, min_cosine), schema
        ),
    )


@materialised
def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, within: str | None = "label"
) -> DataFrame:
    """Cluster near-duplicate ``embeddings (vec_id, embedding)``; return ``vec_id, n_links, component_id, kept`` per row.

    Two rows are linked when their double-precision cosine similarity is at least ``min_cosine``, their vectors
    have the same dimension, and they share a non-null value in the ``within`` column, if given. ``n_links`` counts
    a row's direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` flags that id.

    A vector that is null, empty, all zeros, or has a null or non-finite element has no links. Neither does a row
    with a null id, which is kept with a null ``component_id``. Duplicate rows link to each other like any identical
    vectors, and rows with the same id share a component. Other columns are ignored; empty input gives empty output.
    """
    vectors_df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").alias("vector"),
        (F.col(within) if within else F.lit(0)),
    ).toDF("vec_id", "vector", "label")
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    blocking_key = F.expr("to_json(struct(label, size(vector)))")
    keyed_df = materialise(
        vectors_df.withColumn("ball", blocking_key).withColumn(
            "digest",
            F.when(is_valid, F.expr("unhex(sha2(concat(ball, string(vector)), 256))")),
        )
    )
    # Collapse exact duplicates into one weighted point. It gets a surrogate key, since input ids may repeat.
    points = materialise(
        keyed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "ball", "vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    links_df = _find_similarity_links(
        points.select("id", "weight", "vector", "ball"), min_cosine
    )
    degrees_df = links_df.groupBy("id").agg(
        F.expr("greatest(sum(neighbours) - 1, 0) AS n_links")
    )
    point_stats_df = materialise(
        points.join(degrees_df, "id", "left").select("digest", "first", "n_links")
    )
    enriched_df = materialise(
        keyed_df.join(point_stats_df, "digest", "left").select(
            "vec_id", "first", "n_links"
        )
    )

    edges_df = links_df.filter("id != partner").join(
        points.selectExpr("id", "first AS node"), "id"
    )
    edges_df = edges_df.join(
        points.selectExpr("id AS partner", "first AS other"), "partner"
    ).select("node", "other")
    components_df = connected_components(
        edges_df.union(enriched_df.select("vec_id", "first"))
    )
    return enriched_df.join(
        components_df.toDF("vec_id", "smallest"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "smallest IS NULL AS kept",
    )
