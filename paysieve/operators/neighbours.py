"""A k-nearest-neighbour self-join that avoids an all-pairs comparison.

1. Deduplicate the query vectors. Among identical vectors, only the first few ids are neighbour candidates.
2. Build a k-d tree from a bounded sample to partition the space into cells with similar row counts.
3. Query each vector's own cell to get an upper bound on the distance to its neighbours.
4. Query only those other cells that come within this radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.cells import (
    CellIndex,
    KDNode,
    as_cell_lists,
    as_points,
    find_cells_within_radius,
    build_kd_tree,
    assign_cells,
)
from paysieve.operators.skew import hot_key_test, join_lookup
from paysieve.runtime import pin, get_shuffle_partitions

# Target CELL_ROWS vectors per cell. Small tables still get up to FEW_CELLS cells, provided each has MIN_CELL_ROWS.
CELL_ROWS = 4_096
MIN_CELL_ROWS = 128
FEW_CELLS = 8
SAMPLE_ROWS_PER_CELL = 32
# Caps the sample at about a million vectors. Beyond 130 million vectors, each cell is split into several shards.
MAX_CELLS = 32_768

# Approximate search only probes cells within this fraction of the exact search radius.
APPROXIMATE_RADIUS_FACTOR = 0.6

_NEIGHBOURS_TYPE = "array<struct<distance: double, tx_id: bigint>>"


class _CellLayout(NamedTuple):
    """Spatial partitioning: the k-d tree (``cuts``), cell count (``cells``) and shards per cell (``parts``)."""

    cuts: KDNode | int
    cells: int
    parts: int


def _build_cell_layout(vectors: DataFrame) -> _CellLayout:
    """Build a deterministic cell layout, independent of input partitioning and cluster configuration."""
    n_vectors = vectors.count()
    target_cells = max(
        math.ceil(n_vectors / CELL_ROWS), min(FEW_CELLS, n_vectors // MIN_CELL_ROWS)
    )
    if target_cells <= 1:
        return _CellLayout(0, 1, 1)
    n_cells = min(target_cells, MAX_CELLS)
    sample_df = vectors.filter(
        F.pmod(F.xxhash64("tx_id"), F.lit(n_vectors)) < n_cells * SAMPLE_ROWS_PER_CELL
    )
    sample_table = sample_df.select("tx_id", "vector").toArrow().sort_by("tx_id")
    kd_tree = build_kd_tree(
        as_points(sample_table["vector"].combine_chunks()), SAMPLE_ROWS_PER_CELL
    )
    return _CellLayout(kd_tree, n_cells, math.ceil(target_cells / n_cells))


def _assign_tiles(
    candidates: DataFrame, queries: DataFrame, layout: _CellLayout
) -> DataFrame:
    """Union candidates and queries and partition by tile (cell, shard, salt), storing the tile id in ``cell``."""
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    n_shards = layout.parts
    is_hot = hot_key_test(queries, ["cell"]) if layout.cells > FEW_CELLS else None
    n_salts = F.lit(1) if is_hot is None else F.when(is_hot, n_partitions).otherwise(1)
    replicated_candidates = candidates.select(
        "cell",
        "vector",
        "tx_id",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
    )
    salted_queries = queries.select(
        "cell", "vector", "reach", F.pmod(F.hash("vector"), n_salts).alias("lane")
    )
    combined_df = replicated_candidates.selectExpr(
        "*", f"pmod(hash(tx_id), {n_shards}) AS part"
    ).unionByName(
        salted_queries.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS part"),
        allowMissingColumns=True,
    )
    tiled_df = combined_df.withColumn(
        "cell", F.expr(f"(bigint(cell) * {n_shards} + part) * {n_partitions} + lane")
    ).drop("part", "lane")
    return tiled_df.repartition(
        min(layout.cells * n_shards, n_partitions) if is_hot is None else n_partitions,
        "cell",
    )


def _merge_top_k(neighbours: DataFrame, count: int) -> DataFrame:
    return neighbours.groupBy("vector").agg(
        F.expr(f"slice(sort_array(flatten(collect_list(found))), 1, {count}) AS found")
    )


def _search_cells(
    candidates: DataFrame, queries: DataFrame, count: int, layout: _CellLayout
) -> DataFrame:
    """For each query ``(cell, vector, reach)``, return the nearest candidates per shard of that cell as ``found``.

    A task buffers one tile's candidates at a time and streams the queries against them.
    """

    def search_partition(batches):
        current_cell = None
        candidate_batches = []
        index = None
        for batch in batches:
            cells, starts, sizes = np.unique(
                batch["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for cell, start, size in zip(cells, starts, sizes):
                if cell != current_cell:
                    current_cell = cell
                    candidate_batches = []
                    index = None
                rows = batch.slice(start, size)
                n_candidates = rows["reach"].null_count
                if n_candidates:
                    candidate_batches.append(rows.slice(0, n_candidates))
                if candidate_batches and n_candidates < size:
                    if index is None:
                        tile_candidates = pa.concat_batches(candidate_batches)
                        index = CellIndex(
                            tile_candidates["tx_id"].to_numpy(),
                            as_points(tile_candidates["vector"]),
                        )
                    vectors = rows["vector"][n_candidates:]
                    radii = rows["reach"][n_candidates:]
                    neighbours = index.nearest(
                        as_points(vectors), radii.to_numpy(), count
                    )
                    yield pa.record_batch(
                        [vectors, neighbours], names=["vector", "found"]
                    )

    return (
        _assign_tiles(candidates, queries, layout)
        .sortWithinPartitions("cell", F.expr("reach IS NOT NULL"))
        .mapInArrow(search_partition, f"vector array<double>, found {_NEIGHBOURS_TYPE}")
    )


def nearest_neighbours(
    df: DataFrame, features: Sequence[str], k: int = 5, exact: bool = True
) -> DataFrame:
    """Find each row's ``k`` nearest other rows, by unscaled Euclidean distance over non-null ``features``.

    Returns ``tx_id``, a 1-based ``rank_no``, ``neighbour_tx_id`` and ``distance``; ties go to the smaller id.
    With ``exact=False``, fewer cells are probed, and a neighbour may be up to 1 / APPROXIMATE_RADIUS_FACTOR times
    as far away as the true neighbour of the same rank.
    """
    points = df.selectExpr(
        "tx_id", f"CAST(array({', '.join(features)}) AS array<double>) AS vector"
    )
    # Search for k + 1 neighbours because a row may match itself.
    count = k + 1
    duplicate_rank = "row_number() OVER (PARTITION BY vector ORDER BY tx_id) AS copy_no"
    candidates = pin(
        points.selectExpr("*", duplicate_rank).filter(f"copy_no <= {count}")
    )
    layout = _build_cell_layout(candidates.filter("copy_no = 1"))
    kd_tree = layout.cuts

    @F.arrow_udf("int")
    def find_containing_cell(vectors):
        return as_cell_lists(
            assign_cells(kd_tree, as_points(vectors)), len(vectors)
        ).flatten()

    @F.arrow_udf("array<int>")
    def find_nearby_cells(vectors, radii):
        return as_cell_lists(
            find_cells_within_radius(kd_tree, as_points(vectors), radii.to_numpy()),
            len(vectors),
        )

    cell_candidates = candidates.withColumn("cell", find_containing_cell("vector"))
    same_cell_queries = cell_candidates.filter("copy_no = 1").withColumn(
        "reach", F.lit(math.inf)
    )
    neighbours = _search_cells(cell_candidates, same_cell_queries, count, layout)
    if layout.cells > 1:
        neighbours = pin(
            _merge_top_k(neighbours, count) if layout.parts > 1 else neighbours
        )
        radius = f"coalesce(get(found, {k}).distance, double('inf'))"
        bounded_queries = neighbours.withColumn(
            "reach", F.expr(f"{radius} * {1 if exact else APPROXIMATE_RADIUS_FACTOR}D")
        )
        cross_cell_queries = bounded_queries.withColumn(
            "cell", F.explode(find_nearby_cells("vector", "reach"))
        )
        neighbours = _merge_top_k(
            neighbours.unionByName(
                _search_cells(cell_candidates, cross_cell_queries, count, layout)
            ),
            count,
        )

    top_k_excluding_self = (
        f"slice(filter(found, other -> other.tx_id != tx_id), 1, {k})"
    )
    return (
        join_lookup(points, neighbours, ["vector"])
        .selectExpr("tx_id", f"posexplode({top_k_excluding_self}) AS (place, other)")
        .selectExpr(
            "tx_id",
            "place + 1 AS rank_no",
            "other.tx_id AS neighbour_tx_id",
            "other.distance",
        )
    )
