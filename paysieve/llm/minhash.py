"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verified by exact Jaccard similarity.

1. Sketch each text in one pass. Texts with identical shingle sets are linked and reduced to one representative.
2. Documents that match in an LSH band share a bucket. A bucket's smallest id is its *pivot*, and all buckets with
   the same pivot form that pivot's *neighbourhood*.
3. Ensure every pair in a neighbourhood is compared or already connected, without enumerating pairs: compare all
   members with the pivot, non-matching members with one block, and any still disconnected with all blocks.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    Words,
    lengths_to_offsets,
    run_start_mask,
    ngram_hashes,
    list_column,
    mix64,
    concat_ranges,
    segment_ids,
    struct_column,
)
from paysieve.llm.components import connected_components, min_reachable_ids
from paysieve.llm.frames import (
    apply_in_chunks,
    materialise,
    materialised,
    unused_column_name,
    filter_by_doc_ids,
)
from paysieve.runtime import repartition_if_small

# Approximate limits on shingles and documents per block. Each task compares two blocks.
BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = 512
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinMaxHasher:
    """Similarity threshold and LSH signatures for near-duplicate detection.

    A text's shingle set holds its distinct ``shingle_words``-word n-grams, ASCII-lowercased and hashed to 64 bits.
    A shorter text is a single shingle. Two texts match when their Jaccard similarity is at least ``percent`` / 100.
    The band count is chosen so that a pair at the threshold is missed with probability at most ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 42

    @property
    def bands(self) -> int:
        """The number of LSH bands, split evenly between minima and maxima."""
        match_prob = (self.percent / 100) ** self.band_rows
        return (
            2
            if match_prob >= 1
            else 2 * math.ceil(math.log(self.miss_chance) / math.log1p(-match_prob) / 2)
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted, distinct shingle hashes. A text with no words has an empty set."""
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), 0
        )
        counts = np.maximum(words.counts() - padding, words.counts() > 0)
        starts = concat_ranges(
            words.bounds[:-1] + padding * np.arange(len(texts)), counts
        )
        shingles = ngram_hashes(padded_hashes, self.shingle_words)[starts].view(
            np.int64
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        distinct_indices = np.flatnonzero(
            run_start_mask(shingles) | run_start_mask(segment_ids(counts))
        )
        return list_column(
            np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]
        )

    def signatures(self, shingle_sets: pa.ListArray) -> np.ndarray:
        """Return each non-empty set's signature: its minimum under each permutation, followed by the maxima.

        Two sets match on each value with probability equal to their Jaccard similarity, at half the hashing cost
        of standard MinHash. A permutation's minimum and maximum are negatively correlated, which lowers the
        estimator's variance. They are placed in different bands so that rows within a band stay independent.
        """
        values = shingle_sets.values.to_numpy().astype(np.uint32)
        offsets = shingle_sets.offsets.to_numpy()
        starts = offsets[:-1][np.diff(offsets) > 0]
        n_permutations = self.bands * self.band_rows // 2
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(n_permutations, 2), dtype=np.uint32
        )
        for i, (multiplier, increment) in enumerate(coefficients):
            permuted = values * (multiplier | 1) + increment
            extrema[0, i] = np.minimum.reduceat(permuted, starts)
            extrema[1, i] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * n_permutations, len(starts)).T

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket per band."""
        shingle_sets = self.shingle_sets(texts)
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
        signatures = self.signatures(shingle_sets)
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + signatures[:, row :: self.band_rows])
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        return struct_column(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=list_column(
                lengths_to_offsets(self.bands * (np.diff(offsets) > 0)),
                buckets.ravel().view(np.int64),
            ),
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probe rows with all its rows and return a spanning forest of the matches."""
        shingle_sets = tile["shingles"].combine_chunks()
        ids = tile["doc_id"].to_numpy()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        intersections = _intersection_sizes(
            shingle_sets.flatten().to_numpy(), sizes, probes
        )
        probe_idx, row_idx = np.nonzero(
            100 * intersections
            >= self.percent * (sizes[probes, None] + sizes - intersections)
        )
        roots = min_reachable_ids(ids, probes[probe_idx], row_idx)
        return pa.table({"node": ids[roots != ids], "other": roots[roots != ids]})


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying binary incidence matrices."""
    order = np.argsort(shingles, kind="stable")
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = segment_ids(sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(probes), len(sizes)), np.int64)
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_PRODUCT)),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence[probes] @ incidence.T).astype(np.int64)
    return intersections


def _blocks_needed(condition: str = "true") -> str:
    """Return a SQL aggregate for the number of blocks needed to hold the members matching ``condition``."""
    weight = f"greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_DOCUMENTS})"
    return f"ceil(sum(if({condition}, {weight}, 0)) / {BLOCK_SHINGLES})"


def _compare_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    hasher: MinMaxHasher,
    all_blocks: bool = True,
) -> DataFrame:
    """Compare each neighbourhood's probes with all its member blocks (or only the first) and return match edges."""
    block_counts = materialise(
        members.groupBy("pivot")
        .agg(
            F.expr(f"{_blocks_needed()} AS blocks"),
            F.expr(f"{_blocks_needed('is_probe')} AS probe_blocks"),
            F.expr("count(*) AS size"),
        )
        .filter("probe_blocks > 0 AND size > 1")
    )
    last_block = "blocks - 1" if all_blocks else "0L"
    probe_tiles = (
        f"transform(sequence(0L, {last_block}), other -> array(probe_block, other))"
    )
    member_tiles = (
        "transform(sequence(0L, probe_blocks - 1), other -> array(other, block))"
    )
    tiles = f"array_union(if(is_probe, {probe_tiles}, array()), if(block <= {last_block}, {member_tiles}, array()))"
    return materialise(
        members.join(block_counts, "pivot")
        .selectExpr(
            "*",
            "pmod(hash(doc_id), blocks) AS block",
            "pmod(hash(doc_id), probe_blocks) AS probe_block",
        )
        .join(shingle_sets, "doc_id")
        .withColumn("tile", F.explode(F.expr(tiles)))
        .selectExpr(
            "pivot",
            "tile",
            "doc_id",
            "shingles",
            "is_probe AND tile[0] = probe_block AS is_probe",
        )
        .groupBy("pivot", "tile")
        .applyInArrow(lambda tile: hasher.link_tile(tile), "node bigint, other bigint")
    )


@materialised
def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Pair each pivot with every document in its buckets, including itself. Singleton buckets are skipped."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialise(pivots.filter("size > 1").drop("size"))
    return (
        entries.join(shared_buckets, "bucket")
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )


def _find_unmatchable_ids(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the ids with too many shingles found in no other set to reach the similarity threshold."""
    docs_by_shingle = shingle_sets.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = docs_by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).filter("n = 1")
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.sum(F.size("shingles")).alias("size"), F.count("*").alias("texts")
    )
    unique_counts = unique_shingles.groupBy("doc_id").count().join(sizes, "doc_id")
    return unique_counts.filter(
        f"texts = 1 AND 100 * (size - count) < {percent} * size"
    ).select("doc_id")


def _select_remaining_candidates(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Prune unmatchable members and flag those outside their neighbourhood's largest component as probes.

    Pruning keeps the cost linear when a bucket is large only because its documents share a passage.
    """
    unmatchable_ids = _find_unmatchable_ids(
        shingle_sets.join(members, "doc_id", "left_semi"), percent
    )
    candidates = materialise(
        members.join(unmatchable_ids, "doc_id", "left_anti")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    sizes = candidates.groupBy("pivot", "component").count()
    largest_components = materialise(
        sizes.groupBy("pivot").agg(F.max_by("component", "count").alias("largest"))
    )
    return candidates.join(largest_components, "pivot").withColumn(
        "is_probe", F.expr("component != largest")
    )


@materialised
def near_duplicates(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Cluster ``documents (doc_id, text)``, returning ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and that document is marked ``kept``.
    Null texts and texts with no words never match. Rows with a null id never match either; they are kept with a
    null ``component_id``. Rows sharing an id are one document, which can match on any of its texts. Other columns
    are ignored, texts are not truncated, and empty input gives empty output.
    """
    texts = documents.select("doc_id", "text")
    sketch = apply_in_chunks(
        hasher.sketch, "text", "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketches = materialise(
        repartition_if_small(texts)
        .select("doc_id", sketch.alias("sketch"))
        .select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialise(
        valid_sketches.groupBy("digest", "n_shingles", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_edges = valid_sketches.selectExpr("digest", "doc_id AS node").join(
        representatives.selectExpr("digest", "doc_id AS other"), "digest"
    )

    members = _build_neighbourhoods(representatives)
    shingles = apply_in_chunks(hasher.shingle_sets, "text", "array<bigint>").alias(
        "shingles"
    )
    shingle_sets = materialise(
        filter_by_doc_ids(texts, members).select("doc_id", shingles)
    )
    shingle_sets = shingle_sets.filter("size(shingles) > 0")

    pivot_edges = _compare_candidates(
        members.withColumn("is_probe", F.expr("doc_id = pivot")), shingle_sets, hasher
    )
    non_pivots = members.filter("doc_id != pivot")
    pivot_matches = pivot_edges.selectExpr(
        "node AS doc_id", "other AS pivot", "false AS is_probe"
    ).distinct()
    flagged_members = non_pivots.join(
        pivot_matches, ["pivot", "doc_id"], "left"
    ).fillna({"is_probe": True})
    first_block_edges = _compare_candidates(
        flagged_members, shingle_sets, hasher, all_blocks=False
    )
    components = connected_components(
        exact_edges.drop("digest").union(pivot_edges).union(first_block_edges)
    )

    multi_block_pivots = materialise(
        non_pivots.groupBy("pivot")
        .agg(F.expr(f"{_blocks_needed()} AS n"))
        .filter("n > 1")
        .drop("n")
    )
    if multi_block_pivots.count():
        candidates = _select_remaining_candidates(
            materialise(non_pivots.join(multi_block_pivots, "pivot")),
            components,
            shingle_sets,
            hasher.percent,
        )
        if (
            extra_edges := _compare_candidates(candidates, shingle_sets, hasher)
        ).count():
            components = connected_components(components.union(extra_edges))

    return sketches.join(
        components.toDF("doc_id", "smallest"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "smallest IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Return the documents that :func:`near_duplicates` marks as ``kept``, with all their columns.

    Duplicate ids resolve to the row whose text sorts last. All rows with a null id are retained.
    """
    duplicate_ids = (
        near_duplicates(documents, hasher)
        .filter("NOT kept")
        .select("doc_id")
        .hint("merge")
    )
    rank_col = unused_column_name(documents)
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    retained = documents.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = (
        retained.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return documents.filter("doc_id IS NULL").unionByName(deduplicated)
