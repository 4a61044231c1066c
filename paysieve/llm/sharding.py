"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's virtual slot is derived from its id and never changes. When shards become skewed or the shard count
changes, a new version of the map reassigns as few slots as it can, and all other records keep their shard.
Records are processed with built-in DataFrame functions only; just the per-slot byte and row counts are collected.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.files import glob, publish_text, read_text
from paysieve.llm.frames import unused_column_name
from paysieve.runtime import get_shuffle_partitions
from paysieve.sources.tables import write_table

VIRTUAL_SLOTS = 4096
ID_BYTES = 8
MIN_GAIN = 0.01

# Approximate maximum bytes that one task sorts and writes. Slots are never split across tasks.
TASK_BYTES = 256 << 20


def record_size() -> Column:
    """Return a record's size in bytes: the UTF-8 length of its text (0 if null) plus the size of its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ID_BYTES


def virtual_slot(n_slots: int) -> Column:
    """Hash a record to a virtual slot by ``doc_id``, falling back to ``text`` when the id is null."""
    key_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return F.pmod(key_hash, F.lit(n_slots)).cast("int")


class SlotTotals(NamedTuple):
    """Size in bytes and row count of each virtual slot."""

    sizes: list[int]
    rows: list[int]


def compute_slot_totals(documents: DataFrame, n_slots: int) -> SlotTotals:
    """Aggregate the size and row count of every slot in a single pass."""
    totals = SlotTotals([0] * n_slots, [0] * n_slots)
    for slot, size, n_rows in (
        documents.groupBy(virtual_slot(n_slots))
        .agg(F.sum(record_size()), F.count("*"))
        .collect()
    ):
        totals.sizes[slot], totals.rows[slot] = size, n_rows
    return totals


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Look up each row's virtual slot in ``values``, which is constant-folded into the plan as one array literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")[
        F.col("virtual_slot")
    ]


def assign_slots_to_shards(
    sizes: Sequence[int], n_shards: int, previous: Sequence[int] = ()
) -> list[int]:
    """Return the shard of each slot, given the slot sizes in bytes and the ``previous`` assignment, if any.

    Slots are processed largest first. A slot keeps its shard if that shard still exists and is empty or stays within
    the average load. The rest go to the least-loaded shard. Empty slots count as one byte so they are spread too.
    """
    weights = [max(size, 1) for size in sizes]
    loads = [0] * n_shards
    target_load = sum(weights) / n_shards
    shards = list(previous) or [n_shards] * len(sizes)
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -weights[slot]):
        shard = shards[slot]
        if shard < n_shards and (
            not loads[shard] or loads[shard] + weights[slot] <= target_load
        ):
            loads[shard] += weights[slot]
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))
    return shards


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. ``shards[slot]`` is a shard index less than ``n_shards``."""

    version: int
    n_shards: int
    shards: list[int]

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``size``, ``virtual_slot`` and ``shard`` columns without a shuffle."""
        slotted_df = documents.withColumns(
            {"size": record_size(), "virtual_slot": virtual_slot(len(self.shards))}
        )
        return slotted_df.withColumn("shard", _lookup_by_slot(self.shards).cast("int"))

    def arrange(
        self, documents: DataFrame, totals: SlotTotals | None = None
    ) -> DataFrame:
        """Apply :meth:`assign` and add each row's zero-based ``position`` in its shard, ordered by slot, id and text.

        Rows are numbered within their slot and offset by the row count of the shard's preceding slots, so no task has
        to sort a whole shard. Duplicate rows get consecutive positions. The ``totals`` of these documents, computed
        here if omitted, are also used to partition slots into tasks of similar size, which avoids a sampling pass.
        """
        sizes, row_counts = totals or compute_slot_totals(documents, len(self.shards))
        total_bytes = sum(sizes) + 1
        n_tasks = min(
            max(
                get_shuffle_partitions(documents.sparkSession),
                total_bytes // TASK_BYTES + 1,
            ),
            len(sizes),
        )
        row_offsets = [0] * len(sizes)
        task_ids = [0] * len(sizes)
        rows_by_shard = Counter()
        cumulative_bytes = 0
        for slot, shard in sorted(enumerate(self.shards), key=lambda entry: entry[1]):
            row_offsets[slot], task_ids[slot] = (
                rows_by_shard[shard],
                cumulative_bytes * n_tasks // total_bytes,
            )
            rows_by_shard[shard] += row_counts[slot]
            cumulative_bytes += sizes[slot]
        task_col = unused_column_name(documents)
        row_number = F.row_number().over(
            Window.partitionBy("shard", "virtual_slot", task_col).orderBy(
                "doc_id", "text"
            )
        )
        partitioned_df = (
            self.assign(documents)
            .withColumn(task_col, _lookup_by_slot(task_ids).cast("int"))
            .repartitionById(n_tasks, task_col)
        )
        return partitioned_df.withColumn(
            "position", _lookup_by_slot(row_offsets) + row_number - 1
        ).drop(task_col)


def load_shard_map(
    spark: SparkSession, base_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load the given ``version`` of the shard map (default: latest) from ``base_dir``. Return None if not found."""
    paths = glob(
        spark,
        f"{base_dir}/shard_maps/{'*' if version is None else f'{version:06d}'}.json",
    )
    return ShardMap(**json.loads(read_text(spark, paths[-1]))) if paths else None


def _max_shard_size(sizes: Sequence[int], shards: Sequence[int]) -> int:
    loads = Counter()
    for size, shard in zip(sizes, shards):
        loads[shard] += size
    return max(loads.values())


def _update_shard_map(
    documents: DataFrame, base_dir: str, n_shards: int, n_slots: int, min_gain: float
) -> tuple[ShardMap, SlotTotals]:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = documents.sparkSession
    current = load_shard_map(spark, base_dir) or ShardMap(0, 0, [])
    totals = compute_slot_totals(documents, len(current.shards) or n_slots)
    candidate = ShardMap(
        current.version + 1,
        n_shards,
        assign_slots_to_shards(totals.sizes, n_shards, current.shards),
    )
    if current.n_shards == n_shards:
        if _max_shard_size(totals.sizes, candidate.shards) >= (
            1 - min_gain
        ) * _max_shard_size(totals.sizes, current.shards):
            return current, totals
    publish_text(
        spark,
        f"{base_dir}/shard_maps/{candidate.version:06d}.json",
        json.dumps(vars(candidate)),
    )
    return candidate, totals


def rebalance(
    documents: DataFrame,
    base_dir: str,
    n_shards: int,
    n_slots: int = VIRTUAL_SLOTS,
    min_gain: float = MIN_GAIN,
) -> ShardMap:
    """Compute the slot sizes of ``documents``, save the next version of the map in ``base_dir``, and return it.

    ``n_slots`` only applies to the first version. The current map is kept if it already has ``n_shards`` shards
    and rebalancing would not shrink the largest shard by more than the fraction ``min_gain``.
    """
    return _update_shard_map(documents, base_dir, n_shards, n_slots, min_gain)[0]


def write_shards(
    documents: DataFrame, base_dir: str, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Write ``documents (doc_id, text, ...)`` to the ``shards`` table in ``base_dir``, partitioned by shard.

    Returns the table as read back, with the columns of :meth:`ShardMap.arrange`. Every row is written, including
    those with a null or duplicate id or text. Texts are never split, so one larger than the average shard causes
    skew. Empty input produces an empty table and a map that distributes the slots evenly.
    """
    shard_map, totals = _update_shard_map(
        documents, base_dir, n_shards, n_slots, MIN_GAIN
    )
    return write_table(
        shard_map.arrange(documents, totals), base_dir, "shards", divided_by="shard"
    )
