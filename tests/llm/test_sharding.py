"""Tests for virtual slot assignment, shard map versioning, and shard writing."""

from collections import Counter

import numpy as np
import pytest

from paysieve.llm.sharding import (
    assign_slots_to_shards,
    load_shard_map,
    rebalance,
    write_shards,
)
from tests.llm.corpus import make_documents_df, random_text
from tests.support import get_physical_plan

ROWS = [
    (
        doc_id,
        (
            random_text(doc_id, doc_id % 50)
            if doc_id % 3
            else "a text that a third of all rows have"
        ),
    )
    for doc_id in range(3000)
]


@pytest.mark.parametrize("n_shards", [23, 24, 25, 48])
def test_resharding_balances_shards_with_near_minimal_data_movement(n_shards):
    slot_sizes = np.random.default_rng(1).lognormal(10, 1, 4096).astype(int)
    before = assign_slots_to_shards(slot_sizes.tolist(), 24)
    after = assign_slots_to_shards(slot_sizes.tolist(), n_shards, before)
    assert (
        np.ptp(np.bincount(after, slot_sizes, n_shards))
        < 0.02 * slot_sizes.sum() / n_shards
    )
    assert (
        slot_sizes[np.not_equal(before, after)].sum() / slot_sizes.sum()
        < abs(n_shards - 24) / max(n_shards, 24) + 0.01
    )


def test_shards_preserve_rows_with_balanced_sizes_and_contiguous_positions(
    spark, tmp_path
):
    rows = [
        *ROWS,
        ROWS[1],
        (None, "no id"),
        (None, None),
        (5000, ""),
        (5001, "é" * 20_000),
    ]
    written_rows = write_shards(
        make_documents_df(spark, rows), str(tmp_path), 6
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(
        row["size"] == len((row.text or "").encode()) + 8 and row["a.b"] == "mine"
        for row in written_rows
    )
    shard_bytes = np.bincount(
        [row.shard for row in written_rows], [row["size"] for row in written_rows]
    )
    assert len(shard_bytes) == 6 and shard_bytes.max() < 1.01 * shard_bytes.min()
    for shard in range(6):
        positions = sorted(row.position for row in written_rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_rebalance_saves_new_version_only_when_shard_map_changes(spark, tmp_path):
    documents_df = make_documents_df(spark, ROWS)
    out_dir = str(tmp_path)
    initial_map = rebalance(documents_df, out_dir, 6)
    assert rebalance(documents_df, out_dir, 6) == initial_map
    expanded_map = rebalance(documents_df, out_dir, 7)
    skew_adjusted_map = rebalance(
        make_documents_df(spark, [*ROWS, (5000, "x" * 30_000)]), out_dir, 7
    )
    assert [load_shard_map(spark, out_dir, version) for version in (1, 2, None)] == [
        initial_map,
        expanded_map,
        skew_adjusted_map,
    ]
    assert skew_adjusted_map.version == 3
    assert not any(
        keyword in get_physical_plan(expanded_map.arrange(documents_df))
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_empty_input_writes_empty_table_and_uniform_shard_map(spark, tmp_path):
    assert write_shards(make_documents_df(spark, []), str(tmp_path), 4).count() == 0
    assert set(Counter(load_shard_map(spark, str(tmp_path)).shards).values()) == {1024}


def test_single_shuffle_produces_balanced_size_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("paysieve.llm.sharding.TASK_BYTES", 40_000)
    make_documents_df(spark, ROWS).write.parquet(f"{tmp_path}/input")
    documents_df = spark.read.parquet(f"{tmp_path}/input")
    partitioned_df = rebalance(documents_df, str(tmp_path), 2).arrange(documents_df)
    assert get_physical_plan(partitioned_df).count(
        ") Exchange"
    ) == 1 and "rangepartitioning" not in get_physical_plan(partitioned_df)
    partition_bytes = np.bincount(
        *zip(*partitioned_df.selectExpr("spark_partition_id()", "size").collect())
    )
    assert (
        0.9 * partition_bytes.max() < partition_bytes.min()
        and partition_bytes.max() < 42_000
    )
