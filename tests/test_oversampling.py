"""Tests for nearest-neighbour search, checked against brute force, and SMOTE oversampling."""

from collections import Counter

import numpy as np
import pytest

from paysieve.operators import neighbours
from paysieve.operators.imbalance import oversample, generate_synthetic_frauds
from paysieve.operators.neighbours import nearest_neighbours
from paysieve.plans import sampling, sampling_sql
from paysieve.runtime import pin, settings, create_small_dataframe
from tests.support import collect_by_key, data_folder, run_sql

FEATURES = ("x", "y", "count")


def table(spark, points, frauds=None):
    rows = [
        (tx_id, float(x), float(y), int(count), int(frauds is None or tx_id < frauds))
        for tx_id, (x, y, count) in enumerate(points)
    ]
    return pin(
        create_small_dataframe(
            spark, rows, "tx_id bigint, x double, y double, count bigint, tx_fraud int"
        )
    )


def make_clustered_points(size):
    """Generate equal numbers of Gaussian, grid (tied distances) and identical points, plus one extreme outlier."""
    rng = np.random.default_rng(size)
    gaussian_points = rng.normal(size=(size // 3, 3)) * [1, 30, 5]
    points = np.vstack(
        [
            gaussian_points,
            rng.integers(0, 7, (size // 3, 3)),
            np.full((size // 3, 3), 2),
            [[1e12, 0, 0]],
        ]
    )
    points[:, 2] = points[:, 2].round()
    return rng.permutation(points)


def brute_force_knn(points, k=5):
    pairs = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbour_ids = [
            j for j in np.argsort(distances, kind="stable")[: k + 1] if j != i
        ]
        pairs += [
            (i, rank, j, distances[j])
            for rank, j in enumerate(neighbour_ids[:k], start=1)
        ]
    return pairs


def test_knn_matches_brute_force_across_cells_and_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 150)
    points = make_clustered_points(3000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        actual = nearest_neighbours(table(spark, points), FEATURES).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(points)


def test_knn_searches_oversized_cells_in_chunks_when_cell_count_is_capped(
    spark, as_if_large, monkeypatch
):
    for name, value in {"CELL_ROWS": 20, "FEW_CELLS": 1, "MAX_CELLS": 3}.items():
        monkeypatch.setattr(neighbours, name, value)
    points = make_clustered_points(600)
    assert sorted(
        map(tuple, nearest_neighbours(table(spark, points), FEATURES).collect())
    ) == brute_force_knn(points)


def test_approx_knn_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    def collect_neighbours(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return sorted(
            nearest_neighbours(
                points_df.repartition(parallelism), FEATURES, exact=False
            ).collect()
        )

    points_df = table(spark, make_clustered_points(6000))
    assert collect_neighbours(2) == collect_neighbours(16)


def test_knn_searches_other_cells_when_cell_has_too_few_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 2)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS_PER_CELL", 2)
    points = make_clustered_points(45)
    assert sorted(
        map(tuple, nearest_neighbours(table(spark, points), FEATURES).collect())
    ) == brute_force_knn(points)


@pytest.mark.parametrize("size", [0, 1, 4])
def test_knn_returns_all_other_points_when_fewer_than_k(spark, size):
    points = make_clustered_points(9)[:size]
    assert sorted(
        map(tuple, nearest_neighbours(table(spark, points), FEATURES).collect())
    ) == brute_force_knn(points)


def test_approx_knn_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 32)
    data_dir = data_folder("sf0.01")
    exact_pdf = run_sql(sampling_sql.NEAREST_FRAUDS, data_dir).to_pandas()
    approx_pdf = sampling.smote_neighbours_approx(spark, data_dir).toPandas()
    max_distances = approx_pdf.tx_id.map(exact_pdf.groupby("tx_id").distance.max())
    assert len(approx_pdf.drop_duplicates(["tx_id", "neighbour_tx_id"])) == len(
        exact_pdf
    )
    assert (approx_pdf.distance <= max_distances + 1e-6).mean() >= 0.9


def test_synthetic_frauds_interpolate_between_base_and_neighbour(spark):
    points = make_clustered_points(4100)
    expected_pairs = {
        (base_id, neighbour_id)
        for base_id, _, neighbour_id, _ in brute_force_knn(points[:20])
    }
    rows = generate_synthetic_frauds(
        table(spark, points, frauds=20), FEATURES, ratio=0.5
    ).collect()

    assert sorted(row.synthetic_no for row in rows) == list(
        range(1, (len(points) - 20) // 2 - 20 + 1)
    )
    assert {(row.base_tx_id, row.neighbour_tx_id) for row in rows} == expected_pairs
    for row in rows:
        base = points[row.base_tx_id]
        neighbour = points[row.neighbour_tx_id]
        x, y, count = base + row.gap * (neighbour - base)
        assert (row.x, row.y, row["count"], row.tx_fraud) == (x, y, int(count), 1)
    assert all(
        60 < n_samples < 145
        for n_samples in Counter(row.base_tx_id for row in rows).values()
    )
    assert all(
        150 < n_samples < 260
        for n_samples in np.histogram([row.gap for row in rows], 10, (0, 1))[0]
    )


def test_synthetic_frauds_depend_on_seed_but_not_partitioning(spark):
    train_df = table(spark, make_clustered_points(300), frauds=12)
    baseline = collect_by_key(
        generate_synthetic_frauds(train_df, FEATURES), "synthetic_no"
    )
    assert (
        collect_by_key(
            generate_synthetic_frauds(
                train_df.repartition(7).sortWithinPartitions("y"), FEATURES
            ),
            "synthetic_no",
        )
        == baseline
    )
    assert (
        collect_by_key(
            generate_synthetic_frauds(train_df, FEATURES, seed=1), "synthetic_no"
        )
        != baseline
    )


@pytest.mark.parametrize(
    ("frauds", "message"), [(5, "at least 6"), (40, "already exceed")]
)
def test_oversample_rejects_too_few_or_too_many_frauds(spark, frauds, message):
    with pytest.raises(ValueError, match=message):
        oversample(table(spark, make_clustered_points(300), frauds), FEATURES)


def test_resampled_table_preserves_all_labelled_training_rows(
    spark, awkward_dir, tmp_path
):
    synthetic_rows = sampling.smote_oversample(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    train_labels = {
        row["tx_id"]: row["tx_fraud"]
        for row in run_sql(sampling_sql.CLASS_WEIGHTS, awkward_dir).to_pylist()
    }
    resampled_rows = spark.read.parquet(
        str(tmp_path / "resampled_training.parquet")
    ).collect()
    assert {
        row.tx_id: row.tx_fraud for row in resampled_rows if row.synthetic_no is None
    } == train_labels
    assert (
        sum(row.tx_fraud for row in resampled_rows)
        == list(train_labels.values()).count(0) // 10
    )
    assert {
        train_labels[parent_id]
        for row in synthetic_rows
        for parent_id in (row.base_tx_id, row.neighbour_tx_id)
    } == {1}
