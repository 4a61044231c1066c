"""Tests for global ordering without a single-partition shuffle: row positions, running totals and chronological splits."""

from datetime import datetime
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.operators import split
from paysieve.operators.ordering import running_totals, with_position
from paysieve.operators.split import training_period_condition
from paysieve.plans.ingestion import sort_transactions
from paysieve.plans.sampling import chronological_split, chronological_split_approx
from paysieve.runtime import settings, create_small_dataframe
from tests.samples import make_edge_case_payments, make_payment
from tests.support import (
    collect_by_key,
    get_largest_task_share,
    get_physical_plan,
    write_tables,
)


def sort_by_timestamp(rows):
    return sorted(rows, key=lambda row: (row[1] or datetime.max, row[0]))


def test_positions_are_contiguous_across_files(spark, as_if_large):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 50}):
        indexed_df = with_position(spark.range(1000), [F.desc("id")], "position")
    assert sorted(map(tuple, indexed_df.collect())) == [
        (i, 999 - i) for i in range(1000)
    ]


def test_running_totals_split_skewed_group_across_tasks(spark, as_if_large):
    df = spark.range(2000).selectExpr("IF(id < 1990, 'large', 'small') AS name", "id")
    totals_df = running_totals(df, ["name"], [F.asc("id")], {"total": "id"})
    result = totals_df.orderBy("id").collect()
    assert [row.total for row in result] == [
        *accumulate(range(1990)),
        *accumulate(range(1990, 2000)),
    ]
    assert {row.all_total for row in result} == {
        sum(range(1990)),
        sum(range(1990, 2000)),
    }
    assert get_largest_task_share(totals_df) < 0.2
    assert "SinglePartition" not in get_physical_plan(totals_df)


@pytest.mark.parametrize("count", [0, 1, 2, 5, 11])
def test_training_period_size_for_small_inputs(spark, count):
    rows = [make_payment(i, f"2025-03-{20 - i:02} 10:00") for i in range(count)]
    transactions_df = create_small_dataframe(spark, rows, schemas.TRANSACTIONS)
    assert (
        transactions_df.filter(training_period_condition(transactions_df)).count()
        == count * 4 // 5
    )


@pytest.mark.parametrize("time", ["2025-03-09 02:30:00.000001", None])
def test_split_cutoff_breaks_timestamp_ties_by_id(spark, monkeypatch, time):
    monkeypatch.setattr(split, "MAX_CUT_CANDIDATES", 3)
    rows = make_edge_case_payments(40) + [
        make_payment((i - 150) * 2**45 + 2**20, time) for i in range(300)
    ]
    transactions_df = create_small_dataframe(spark, rows, schemas.TRANSACTIONS)
    train_by_id = collect_by_key(
        transactions_df.filter(training_period_condition(transactions_df, 0.7)), "tx_id"
    )
    assert set(train_by_id) == {
        row[0] for row in sort_by_timestamp(rows)[: len(rows) * 7 // 10]
    }


def test_output_file_name_order_matches_timestamp_order(
    spark, awkward_dir, as_if_large, tmp_path
):
    sort_transactions(spark, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "transactions_by_time.parquet").glob("*.parquet"))
    written_ids = [
        tx_id for file in files for tx_id in pq.read_table(file)["tx_id"].to_pylist()
    ]
    assert len(files) > 1
    assert written_ids == [
        row[0] for row in sort_by_timestamp(make_edge_case_payments())
    ]


def test_split_output_is_partitioned_by_split_name(spark, awkward_dir, tmp_path):
    chronological_split(spark, awkward_dir, str(tmp_path))
    train_table = pq.read_table(
        tmp_path / "split_transactions.parquet" / "split_name=train"
    )
    assert train_table.num_rows == len(make_edge_case_payments()) * 4 // 5


def test_approx_split_cutoff_is_within_tolerance_and_counts_are_exact(
    spark, awkward_dir
):
    splits = collect_by_key(
        chronological_split_approx(spark, awkward_dir), "split_name"
    )
    rows = make_edge_case_payments()
    cutoff = splits["train"].cut_time
    timestamps = [row[1] for row in rows if row[1]]
    assert sum(ts < cutoff for ts in timestamps) <= 0.801 * len(timestamps) + 1
    assert (
        splits["train"].n_rows
        == sum(ts <= cutoff for ts in timestamps)
        >= 0.799 * len(timestamps) - 1
    )
    assert splits["test"].frauds == sum(
        row[5] == 1 for row in rows if not row[1] or row[1] > cutoff
    )
    assert (
        splits["train"].n_rows + splits["test"].n_rows
        == splits["test"].total_rows
        == len(rows)
    )


def test_approx_split_has_no_cutoff_when_all_timestamps_are_null(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, card_transactions=[make_payment(1, None)])
    assert sorted(
        map(tuple, chronological_split_approx(spark, data_dir).collect())
    ) == [
        ("test", None, 1, 0, 1),
        ("train", None, 0, 0, 1),
    ]
