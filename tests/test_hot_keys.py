"""Tests that joins and windows return correct results and keep partitions balanced under key skew."""

from datetime import datetime, timedelta
from statistics import fmean

import pytest

from paysieve import schemas
from paysieve.operators import row_windows
from paysieve.operators.row_windows import with_rolling_stats
from paysieve.operators.skew import hot_key_test, join_lookup
from paysieve.operators.time_windows import TimeWindow, with_time_window_stats
from paysieve.runtime import pin, create_small_dataframe
from paysieve.sources.tables import clean_amounts
from tests.samples import BUSY_TERMINAL, make_edge_case_payments, make_payment
from tests.support import assert_same_rows, get_largest_task_share, get_physical_plan

SPANS = {
    "week": TimeWindow(7, with_present=True),
    "past": TimeWindow(None, with_present=False),
}


def table(spark, rows):
    return pin(clean_amounts(create_small_dataframe(spark, rows, schemas.TRANSACTIONS)))


def make_skewed_transactions(spark, key):
    """Generate 24,000 payments, with ``key`` as the customer ID of every other row."""
    return spark.range(24_000).selectExpr(
        "id AS tx_id",
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 61 SECOND AS tx_datetime",
        f"IF(id % 2 = 0, {key}, id % 2000) AS customer_id",
        "double(id % 97) AS tx_amount",
        "0 AS tx_fraud",
    )


def compute_expected_span_stats(rows, row, window):
    if row.terminal_id is None or row.tx_datetime is None:
        return None
    start = (
        datetime.min
        if window.days is None
        else row.tx_datetime - timedelta(window.days)
    )
    end = row.tx_datetime - timedelta(microseconds=0 if window.with_present else 1)
    window_rows = [
        r
        for r in rows
        if r.terminal_id == row.terminal_id
        and r.tx_datetime
        and start <= r.tx_datetime <= end
    ]
    amounts = [r.tx_amount for r in window_rows if r.tx_amount is not None]
    labels = [r.tx_fraud for r in window_rows if r.tx_fraud is not None]
    means = (
        pytest.approx(fmean(values), abs=1e-8, rel=1e-12) if values else None
        for values in (amounts, labels)
    )
    return len(amounts), *means


def assert_spans_match_brute_force(transactions):
    rows = with_time_window_stats(transactions, "terminal_id", SPANS).collect()
    assert len(rows) == transactions.count()
    for row in rows:
        for name, window in SPANS.items():
            assert (row[name] and tuple(row[name])) == compute_expected_span_stats(
                rows, row, window
            )


def test_only_keys_exceeding_partition_size_are_hot(spark, as_if_large):
    df = make_skewed_transactions(spark, key=-5)
    is_hot = hot_key_test(df, ["customer_id"])
    assert [
        key for (key,) in df.filter(is_hot).select("customer_id").distinct().collect()
    ] == [-5]
    assert hot_key_test(df, ["tx_id"]) is None
    assert hot_key_test(df.limit(0), ["tx_id"]) is None


def test_small_lookup_is_broadcast(spark):
    lookup = spark.range(100).selectExpr("id AS customer_id", "id * 2 AS doubled")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(make_skewed_transactions(spark, key=5), lookup, ["customer_id"])
    )


@pytest.mark.parametrize("key", [-5, "NULL"])
def test_large_lookup_join_salts_hot_key(spark, as_if_large, key):
    df = make_skewed_transactions(spark, key)
    lookup = spark.range(-10, 1500).selectExpr("id AS customer_id", "id * 2 AS doubled")
    joined_df = join_lookup(df, lookup, ["customer_id"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_largest_task_share(joined_df) < 0.3
    assert_same_rows(
        joined_df.toArrow(), df.join(lookup, "customer_id", "left").toArrow()
    )


def test_uses_sort_merge_join_only_when_lookup_exceeds_hash_join_limit(
    spark, as_if_large, monkeypatch
):
    df = make_skewed_transactions(spark, key=5)
    lookup = spark.range(1500).selectExpr("id AS customer_id", "id * 2 AS doubled")
    hash_join_df = join_lookup(df, lookup, ["customer_id"])
    assert "Sort" not in get_physical_plan(hash_join_df)
    monkeypatch.setattr("paysieve.operators.skew.HASHED_BYTES_PER_TASK", 10)
    sort_merge_df = join_lookup(df, lookup, ["customer_id"])
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert_same_rows(hash_join_df.toArrow(), sort_merge_df.toArrow())


def test_salting_distributes_duplicate_rows(spark, as_if_large):
    df = spark.range(0, 8_000, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, 0, id) AS customer_id"
    )
    assert (
        get_largest_task_share(
            join_lookup(df, spark.range(10).toDF("customer_id"), ["customer_id"])
        )
        < 0.3
    )


@pytest.mark.parametrize("key", [-5, "NULL"])
def test_windows_split_hot_key_across_partitions(spark, as_if_large, monkeypatch, key):
    monkeypatch.setattr(row_windows, "HOT_CHUNK_ROWS", 200)
    assert (
        get_largest_task_share(
            with_time_window_stats(
                make_skewed_transactions(spark, key), "customer_id", SPANS
            )
        )
        < 0.2
    )
    assert (
        get_largest_task_share(with_rolling_stats(make_skewed_transactions(spark, key)))
        < 0.2
    )


def test_chunked_rolling_stats_match_single_window(spark, request, monkeypatch):
    transactions = table(spark, make_edge_case_payments())
    expected = with_rolling_stats(transactions).toArrow()
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(row_windows, "HOT_CHUNK_ROWS", 4)
    assert_same_rows(with_rolling_stats(transactions).toArrow(), expected)


def test_time_windows_handle_timestamp_skew(spark, as_if_large):
    tied_rows = [
        make_payment(10**6 + i, "2025-03-15 00:00", terminal=BUSY_TERMINAL)
        for i in range(200)
    ]
    pre_epoch_rows = [
        make_payment(-(10**6) - day, f"1969-12-{day} 07:00", terminal=BUSY_TERMINAL)
        for day in (20, 27, 28)
    ]
    transactions = table(
        spark, make_edge_case_payments(400) + tied_rows + pre_epoch_rows
    )
    assert_spans_match_brute_force(transactions)
    assert (
        get_largest_task_share(
            with_time_window_stats(transactions, "terminal_id", SPANS)
        )
        < 0.3
    )


def test_outlier_amount_does_not_reduce_precision_of_later_windows(spark):
    amounts = [3e17, 4e9, *(0.01 * day for day in range(28))]
    rows = [
        make_payment(day, datetime(2025, 3, 1) + timedelta(day), amount=amount)
        for day, amount in enumerate(amounts)
    ]
    assert_spans_match_brute_force(table(spark, rows))
