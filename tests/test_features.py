"""Tests for features and rules, using datasets small enough to verify by hand."""

import pytest

from paysieve import schemas
from paysieve.functions import reasons
from paysieve.functions.verdicts import prediction_columns
from paysieve.operators import features
from paysieve.operators.lookups import build_lookups
from paysieve.plans.features import (
    features_basic9,
    features_history16,
    features_leak_free,
    time_features,
)
from paysieve.runtime import create_small_dataframe
from paysieve.schemas import EXTENDED_FEATURES, SERVING_FEATURES
from tests.samples import EXAMPLE_PAYMENTS, make_payment
from tests.support import collect_by_key, get_physical_plan, write_rows, write_tables


@pytest.fixture
def worked(spark):
    return create_small_dataframe(spark, EXAMPLE_PAYMENTS, schemas.TRANSACTIONS)


def values(row, columns):
    return [row[column] for column in columns]


def test_history_features_fill_nulls_after_derivation(worked):
    rows = collect_by_key(features.history_features(worked), "tx_id")
    expected = {
        1: [10, 0, 6, 1, 1, 125, 6, -115, 125, 6, -115, 4, 0, 20, 0.08, 0.5],
        6: [600, 4, 4, 0, 1, 125, 6, 475, 125, 6, 475, 3, 1 / 3, 230, 4.8, 600 / 230],
        7: [0, 12, 5, 1, 0, 0, 1, 0, 0, 1, 0, 1, 0.5, 0, 1, 1],
        8: [0, 12, 6, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0.5, 0, 1, 1],
        9: [20, 12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 4, 0, 20, 1, 1],
        10: [80, 22, 1, 0, 0, 80, 1, 0, 80, 1, 0, 0, 0, 0, 1, 1],
    }
    for tx_id, expected_values in expected.items():
        assert values(rows[tx_id], EXTENDED_FEATURES) == pytest.approx(expected_values)
    assert [rows[tx_id].is_night for tx_id in (2, 3, 4)] == [1, 0, 0]


def test_rolling_features_use_row_based_windows(worked):
    rows = collect_by_key(features.rolling_features(worked), "tx_id")
    assert [rows[tx_id].cust_avg_amount_7d for tx_id in range(1, 7)] == [
        10,
        15,
        20,
        25,
        30,
        148,
    ]
    assert [rows[tx_id].cust_tx_count_30d for tx_id in range(1, 7)] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert (rows[6].amount_to_cust_avg_ratio, rows[6].amount_to_term_avg_ratio) == (
        600 / 149,
        600 / 231,
    )
    assert rows[9].cust_tx_count_7d is None


def test_customer_window_features_use_time_based_windows(worked):
    rows = collect_by_key(features.customer_window_features(worked), "tx_id")
    assert [rows[tx_id].cust_avg_amount_7d for tx_id in range(1, 7)] == [
        10,
        15,
        20,
        25,
        50,
        600,
    ]


def test_unknown_customer_deviation_equals_amount_only_in_live_features(spark, worked):
    unknown_customer_df = create_small_dataframe(
        spark,
        [make_payment(1, "2025-03-03 12:00", customer=99, amount=50.0)],
        schemas.TRANSACTIONS,
    )
    lookups = build_lookups(worked)
    assert (
        features.live_features(unknown_customer_df, lookups).first().amount_deviation
        == 50
    )
    assert (
        features.serving_features(unknown_customer_df, lookups).first().amount_deviation
        == 0
    )


def test_leak_free_features_ignore_holdout_labels(spark, tmp_path):
    relabelled = [
        (*row[:5], 1, row[6]) if row[0] > 8 else row for row in EXAMPLE_PAYMENTS
    ]
    results = [
        features_leak_free(
            spark, write_tables(spark, tmp_path / name, card_transactions=rows)
        ).drop("tx_fraud")
        for name, rows in (("before", EXAMPLE_PAYMENTS), ("after", relabelled))
    ]
    assert collect_by_key(results[0], "tx_id") == collect_by_key(results[1], "tx_id")


def test_feature_tables_are_written_in_model_order_with_extra_columns(spark, tmp_path):
    table_dir = tmp_path / "card_transactions.parquet"
    write_rows(
        spark, table_dir / "1.parquet", schemas.TRANSACTIONS, EXAMPLE_PAYMENTS[:9]
    )
    extended_schema = f"{schemas.TRANSACTIONS}, `sale.channel` string"
    write_rows(
        spark, table_dir / "2.parquet", extended_schema, [(*EXAMPLE_PAYMENTS[9], "web")]
    )
    features_history16(spark, str(tmp_path), str(tmp_path / "out"))
    features_basic9(spark, str(tmp_path), str(tmp_path / "out"))

    history_df = spark.read.parquet(str(tmp_path / "out/history_features.parquet"))
    assert history_df.columns[-16:] == list(EXTENDED_FEATURES)
    assert collect_by_key(history_df, "tx_id")[10]["sale.channel"] == "web"
    assert spark.read.parquet(str(tmp_path / "out/basic_features.parquet")).columns[
        1:-1
    ] == list(SERVING_FEATURES)


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_preserves_extra_columns_that_collide_with_internal_names(
    spark, request, route
):
    request.getfixturevalue(route)
    names = [
        "tx_day",
        "cust_avg_amount",
        "n_rows",
        "terminal_known",
        "traffic",
        "_salt",
        "avg_last5",
    ]
    df = create_small_dataframe(
        spark, EXAMPLE_PAYMENTS, schemas.TRANSACTIONS
    ).selectExpr("*", *(f"'mine' AS {n}" for n in names))
    for build_features in (features.history_features, features.rolling_features):
        assert build_features(df).select(names).collect() == [
            ("mine",) * len(names)
        ] * len(EXAMPLE_PAYMENTS)


def test_large_lookups_scan_transactions_three_times(spark, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_small_dataframe(
        spark, EXAMPLE_PAYMENTS, schemas.TRANSACTIONS
    ).mapInArrow(count_rows, schemas.TRANSACTIONS)
    features.basic_features(df).collect()
    assert rows_read.value == 3 * len(EXAMPLE_PAYMENTS)


def test_time_features_prune_columns_and_avoid_shuffle(spark, sample_dir):
    plan = get_physical_plan(time_features(spark, sample_dir))
    assert "ReadSchema: struct<tx_id:bigint,tx_datetime:timestamp_ntz>" in plan
    assert "Exchange" not in plan


def test_predictions_at_risk_tier_boundaries(spark):
    scores_df = create_small_dataframe(
        spark, [(0.2499,), (0.25,), (0.4999,), (0.5,), (0.50001,), (0.8,)], "p double"
    )
    assert [
        tuple(row)[1:]
        for row in scores_df.withColumns(prediction_columns("p")).collect()
    ] == [
        (0, "Legitimate", 24.99, "low"),
        (0, "Legitimate", 25.0, "medium"),
        (0, "Legitimate", 49.99, "medium"),
        (0, "Legitimate", 50.0, "high"),
        (1, "Fraud", 50.0, "high"),
        (1, "Fraud", 80.0, "critical"),
    ]


def test_terminal_percent_rounding_matches_python_formatting(spark):
    rates = [
        frauds / total for total in (16, 80, 400, 2000) for frauds in range(total + 1)
    ] + [12.3456]
    rates_df = create_small_dataframe(
        spark, [(rate,) for rate in rates], "terminal_fraud_rate double"
    )
    formatted = [
        text for (text,) in rates_df.select(reasons.terminal_percent()).collect()
    ]
    assert formatted == [
        f"{100 * rate:.1f}%" if rate > 0.05 else None for rate in rates
    ]
