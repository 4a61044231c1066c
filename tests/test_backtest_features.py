"""Tests that backtests use prior months' statistics and detect hot keys from monthly aggregates."""

from datetime import date

from paysieve.models.datasets import build_serving_dataset
from paysieve.operators import skew
from paysieve.operators.lookups import Lookups, sums_by_period
from paysieve.plans import experiments
from paysieve.runtime import pin
from tests.support import assert_same_rows


def test_detects_new_hot_key_without_rescanning_payments(
    spark, as_if_large, monkeypatch
):
    payments = spark.range(2000).selectExpr(
        "id AS tx_id",
        "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 HOUR AS tx_datetime",
        "trunc(to_date(tx_datetime), 'month') AS month",
        "IF(id >= 1000, -1, id % 50) AS customer_id",
        "nullif(id % 40, 0) AS terminal_id",
        "double(nullif(id % 97, 5)) AS tx_amount",
        "IF(id % 13 = 0, NULL, int(id % 9 = 0)) AS tx_fraud",
    )
    materialized_df = pin(payments)
    hot_key_predicates = {}
    hot_key_test = skew.hot_key_test

    def spy_hot_key_test(df, keys, weight):
        assert not set(df.inputFiles()) & set(materialized_df.inputFiles())
        hot_key_predicates[keys[0]] = hot_key_test(df, keys, weight)
        return hot_key_predicates[keys[0]]

    split_df = materialized_df.filter("month <= '2025-04-01'").selectExpr(
        "*", "IF(month(month) = 3, 'train', 'test') AS split_name"
    )
    expected = build_serving_dataset(split_df, leak_free=True)
    monkeypatch.setattr(skew, "hot_key_test", spy_hot_key_test)
    actual = experiments._build_month_dataset(
        materialized_df,
        Lookups(*map(pin, sums_by_period(materialized_df, "month"))),
        date(2025, 4, 1),
    )

    assert {
        row.customer_id
        for row in materialized_df.filter(hot_key_predicates["customer_id"]).collect()
    } == {-1}
    for actual_df, expected_df in (
        (actual.train, expected.train),
        (actual.holdout, expected.holdout),
    ):
        assert_same_rows(
            actual_df.toArrow(), expected_df.filter("tx_fraud IS NOT NULL").toArrow()
        )
