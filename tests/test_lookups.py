"""Tests for saving and incrementally updating the lookup tables."""

from datetime import date

import pytest

from paysieve import schemas
from paysieve.plans import lookups_sql
from paysieve.plans.lookups import (
    customer_profile,
    merge_customer_lookup,
    merge_terminal_lookup,
)
from paysieve.runtime import create_small_dataframe
from paysieve.sources import releases
from paysieve.sources.lookup_store import ENTITIES, load_lookup, load_lookups
from paysieve.sources.merged_lookups import merge_into_lookups
from tests.samples import make_payment
from tests.support import assert_same_rows, run_sql, stop, write_tables

EXISTING_LOOKUP_ROWS = [(2, 1, 99.0, 99), (1, 1, 10.0, 3), (3, 2, 5.0, 1)]
MONDAY_PAYMENTS = [make_payment(1, "2025-03-03 10:00", customer=1, amount=30.0)]
TUESDAY_PAYMENTS = [
    make_payment(2, "2025-03-04 10:00", customer=1, amount=40.0),
    make_payment(3, "2025-03-04 11:00", customer=3),
]


def merged(spark, tmp_path, payments):
    data_dir = write_tables(
        spark,
        tmp_path / f"data{len(payments)}",
        customer_lookup=EXISTING_LOOKUP_ROWS,
        card_transactions=payments,
    )
    return sorted(
        map(
            tuple,
            merge_customer_lookup(spark, data_dir, str(tmp_path / "out")).collect(),
        )
    )


def test_saved_profile_overwrites_previous_and_loads_as_lookup(spark, tmp_path):
    for name, payments in (("old", TUESDAY_PAYMENTS), ("new", MONDAY_PAYMENTS)):
        customer_profile(
            spark,
            write_tables(spark, tmp_path / name, card_transactions=payments),
            str(tmp_path),
        )
    assert load_lookup(spark, str(tmp_path), "customer").collect() == [(1, 30.0, 1)]


def test_daily_file_merge_is_idempotent(spark, tmp_path):
    after_monday = [(1, 15.0, 4, "updated"), (2, 5.0, 1, "kept")]
    assert merged(spark, tmp_path, MONDAY_PAYMENTS) == after_monday
    assert merged(spark, tmp_path, MONDAY_PAYMENTS) == after_monday
    after_tuesday = [
        (1, 20.0, 5, "updated"),
        (2, 5.0, 1, "kept"),
        (3, 10.0, 1, "inserted"),
    ]
    assert merged(spark, tmp_path, MONDAY_PAYMENTS + TUESDAY_PAYMENTS) == after_tuesday


def test_interrupt_before_publish_preserves_previous_lookup(
    spark, tmp_path, monkeypatch
):
    after_monday = merged(spark, tmp_path, MONDAY_PAYMENTS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(releases, "publish_text", stop)
        merged(spark, tmp_path, TUESDAY_PAYMENTS)
    assert merged(spark, tmp_path, MONDAY_PAYMENTS) == after_monday
    assert merged(spark, tmp_path, TUESDAY_PAYMENTS)[0] == (1, 20.0, 5, "updated")


def test_terminal_merge_weights_existing_rate_by_count(spark, tmp_path):
    existing_rows = [(1, 1, 3, 10.0, 1 / 3), (2, 2, 4, None, None), (3, 3, 0, 7.0, 0.5)]
    payments = [
        make_payment(1, None, 1, 1, 30.0, 1),
        make_payment(2, None, 1, 1, None, 0),
        make_payment(3, None, 1, 2, 8.0, None),
    ]
    data_dir = write_tables(
        spark, tmp_path, terminal_lookup=existing_rows, card_transactions=payments
    )
    assert sorted(merge_terminal_lookup(spark, data_dir).collect()) == [
        (1, 4, 15.0, 0.4, "updated"),
        (2, 5, 8.0, None, "updated"),
        (3, 0, None, None, "kept"),
    ]


def test_appended_partial_and_redelivered_days_count_each_payment_once(spark, tmp_path):
    late_payment = make_payment(
        4, "2025-03-04 12:00", customer=2, terminal=2, amount=0.1, fraud=1
    )
    erroneous_payments = [
        make_payment(5, "2025-03-05 09:00", amount=3e17),
        make_payment(6, "2025-03-05 10:00", customer=8, terminal=8),
    ]
    corrected_payment = make_payment(7, "2025-03-05 09:00", amount=0.3, fraud=1)
    retracted_payment = make_payment(8, "2025-03-06 09:00")
    tables = {
        "customer_lookup": EXISTING_LOOKUP_ROWS,
        "terminal_lookup": [(1, 1, 3, 10.0, 0.5)],
    }
    final_dir = write_tables(
        spark,
        tmp_path,
        card_transactions=[
            *MONDAY_PAYMENTS,
            *TUESDAY_PAYMENTS,
            late_payment,
            corrected_payment,
        ],
        **tables,
    )

    release = releases.open_release(spark, str(tmp_path / "out"))
    base_lookups = dict(zip(ENTITIES, load_lookups(spark, final_dir)))
    for batch, redelivered_dates in [
        (
            [
                *MONDAY_PAYMENTS,
                *TUESDAY_PAYMENTS,
                *erroneous_payments,
                retracted_payment,
            ],
            [],
        ),
        ([*TUESDAY_PAYMENTS, late_payment], []),
        ([TUESDAY_PAYMENTS[0], corrected_payment], [date(2025, 3, 6)]),
    ]:
        release = merge_into_lookups(
            release,
            base_lookups,
            create_small_dataframe(spark, batch, schemas.TRANSACTIONS),
            redelivered_dates,
        )
    reference_queries = (lookups_sql.MERGED_CUSTOMERS, lookups_sql.MERGED_TERMINALS)
    for lookup_df, sql in zip(load_lookups(spark, release.folder), reference_queries):
        assert_same_rows(
            lookup_df.toArrow(), run_sql(sql, final_dir).drop_columns("outcome")
        )
