"""Check that streaming jobs match batch results regardless of micro-batch boundaries, even after a crash before commit."""

import os
from datetime import datetime
from functools import partial
from itertools import batched, groupby
from pathlib import Path
from statistics import fmean

import pandas as pd
import pytest

from paysieve import schemas
from paysieve.models.answers import assess
from paysieve.models.ensemble import load_serving_model
from paysieve.operators.features import live_features
from paysieve.operators.skew import hot_key_test
from paysieve.plans import ingestion_sql, lookups_sql, requests_sql, serving_sql
from paysieve.plans.features import features_basic9
from paysieve.sources.lookup_store import load_lookups
from paysieve.sources.tables import read_transactions
from paysieve.streaming import ingestion, monitoring, profiles, scoring
from tests.samples import make_edge_case_tables, make_payment
from tests.support import assert_same_rows, collect_by_key, run_sql, write_rows

TABLES = make_edge_case_tables()
NUM_FILES = 4


def split_into_files(table_name):
    """Split a table's rows into per-file chunks; transactions are chunked by whole days in ascending date order."""
    if table_name != "card_transactions":
        return [TABLES[table_name][start::NUM_FILES] for start in range(NUM_FILES)]
    days = [
        list(rows)
        for _, rows in groupby(
            sorted(TABLES[table_name], key=lambda row: row[6]), key=lambda row: row[6]
        )
    ]
    return [sum(chunk, []) for chunk in batched(days, len(days) // NUM_FILES + 1)]


def delete_last_commit(out_dir: Path):
    """Delete each stream's last checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in out_dir.glob("progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_restart(spark, tmp_path):
    """Run a job on half of a table's files, simulate a crash, add the remaining files and restart it."""

    def run(job, table_name):
        landing_dir = tmp_path / "landing"
        out_dir = tmp_path / "out"
        for file_index, rows in enumerate(split_into_files(table_name)):
            if file_index == NUM_FILES // 2:
                job(
                    spark,
                    landing_dir=str(landing_dir),
                    out_dir=str(out_dir),
                    files_per_batch=1,
                )
                delete_last_commit(out_dir)
            write_rows(
                spark,
                landing_dir / f"{file_index}.parquet",
                schemas.TABLES[table_name],
                rows,
            )
            os.utime(landing_dir / f"{file_index}.parquet", (0, 1_000 + file_index))
        return job(
            spark, landing_dir=str(landing_dir), out_dir=str(out_dir), files_per_batch=2
        )

    return run


def test_lines_are_loaded_or_quarantined_exactly_once(
    spark, awkward_dir, run_with_restart, tmp_path
):
    payments_df = run_with_restart(ingestion.ingest_landed_files, "daily_file_lines")
    assert_same_rows(
        payments_df.toArrow(), run_sql(ingestion_sql.VALID_LINES, awkward_dir)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert payments_df.count() + quarantine_df.count() == len(
        TABLES["daily_file_lines"]
    )
    assert (
        len(collect_by_key(features_basic9(spark, str(tmp_path / "out")), "tx_id"))
        == payments_df.count()
    )


def test_requests_are_processed_exactly_once(awkward_dir, run_with_restart):
    job = partial(
        scoring.answer_landed_requests, model_dir=awkward_dir, lookup_dir=awkward_dir
    )
    outcomes_df = run_with_restart(job, "scoring_requests")
    assert_same_rows(
        outcomes_df.toArrow(), run_sql(serving_sql.REQUEST_OUTCOMES, awkward_dir)
    )


def test_alerts_match_batch_scoring_with_large_lookups(
    spark, awkward_dir, as_if_large, run_with_restart
):
    job = partial(scoring.raise_alerts, model_dir=awkward_dir, lookup_dir=awkward_dir)
    alerts_df = run_with_restart(job, "card_transactions")
    features_df = live_features(
        read_transactions(spark, awkward_dir), load_lookups(spark, awkward_dir)
    )
    flagged_df = assess(features_df, load_serving_model(spark, awkward_dir)).where(
        "p > 0.5"
    )
    assert alerts_df.count() > 0
    assert_same_rows(
        alerts_df.toArrow(), flagged_df.select(*alerts_df.columns).toArrow()
    )


def test_hot_key_missing_from_lookups_triggers_skew_handling(
    spark, awkward_dir, as_if_large, tmp_path, monkeypatch
):
    def hot_key_spy(rows, keys, weight):
        hot_key_conditions[keys[0]] = hot_key_test(rows, keys, weight)
        return hot_key_conditions[keys[0]]

    hot_key_conditions = {}
    monkeypatch.setattr("paysieve.operators.skew.hot_key_test", hot_key_spy)
    write_rows(
        spark,
        tmp_path / "in/day.parquet",
        schemas.TRANSACTIONS,
        [make_payment(n, None, n, -77) for n in range(99)],
    )
    scoring.raise_alerts(
        spark, str(tmp_path / "in"), awkward_dir, awkward_dir, str(tmp_path / "out")
    )
    assert (
        hot_key_conditions["customer_id"] is None
        and hot_key_conditions["terminal_id"] is not None
    )


def test_streaming_lookups_match_batch_profiles(
    spark, awkward_dir, run_with_restart, tmp_path
):
    run_with_restart(profiles.maintain_lookups, "card_transactions")
    customers_df, terminals_df = load_lookups(spark, str(tmp_path / "out"))
    assert_same_rows(
        customers_df.toArrow(), run_sql(lookups_sql.CUSTOMER_PROFILES, awkward_dir)
    )
    assert_same_rows(
        terminals_df.toArrow(), run_sql(lookups_sql.TERMINAL_PROFILES, awkward_dir)
    )


def test_recent_spending_state_persists_across_batches_for_hot_and_cold_keys(
    as_if_large, run_with_restart
):
    stats_df = run_with_restart(profiles.track_recent_spending, "card_transactions")
    assert stats_df.count() == len(TABLES["card_transactions"])
    stats_by_id = collect_by_key(stats_df, "tx_id")
    history = {}
    ordered_payments = sorted(
        TABLES["card_transactions"],
        key=lambda row: (row[6], row[1] or datetime.max, row[0]),
    )
    for tx_id, _, customer_id, _, amount, _, _ in ordered_payments:
        history.setdefault(customer_id, []).append(amount)
        expected = []
        for window_size in (5, 10):
            amounts = [
                value
                for value in history[customer_id][-window_size:]
                if pd.notna(value)
            ]
            expected += (
                [None, None]
                if customer_id is None
                else [fmean(amounts) if amounts else None, len(amounts)]
            )
        assert list(stats_by_id[tx_id][1:]) == pytest.approx(expected)


def test_late_payments_update_stats_for_their_event_date(awkward_dir, run_with_restart):
    daily_stats = collect_by_key(
        run_with_restart(monitoring.track_daily_fraud_rate, "card_transactions"),
        "tx_date",
    )
    payments_pdf = pd.read_parquet(f"{awkward_dir}/card_transactions.parquet")
    for day, day_pdf in payments_pdf.groupby(payments_pdf.tx_datetime.dt.date):
        labels = day_pdf.tx_fraud
        is_late = day_pdf.file_date > day
        assert daily_stats.pop(day)[1:] == (
            len(day_pdf),
            is_late.sum(),
            labels.count(),
            labels.sum(),
            labels.mean(),
        )
    assert not daily_stats


def test_requests_are_deduplicated_across_batches(awkward_dir, run_with_restart):
    hourly_stats = collect_by_key(
        run_with_restart(monitoring.track_request_health, "scoring_requests"),
        "hour_start",
    )
    decoded_sql = f"SELECT request_id, received_at, accepted, tx_amount FROM ({requests_sql.DECODED_REQUESTS})"
    deliveries_pdf = run_sql(decoded_sql, awkward_dir).to_pandas()
    for hour, hour_pdf in deliveries_pdf.groupby(
        deliveries_pdf.received_at.dt.floor("h")
    ):
        deduped_pdf = hour_pdf.drop_duplicates("request_id")
        is_amount_missing = deduped_pdf.accepted & deduped_pdf.tx_amount.isna()
        assert hourly_stats.pop(hour.to_pydatetime())[1:] == (
            len(hour_pdf),
            len(deduped_pdf),
            (~deduped_pdf.accepted).sum(),
            is_amount_missing.sum(),
        )
    assert not hourly_stats


@pytest.mark.parametrize(
    "job", [profiles.track_recent_spending, profiles.maintain_lookups]
)
def test_small_batch_updates_large_state_incrementally_and_cleans_up_scratch(
    spark, tmp_path, job
):
    def run_batch_and_list_files(file_name, ids):
        write_rows(
            spark,
            tmp_path / "landing" / file_name,
            schemas.TRANSACTIONS,
            [make_payment(n, None, n, n) for n in ids],
        )
        job(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
        scratch_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return set((tmp_path / "out").rglob("part-*.parquet")), set(
            scratch_dir.rglob("part-*.parquet")
        )

    output_before, scratch_before = run_batch_and_list_files(
        "many.parquet", range(5000)
    )
    output_after, scratch_after = run_batch_and_list_files(
        "few.parquet", range(4995, 5005)
    )
    assert (
        sum(len(pd.read_parquet(file)) for file in output_after - output_before) == 20
    )
    assert scratch_after <= scratch_before


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_landed_files,
        profiles.track_recent_spending,
        profiles.maintain_lookups,
    ],
)
def test_empty_landing_dir_returns_no_rows(spark, tmp_path, job):
    (tmp_path / "landing").mkdir()
    assert job(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect() == []
