"""Tests for daily file ingestion and idempotent reruns. All lines, including malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pandas as pd
import pytest

from paysieve import schemas
from paysieve.plans import ingestion
from paysieve.plans.scoring import score_daily_files
from paysieve.runtime import settings
from paysieve.sources.tables import load_transactions, read_table
from paysieve.streaming.ingestion import ingest_landed_files
from tests.samples import make_payment
from tests.support import collect_by_key, write_rows, write_tables

FIRST, SECOND, THIRD, FOURTH = (date(2025, 3, day) for day in range(1, 5))


def make_json_line(amount):
    return json.dumps(
        {
            "TX_DATETIME": "2025-03-01 10:00:00",
            "CUSTOMER_ID": 1,
            "TX_AMOUNT": amount,
            "TX_FRAUD": 0,
        }
    )


def stored(spark, data_dir):
    df = read_table(spark, str(data_dir), "card_transactions")
    return sorted(df.select("tx_id", "file_date", "tx_amount").collect())


def test_assigns_sequential_ids_across_file_splits_and_reruns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/2025-03-02.jsonl").write_text(
        "\n".join(make_json_line(amount) for amount in range(40, 60))
    )
    (tmp_path / "in/2025-03-01.jsonl").write_text(
        "\n".join(["cut off", *(make_json_line(amount) for amount in range(40))])
    )
    (tmp_path / "in/notes.txt").write_text("not a daily file")
    for split_bytes in (500, 10**6):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            ingestion.load_daily_files(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
        assert stored(spark, tmp_path / "out") == [
            (n, FIRST if n < 40 else SECOND, n) for n in range(60)
        ]

    (quarantined_row,) = spark.read.parquet(
        str(tmp_path / "out/quarantine.parquet")
    ).collect()
    assert (quarantined_row.line_text, quarantined_row.error) == ("cut off", "bad_json")
    assert spark.read.parquet(str(tmp_path / "out/load_summary.parquet")).first() == (
        2,
        60,
        1,
        0.0,
    )


@pytest.mark.parametrize("job", [ingestion.load_daily_files, ingest_landed_files])
def test_loads_mixed_formats_from_nested_directories(spark, tmp_path, job):
    write_rows(
        spark,
        tmp_path / "in/2025/03/lines.parquet",
        schemas.DAILY_LINES,
        [(1, SECOND, make_json_line(2))],
    )
    (tmp_path / "in/2025-03-01.jsonl").write_text(make_json_line(1))
    (tmp_path / "in/2025/2025-03-03.jsonl").write_text(make_json_line(3))
    job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert stored(spark, tmp_path / "out") == [
        (0, FIRST, 1),
        (1, SECOND, 2),
        (2, THIRD, 3),
    ]


def test_duplicate_file_date_raises_error_with_filename(spark, tmp_path):
    for name in ("2025-03-01.jsonl", "2025-03-01-again.jsonl"):
        (tmp_path / name).write_text(make_json_line(1))
    with pytest.raises(ValueError, match="2025-03-01-again.jsonl"):
        ingestion.load_daily_files(spark, str(tmp_path), str(tmp_path / "out"))


def test_discovers_transaction_files_recursively(spark, tmp_path):
    schema_without_date = schemas.TRANSACTIONS.removesuffix(", file_date date")
    write_rows(
        spark,
        tmp_path / "first.parquet",
        schemas.TRANSACTIONS,
        [make_payment(1, None, day=FIRST)],
    )
    write_rows(
        spark,
        tmp_path / f"march/file_date={SECOND}/a.parquet",
        schema_without_date,
        [make_payment(2, None)],
    )
    assert dict(
        load_transactions(spark, str(tmp_path)).select("tx_id", "file_date").collect()
    ) == {1: FIRST, 2: SECOND}


def test_union_handles_line_with_ten_thousand_keys(spark, tmp_path):
    lines = [
        (1, FIRST, json.dumps({f"k{n}": n for n in range(10_001)})),
        (2, SECOND, '{"k0":null}'),
    ]
    key_presence_df = ingestion.union_daily_batches(
        spark, write_tables(spark, tmp_path, daily_file_lines=lines)
    )
    assert key_presence_df.selectExpr(
        "count(*)", "sum(with_key)", "sum(filled)"
    ).first() == (20_002, 10_002, 10_001)


def test_rejects_directory_without_daily_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a daily file")
    with pytest.raises(FileNotFoundError, match="no daily files"):
        ingestion.load_daily_files(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="no daily transaction files"):
        load_transactions(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no pickled days"):
        ingestion.convert_pickles(
            spark, str(tmp_path), str(tmp_path / "out"), trusted=True
        )


def test_rejects_transaction_files_with_missing_columns(spark, tmp_path):
    write_rows(
        spark, tmp_path / "day.parquet", "tx_id bigint, tx_amount double", [(1, 5.0)]
    )
    with pytest.raises(ValueError, match="tx_fraud"):
        load_transactions(spark, str(tmp_path))


def test_rejects_untrusted_pickles(spark, tmp_path):
    with pytest.raises(PermissionError):
        ingestion.convert_pickles(spark, str(tmp_path), str(tmp_path / "out"))


def test_pickle_conversion_preserves_values_and_generates_missing_ids(spark, tmp_path):
    typed_columns = {
        "TX_ID": [1, 2],
        "TX_DATETIME": [datetime(2025, 3, 9, 2, 30, 0, 1), None],
        "CUSTOMER_ID": pd.array([2**62 + 1, None], "Int64"),
        "TERMINAL_ID": [7.0, None],
        "TX_AMOUNT": [float("nan"), 2.5],
        "TX_FRAUD": [1, None],
    }
    untyped_row = {
        "TX_DATETIME": "2025-03-02 10:00:00",
        "CUSTOMER_ID": "5",
        "TERMINAL_ID": 6,
        "TX_AMOUNT": 1,
        "TX_FRAUD": 0,
    }
    pd.DataFrame(typed_columns).to_pickle(tmp_path / "2025-03-01.pkl")
    pd.DataFrame([untyped_row | {"EXTRA": "x"}] * 2, dtype=object).to_pickle(
        tmp_path / "2025-03-02.pkl"
    )
    (tmp_path / "2025-03-03.csv").write_text("ignored")

    rows = sorted(
        ingestion.convert_pickles(
            spark, str(tmp_path), str(tmp_path / "out"), trusted=True
        ).collect()
    )
    assert rows[0] == (1, typed_columns["TX_DATETIME"][0], 2**62 + 1, 7, None, 1, FIRST)
    assert rows[1] == (2, None, None, None, 2.5, None, FIRST)
    assert (
        rows[2][1:] == rows[3][1:] == (datetime(2025, 3, 2, 10), 5, 6, 1.0, 0, SECOND)
    )
    assert rows[3].tx_id == rows[2].tx_id + 1
    extended_df = ingestion.convert_pickles(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        True,
        further_columns="Extra string",
    )
    assert [row.Extra for row in sorted(extended_df.collect())] == [
        None,
        None,
        "x",
        "x",
    ]


def test_union_preserves_all_keys_and_duplicate_rows(spark, tmp_path):
    texts = [
        '{"a":1,"A":2}',
        '{"a":1,"A":2}',
        '{"a":0,"x.y":"z","a":3,"file_date":"own"}',
        "not an object",
    ]
    lines = [(line_id, FIRST, text) for line_id, text in enumerate(texts)]
    data_dir = write_tables(spark, tmp_path, daily_file_lines=lines)
    ingestion.union_daily_batches(spark, data_dir, str(tmp_path / "out"))
    table = pd.read_parquet(tmp_path / "out/appended_days.parquet").sort_values("a")
    assert list(table.columns) == ["_file_date", "A", "a", "file_date", "x.y"]
    assert table.values.tolist() == [[FIRST, "2", "1", None, None]] * 2 + [
        [FIRST, None, "3", "own", "z"]
    ]


def test_delivery_overwrites_partitions_idempotently_after_crash(
    spark, tmp_path, monkeypatch
):
    history = [
        make_payment(tx_id, None, day=day)
        for tx_id, day in ((5, FIRST), (90, SECOND), (7, THIRD))
    ]
    delivery = [
        (1, SECOND, make_json_line(21)),
        (2, SECOND, "bad"),
        (3, THIRD, "bad"),
        (4, FOURTH, make_json_line(41)),
    ]
    data_dir = write_tables(
        spark, tmp_path, card_transactions=history, daily_file_lines=delivery
    )
    store_dir = tmp_path / "store"

    def crash_after_write(*args):
        replace_days(*args)
        raise KeyboardInterrupt

    replace_days = ingestion.replace_days
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingestion, "replace_days", crash_after_write)
        ingestion.replace_redelivered_days(spark, data_dir, str(store_dir))
    unchanged_files = sorted(
        store_dir.glob(f"card_transactions.parquet/file_date={FIRST}/*")
    )
    for _ in range(2):
        ingestion.replace_redelivered_days(spark, data_dir, str(store_dir))
        assert stored(spark, store_dir) == [
            (5, FIRST, 10),
            (91, SECOND, 21),
            (92, FOURTH, 41),
        ]
    assert (
        sorted(store_dir.glob(f"card_transactions.parquet/file_date={FIRST}/*"))
        == unchanged_files
    )

    write_rows(
        spark,
        tmp_path / "later/day.parquet",
        schemas.DAILY_LINES,
        [(1, THIRD, make_json_line(31))],
    )
    ingestion.apply_delivery(spark, str(tmp_path / "later"), str(store_dir))
    assert [row.tx_amount for row in stored(spark, store_dir)] == [10, 21, 41, 31]
    assert [
        row.line_id
        for row in spark.read.parquet(
            str(store_dir / "delivery_quarantine.parquet")
        ).collect()
    ] == [2]


def test_rescoring_overwrites_only_redelivered_dates(spark, sample_dir, tmp_path):
    deliveries = {
        "first": [
            (1, FIRST, make_json_line(1)),
            (2, SECOND, make_json_line(2)),
            (3, SECOND, make_json_line(3)),
            (4, THIRD, make_json_line(4)),
        ],
        "again": [(5, SECOND, make_json_line(5)), (6, THIRD, "bad")],
    }
    for name, rows in deliveries.items():
        write_rows(spark, tmp_path / name / "days.parquet", schemas.DAILY_LINES, rows)
        scored_df = score_daily_files(
            spark, str(tmp_path / name), sample_dir, sample_dir, str(tmp_path / "out")
        )
    assert set(collect_by_key(scored_df, "line_id")) == {5}
    assert set(
        collect_by_key(
            spark.read.parquet(str(tmp_path / "out/daily_scores.parquet")), "line_id"
        )
    ) == {1, 5}
