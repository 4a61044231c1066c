"""Jobs that ingest daily deliveries into the transaction table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import exists
from paysieve.functions.names import aliased_columns
from paysieve.operators import lines
from paysieve.operators.fingerprints import fingerprint
from paysieve.operators.ordering import asc_nulls_last, with_position
from paysieve.runtime import (
    run_concurrently,
    output_folder,
    pin,
    clone_session,
    temporary_folder,
)
from paysieve.schemas import PAYMENT_COLUMNS
from paysieve.sources.daily_files import read_daily_lines, read_pickled_days
from paysieve.sources.id_ledger import reserve_ids
from paysieve.sources.tables import (
    clean_amounts,
    rebalance_by_file_date,
    read_back,
    read_table,
    read_transactions,
    replace_days,
    table_path,
    write_parquet,
    write_table,
)

log = logging.getLogger(__name__)


def load_daily_files(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Load a directory of raw daily files into a typed transaction table with sequential IDs.

    Writes ``card_transactions``, partitioned by ``file_date``; ``quarantine``, with the malformed lines; and
    ``load_summary``. A rerun overwrites all three. Returns every line with its parsed transaction or error.
    """
    parsed = pin(lines.parse_lines(read_daily_lines(spark, input_dir)))
    transactions, quarantined, summary = run_concurrently(
        spark,
        lambda: write_table(
            lines.numbered_payments(parsed),
            out_dir,
            "card_transactions",
            divided_by="file_date",
        ),
        lambda: write_table(lines.bad_lines(parsed), out_dir, "quarantine"),
        lambda: write_table(
            lines.load_summary(parsed), out_dir, "load_summary"
        ).first(),
    )
    log.info("Loaded %s", summary.asDict())
    all_lines = transactions.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select("line_id", "file_date", "error", "tx_id", *PAYMENT_COLUMNS)


def ingest_daily_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``load_daily_files`` on the ``daily_file_lines`` table in ``data_dir``."""
    return load_daily_files(
        spark, table_path(data_dir, "daily_file_lines"), output_folder(spark, out_dir)
    )


def convert_pickles(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    trusted: bool = False,
    further_columns: str = "",
) -> DataFrame:
    """Convert a trusted directory of pickled daily DataFrames to a table that supports distributed reads.

    Writes ``card_transactions``, partitioned by ``file_date`` and including any ``further_columns``, and returns
    the written table.
    """
    transactions = clean_amounts(
        read_pickled_days(spark, input_dir, trusted, further_columns)
    )
    return write_table(
        transactions, out_dir, "card_transactions", divided_by="file_date"
    )


def union_daily_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union daily files with differing schemas by column name and report which columns are populated each day.

    Writes ``appended_days``, with a string column for every key found in any line.
    """
    json_fields = lines.line_members(
        read_daily_lines(spark, table_path(data_dir, "daily_file_lines"))
    )
    json_fields.write.parquet(path := temporary_folder(spark))
    # Read case-sensitively: keys that differ only in case are separate columns.
    staged = (
        clone_session(spark, {"spark.sql.caseSensitive": True})
        .read.schema(json_fields.schema)
        .parquet(path)
    )
    write_table(
        lines.union_by_name(staged, lines.column_names(staged)),
        output_folder(spark, out_dir),
        "appended_days",
    )
    return lines.column_presence(read_back(json_fields, path))


def _reserve_ids(
    spark: SparkSession, store_dir: str, delivery: DataFrame, stored_days: DataFrame
) -> int:
    """Reserve a range of unused IDs and return the first; the same delivery always gets the same range."""
    delivery_hash, row_count = delivery.agg(fingerprint(delivery), F.count("*")).first()
    (min_id,) = stored_days.selectExpr("coalesce(max(last_id) + 1, 0)").first()
    return reserve_ids(spark, store_dir, delivery_hash, row_count, min_id)


def apply_delivery(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Update a store's ``card_transactions`` by adding new daily partitions and overwriting redelivered ones.

    Other partitions are unchanged, and malformed lines go to the store's ``delivery_quarantine``. The job is
    idempotent and safe to retry after an interruption. Returns the outcome for each day.
    """
    stored_by_date = read_table(spark, store_dir, "card_transactions").groupBy(
        "file_date"
    )
    stats_before, parsed = run_concurrently(
        spark,
        lambda: pin(
            stored_by_date.agg(
                F.expr("count(*) AS rows_before"), F.expr("max(tx_id) AS last_id")
            )
        ),
        lambda: pin(lines.parse_lines(read_daily_lines(spark, input_dir))),
    )
    file_dates, numbered, first_id = run_concurrently(
        spark,
        lambda: lines.delivered_days(parsed),
        lambda: lines.numbered_payments(parsed),
        lambda: _reserve_ids(spark, store_dir, parsed, stats_before),
    )
    transactions = numbered.selectExpr(
        f"tx_id + {first_id}L AS tx_id", *PAYMENT_COLUMNS, "file_date"
    )
    quarantined = rebalance_by_file_date(lines.bad_lines(parsed))
    run_concurrently(
        spark,
        lambda: replace_days(
            transactions, table_path(store_dir, "card_transactions"), file_dates
        ),
        lambda: replace_days(
            quarantined, table_path(store_dir, "delivery_quarantine"), file_dates
        ),
    )

    agg_exprs = {
        "rows_after": "count(*)",
        "frauds_after": "count_if(tx_fraud = 1)",
        "unlabelled_after": "count_if(tx_fraud IS NULL)",
        "amount_after": "sum(tx_amount)",
    }
    stats_after = (
        read_transactions(spark, store_dir)
        .groupBy("file_date")
        .agg(*aliased_columns(agg_exprs))
    )
    outcome_expr = "CASE WHEN n_lines IS NULL THEN 'kept' WHEN rows_before IS NULL THEN 'added' ELSE 'replaced' END"
    return (
        stats_before.join(lines.day_counts(parsed), "file_date", "full")
        .join(stats_after, "file_date", "left")
        .selectExpr(
            "file_date",
            f"{outcome_expr} AS outcome",
            "rows_before",
            "quarantined",
            *agg_exprs,
        )
        .fillna(0)
    )


def seed_store(transactions: DataFrame, store_dir: str) -> None:
    """Initialize a store's ``card_transactions`` from ``transactions`` unless the table already exists."""
    path = table_path(store_dir, "card_transactions")
    if not exists(transactions.sparkSession, f"{path}/_SUCCESS"):
        write_parquet(
            rebalance_by_file_date(transactions), path, divided_by="file_date"
        )


def replace_redelivered_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``daily_file_lines`` from ``data_dir`` to a store seeded with that directory's transactions."""
    store_dir = output_folder(spark, out_dir)
    seed_store(read_table(spark, data_dir, "card_transactions"), store_dir)
    return apply_delivery(spark, table_path(data_dir, "daily_file_lines"), store_dir)


def sort_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each transaction two global row numbers: one ordered by time, the other by customer and time.

    Writes ``transactions_by_time``, which is sorted by time when its files are read in filename order.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    path = table_path(output_folder(spark, out_dir), "transactions_by_time")
    by_time = with_position(
        transactions,
        asc_nulls_last("tx_datetime", "tx_id"),
        "time_position",
        sorted_path=path,
    )
    sort_keys = by_time.select("tx_id", "tx_datetime", "customer_id", "time_position")
    return with_position(
        sort_keys,
        asc_nulls_last("customer_id", "tx_datetime", "tx_id"),
        "customer_position",
    )
