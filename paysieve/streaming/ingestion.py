"""Streaming ingestion of raw daily files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.operators.lines import (
    bad_lines,
    good_lines,
    numbered_payments,
    parse_lines,
)
from paysieve.runtime import run_concurrently, pin, create_small_dataframe
from paysieve.sources.id_ledger import reserve_ids
from paysieve.sources.tables import table_path
from paysieve.streaming.runner import (
    FILES_PER_BATCH,
    append_batch_idempotent,
    read_appended_batches,
    read_lines_stream,
    run_batches,
)


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append each input line exactly once to either ``card_transactions`` or ``quarantine``.

    Payments are assigned a new ``tx_id`` and partitioned by ``file_date``, so ``out_dir`` can be used as a data
    directory. Returns all payments ingested so far, without further cleaning.
    """
    path = table_path(out_dir, "card_transactions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = pin(batch_df)
        payments, first_id, _ = run_concurrently(
            spark,
            lambda: numbered_payments(parsed_df),
            lambda: reserve_ids(spark, out_dir, f"batch {batch_id}", parsed_df.count()),
            lambda: append_batch_idempotent(
                bad_lines(parsed_df), table_path(out_dir, "quarantine"), batch_id
            ),
        )
        append_batch_idempotent(
            payments.withColumn("tx_id", F.col("tx_id") + first_id),
            path,
            batch_id,
            divided_by="file_date",
        )

    run_batches(
        parse_lines(read_lines_stream(spark, landing_dir, files_per_batch)),
        process_batch,
        out_dir,
        "ingest",
        follow,
    )
    return read_appended_batches(
        good_lines(parse_lines(create_small_dataframe(spark, [], schemas.DAILY_LINES))),
        path,
    )
