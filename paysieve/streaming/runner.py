"""Helpers for streaming from a landing directory and running checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from paysieve import schemas
from paysieve.files import file_reader_options, exists, move_files
from paysieve.runtime import scratch_scope
from paysieve.sources.daily_files import number_text_lines
from paysieve.sources.tables import (
    clean_amounts,
    read_back,
    with_file_date,
    write_parquet,
)

FILES_PER_BATCH = 31


def _file_stream_reader(
    spark: SparkSession, extension: str, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that processes files in arrival order and never skips a file because of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        **file_reader_options(extension),
    )


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories."""
    return (
        _file_stream_reader(spark, ".parquet", files_per_batch)
        .schema(schema)
        .parquet(landing_dir)
    )


def read_lines_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the same raw daily Parquet and ``.jsonl`` files that the batch loader accepts."""
    parquet_df = with_file_date(
        read_parquet_stream(spark, landing_dir, schemas.DAILY_LINES, files_per_batch)
    )
    return parquet_df.union(
        number_text_lines(
            _file_stream_reader(spark, ".jsonl", files_per_batch).text(landing_dir)
        )
    )


def read_transactions_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Daily transaction files as a stream, with NaN amounts as null."""
    return clean_amounts(
        with_file_date(
            read_parquet_stream(
                spark, landing_dir, schemas.TRANSACTIONS, files_per_batch
            )
        )
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    checkpoint_name: str,
    follow: bool,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the named checkpoint.

    For aggregations, a batch contains only the updated rows. After a restart, the last batch may be replayed with
    the same ID. Any data pinned by ``process_batch`` is released when the batch completes.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    writer = writer if follow else writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{out_dir}/progress/{checkpoint_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch_idempotent(
    df: DataFrame, path: str, batch_id: int, divided_by: str | None = None
) -> None:
    """Append a batch to a plain Parquet table exactly once, even if the batch is replayed.

    Files are fully written to a hidden staging directory before being moved, so a replay only completes the move.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/_batches/{batch_id}"
    if not exists(spark, f"{staging_dir}/_SUCCESS"):
        write_parquet(df, staging_dir, divided_by)
    move_files(
        spark,
        staging_dir,
        path,
        f"{divided_by}=*/*.parquet" if divided_by else "*.parquet",
    )


def read_appended_batches(empty_df: DataFrame, path: str) -> DataFrame:
    """Read all batches written to ``path`` by :func:`append_batch_idempotent`, using the schema of ``empty_df``."""
    return (
        read_back(empty_df, path) if exists(empty_df.sparkSession, path) else empty_df
    )
