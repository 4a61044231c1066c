"""Monitoring metrics for the request and payment streams. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.files import exists
from paysieve.functions.times import hour_start
from paysieve.operators.requests import parse_bodies
from paysieve.operators.summaries import label_counts
from paysieve.runtime import run_concurrently, pin, create_small_dataframe
from paysieve.sources.snapshots import SnapshotTable
from paysieve.sources.tables import table_path
from paysieve.streaming.runner import (
    FILES_PER_BATCH,
    append_batch_idempotent,
    read_parquet_stream,
    read_transactions_stream,
    run_batches,
)

_DAILY_FRAUD_SCHEMA = "tx_date date, n_rows bigint, late_rows bigint, labelled bigint, frauds bigint, fraud_rate double"
_HOURLY_HEALTH_SCHEMA = "hour_start timestamp_ntz, deliveries bigint, n_requests bigint, n_rejected bigint, n_no_amount bigint"
_SEEN_REQUESTS_SCHEMA = "request_id bigint, batch_no bigint"


def track_daily_fraud_rate(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``daily_fraud_rate``: volume and fraud rate by transaction date, updated as late rows arrive.

    State is only one row per day, so no watermark is needed. Returns the updated table.
    """
    daily_totals = (
        read_transactions_stream(spark, landing_dir, files_per_batch)
        .filter("tx_datetime IS NOT NULL")
        .withColumn("tx_date", F.to_date("tx_datetime"))
        .groupBy("tx_date")
        .agg(*label_counts(), F.expr("count_if(file_date > tx_date) AS late_rows"))
    )
    table = SnapshotTable(
        spark, f"{out_dir}/daily_fraud_rate", _DAILY_FRAUD_SCHEMA, ["tx_date"]
    )
    run_batches(daily_totals, table.upsert, out_dir, "daily_fraud_rate", follow)
    return table.read()


def _deduplicate_requests(deliveries: DataFrame) -> DataFrame:
    """Return one row per request with its validation outcome and delivery count."""
    group_columns = (
        "request_id",
        "hour_start",
        "accepted",
        F.expr("tx_amount IS NOT NULL AS has_amount"),
    )
    return (
        parse_bodies(deliveries)
        .groupBy(*group_columns)
        .agg(F.expr("count(*) AS deliveries"))
    )


def track_request_health(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``request_health``: hourly counts of deliveries, distinct requests, rejections and missing amounts.

    A request can be redelivered at any time, so deduplication keys can never expire. They are stored in the
    ``seen_requests`` table to avoid an unbounded state store. Duplicates share the original's timestamp, so
    that table is partitioned by day and each batch reads only the partitions it needs. Returns the
    hourly table.
    """
    hourly_table = SnapshotTable(
        spark, f"{out_dir}/request_health", _HOURLY_HEALTH_SCHEMA, ["hour_start"]
    )
    seen_path = table_path(out_dir, "seen_requests")

    def read_seen_requests(requests: DataFrame, batch_id: int) -> DataFrame:
        partition_dirs = (
            f"{seen_path}/day={day}"
            for (day,) in requests.select("day").distinct().collect()
        )
        existing_dirs = [path for path in partition_dirs if exists(spark, path)]
        seen_df = (
            spark.read.schema(_SEEN_REQUESTS_SCHEMA).parquet(*existing_dirs)
            if existing_dirs
            else create_small_dataframe(spark, [], _SEEN_REQUESTS_SCHEMA)
        )
        return seen_df.filter(f"batch_no < {batch_id}").selectExpr(
            "request_id", "false AS is_first"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = pin(_deduplicate_requests(batch_df)).withColumn(
            "day", F.to_date("hour_start")
        )
        flagged_df = pin(
            requests.join(
                read_seen_requests(requests, batch_id), "request_id", "left"
            ).fillna(True, subset=["is_first"])
        )
        new_requests = flagged_df.filter("is_first").selectExpr(
            "request_id", f"{batch_id}L AS batch_no", "day"
        )
        increments = flagged_df.selectExpr(
            "hour_start",
            "deliveries",
            "int(is_first) AS n_requests",
            "int(is_first AND NOT accepted) AS n_rejected",
            "int(is_first AND accepted AND NOT has_amount) AS n_no_amount",
        )
        previous_totals = hourly_table.read(
            before=batch_id, among=increments.select("hour_start").distinct()
        )
        sum_exprs = (F.sum(name).alias(name) for name in increments.columns[1:])
        run_concurrently(
            spark,
            lambda: append_batch_idempotent(
                new_requests.hint("rebalance", "day"),
                seen_path,
                batch_id,
                divided_by="day",
            ),
            lambda: hourly_table.upsert(
                previous_totals.unionByName(increments)
                .groupBy("hour_start")
                .agg(*sum_exprs),
                batch_id,
            ),
        )

    stream_df = read_parquet_stream(
        spark, landing_dir, schemas.REQUESTS, files_per_batch
    ).filter("received_at IS NOT NULL")
    run_batches(
        stream_df.withColumn("hour_start", hour_start("received_at")),
        process_batch,
        out_dir,
        "request_health",
        follow,
    )
    return hourly_table.read()
