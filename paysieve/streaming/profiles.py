"""Incremental updates to customer and terminal profiles from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.row_windows import with_rolling_stats
from paysieve.runtime import run_concurrently, pin, create_small_dataframe
from paysieve.sources.lookup_store import live_lookups
from paysieve.sources.snapshots import SnapshotTable
from paysieve.sources.tables import table_path
from paysieve.streaming.runner import (
    FILES_PER_BATCH,
    append_batch_idempotent,
    read_appended_batches,
    read_transactions_stream,
    run_batches,
)

ROLLING_SIZES = (5, 10)

_ARRIVAL_ORDER = ("batch_no", "file_date", "tx_datetime", "tx_id")
_RECENT_PAYMENTS_SCHEMA = """customer_id bigint, payments array<struct<
    batch_no: bigint, file_date: date, tx_datetime: timestamp_ntz, tx_id: bigint, tx_amount: double>>"""


def maintain_lookups(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Update the customer and terminal lookups incrementally instead of rebuilding them on each training run.

    Running aggregates are kept in Spark's state store. Each batch upserts the new totals for changed IDs into
    ``live_lookups``, so replays are idempotent. Scoring jobs can use ``out_dir``
    as their lookup directory. Returns the updated table.
    """
    unpivot_expr = "stack(2, 'customer', customer_id, int(NULL), 'terminal', terminal_id, tx_fraud)"
    entity_stats = (
        read_transactions_stream(spark, landing_dir, files_per_batch)
        .selectExpr(f"{unpivot_expr} AS (entity, entity_id, label)", "tx_amount")
        .filter("entity_id IS NOT NULL")
        .groupBy("entity", "entity_id")
        .agg(
            F.expr("count(tx_amount) AS tx_count"),
            F.expr("avg(tx_amount) AS avg_amount"),
            F.expr("avg(label) AS fraud_rate"),
        )
    )
    table = live_lookups(spark, out_dir)
    run_batches(entity_stats, table.upsert, out_dir, "live_lookups", follow)
    return table.read()


def track_recent_spending(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """For each incoming payment, compute the rolling mean and count over the customer's last 5 and 10 payments.

    Daily files should arrive complete and in date order; late files are processed in arrival order. Each
    customer's latest payments are stored between batches in the ``recent_payments`` table rather than
    in per-key state, so a hot customer key can be split across tasks. Each batch sorts and writes
    only the customers it contains. Results are appended to ``rolling_stats`` and returned.
    """
    history_table = SnapshotTable(
        spark, f"{out_dir}/recent_payments", _RECENT_PAYMENTS_SCHEMA, ["customer_id"]
    )
    path = table_path(out_dir, "rolling_stats")
    column_types = {"tx_id": "bigint"}
    for window_size in ROLLING_SIZES:
        column_types |= {
            f"avg_last{window_size}": "double",
            f"count_last{window_size}": "bigint",
        }
    descending_order = ", ".join(f"{name} DESC NULLS FIRST" for name in _ARRIVAL_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = batch_df.selectExpr(
            "customer_id", f"{batch_id}L AS batch_no", *_ARRIVAL_ORDER[1:], "tx_amount"
        )
        history_df = history_table.read(
            before=batch_id, among=pin(batch_df.select("customer_id").distinct())
        )
        payments = pin(
            new_payments.union(history_df.selectExpr("customer_id", "inline(payments)"))
        )
        latest_payments = (
            payments.filter("customer_id IS NOT NULL")
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY customer_id ORDER BY {descending_order}) AS age",
            )
            .filter(f"age < {max(ROLLING_SIZES)}")
            .groupBy("customer_id")
            .agg(
                F.collect_list(F.struct(*_ARRIVAL_ORDER, "tx_amount")).alias("payments")
            )
        )

        def append_stats() -> None:
            stats_df = with_rolling_stats(
                payments, order=_ARRIVAL_ORDER, sizes=ROLLING_SIZES
            )
            append_batch_idempotent(
                stats_df.filter(f"batch_no = {batch_id}").select(*column_types),
                path,
                batch_id,
            )

        run_concurrently(
            spark, append_stats, lambda: history_table.upsert(latest_payments, batch_id)
        )

    stream_df = read_transactions_stream(spark, landing_dir, files_per_batch)
    run_batches(stream_df, process_batch, out_dir, "rolling_stats", follow)
    return read_appended_batches(
        create_small_dataframe(
            spark,
            [],
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        ),
        path,
    )
