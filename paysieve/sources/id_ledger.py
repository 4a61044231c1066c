"""Allocate transaction id ranges that are unique across the batches loaded into a store."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paysieve.runtime import create_small_dataframe
from paysieve.sources.snapshots import SnapshotTable

_RESERVATIONS_SCHEMA = "delivery string, first_id bigint, last_id bigint"


def reserve_ids(
    spark: SparkSession, store_dir: str, batch_key: str, num_ids: int, min_id: int = 0
) -> int:
    """Reserve ``num_ids`` unused ids at or above ``min_id`` and return the first. Idempotent per ``batch_key``."""
    ledger = SnapshotTable(
        spark, f"{store_dir}/reserved_ids", _RESERVATIONS_SCHEMA, ["delivery"]
    )
    existing_first_id = F.max(F.when(F.col("delivery") == batch_key, F.col("first_id")))
    first_id, max_reserved_id = (
        ledger.read().agg(existing_first_id, F.max("last_id")).first()
    )
    if first_id is None:
        first_id = (
            min_id if max_reserved_id is None else max(min_id, max_reserved_id + 1)
        )
        ledger.upsert(
            create_small_dataframe(
                spark,
                [(batch_key, first_id, first_id + num_ids - 1)],
                _RESERVATIONS_SCHEMA,
            )
        )
    return first_id
