"""Hot key detection and a skew-resistant lookup join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.names import quote_identifiers
from paysieve.runtime import estimated_size, fits_broadcast, pin, get_shuffle_partitions

# Session config: keys with at most this many rows are too small to be worth salting.
HOT_KEY_ROWS_SETTING = "spark.paysieve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum stored lookup size per task for a shuffle hash join, whose hash table cannot spill to disk.
HASHED_BYTES_PER_TASK = 2 << 20


def hot_key_test(
    rows: DataFrame, keys: Sequence[str], weight: str = "1"
) -> Column | None:
    """Return a predicate matching keys too large for a single task, or None if there are none.

    A hot key has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions. Keys are matched by hash; a collision only causes a cold key to be treated as hot. If
    ``rows`` is pre-aggregated, ``weight`` names its row count column.
    """
    spark = rows.sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = rows.groupBy(F.expr(f"{key_hash} AS hashed")).agg(
        F.expr(f"sum(double({weight})) AS size")
    )
    # The rollup adds the grand total as the largest row, which avoids a second pass.
    rollup_counts = (
        key_counts.selectExpr(
            f"IF(size > {row_threshold}, hashed, NULL) AS hashed", "size"
        )
        .rollup("hashed")
        .sum("size")
    )
    top_counts = rollup_counts.orderBy(F.desc("sum(size)")).take(num_partitions + 2)
    hot_hashes = [
        f"{value}L"
        for value, size in top_counts
        if value is not None and size > top_counts[0][1] / num_partitions
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    traffic: DataFrame | None = None,
    weight: str = "1",
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` that has at most one row per join key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise it is materialized
    and its size is checked again. If it is still too large, a salted shuffle join is used: rows with hot
    or null keys are spread across all partitions, and the hot keys' lookup rows are replicated per salt.
    A sort-merge join is used only if the lookup's partitions are too large to hash in memory.

    If ``rows`` is expensive to count, pass ``traffic`` to use for hot key detection instead; each of its rows
    represents ``weight`` input rows. It may be the lookup itself, which is then computed only once.
    """
    traffic_is_lookup = traffic is lookup
    if not fits_broadcast(lookup):
        lookup = pin(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")

    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = hot_key_test(
        lookup if traffic_is_lookup else rows if traffic is None else traffic,
        keys,
        weight,
    )
    needs_salt = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    if is_hot is not None:
        needs_salt = needs_salt | is_hot
    # Unlike a random salt, this one is stable across task retries. Adding the partition ID
    # also spreads out exact duplicate rows.
    hash_columns = ", ".join(
        quote_identifiers(
            name for name in rows.columns if name in keys or name.endswith("_id")
        )
    )
    salt = F.when(
        needs_salt,
        F.expr(
            f"pmod(bigint(hash({hash_columns})) + spark_partition_id(), {num_salts})"
        ),
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(needs_salt, num_salts - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("_salt", exploded_salts)
    if estimated_size(lookup) <= HASHED_BYTES_PER_TASK * num_salts:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], "left")
        .drop("_salt")
    )
