"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import iter_chunks
from paysieve.runtime import scratch_scope, settings, temporary_folder

# Spark config used while materialising a step: keep Arrow batches small and clean up shuffle files afterwards.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

# Maximum number of 64-bit words in the bitmap that :func:`filter_by_doc_ids` uses to prefilter rows.
SCREEN_WORDS = 1 << 20


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Defaults to shared scratch storage, which survives executor loss."""
    spark = df.sparkSession
    path = path or temporary_folder(spark)
    with settings(spark, STEP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialised(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result and clean up its scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = temporary_folder(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return materialise(step(df, *args, **kwargs), path)

    return wrapper


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to chunks of a string or array column. It must return one ``return_type`` value per row."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(batch)])

    return F.arrow_udf(process_batch, return_type)(column)


def text_version() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text")


def left_join_as_struct(
    df: DataFrame, right_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` as a single, uniquely named struct column, and return the result and that column name.

    ``join_keys`` maps each key column of ``right_df`` to the expression over ``df`` that it must equal. The right
    side grows with the corpus, so it is never broadcast; a shuffle hash join avoids sorting the texts.
    """
    struct_name = unused_column_name(df)
    struct_df = right_df.select(F.struct("*").alias(struct_name)).hint("shuffle_hash")
    return (
        df.join(
            struct_df,
            [expr == F.col(struct_name)[key] for key, expr in join_keys.items()],
            "left",
        ),
        struct_name,
    )


def filter_by_doc_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids_df``, prefiltering to avoid shuffling the other rows' texts.

    The ids grow with the corpus, so only a bounded-size bitmap of their hashes is broadcast. An exact semi join
    then removes the few false positives.
    """
    struct_name = unused_column_name(df)
    id_hash = F.xxhash64("doc_id")
    word_idx = F.pmod(F.shiftright(id_hash, 6), F.lit(SCREEN_WORDS))
    bit_mask = F.expr("1L << int(xxhash64(doc_id) & 63)")
    bitmap_df = (
        ids_df.groupBy(word_idx.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .select(F.struct("*").alias(struct_name))
    )
    is_bit_set = (word_idx == F.col(struct_name)["word"]) & (
        bit_mask.bitwiseAND(F.col(struct_name)["bits"]) != 0
    )
    candidates_df = df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")
    return candidates_df.join(ids_df.hint("shuffle_hash"), "doc_id", "left_semi")


def unused_column_name(df: DataFrame) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    name = "_helper"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
