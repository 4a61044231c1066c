"""Global row positions and running totals for tables too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.files import replacing
from paysieve.operators.skew import join_lookup
from paysieve.runtime import (
    get_parallelism,
    is_small,
    pin,
    create_small_dataframe,
    temporary_folder,
)

SLICE_COLUMN = "_slice"


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.asc_nulls_last(name) for name in names]


def _repartition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, with one partition per core for small inputs; otherwise Spark picks the count."""
    partition_args = [get_parallelism(df.sparkSession)] if is_small(df) else []
    return df.repartitionByRange(*partition_args, *order)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    output_col: str,
    sorted_path: str | None = None,
) -> DataFrame:
    """Add each row's zero-based position in the total ordering given by ``order``.

    The sorted rows are written to ``sorted_path`` or a temporary directory. A position is the row's index
    in its file plus the row count of all preceding files; only one count per file is collected to the driver.
    """
    spark = df.sparkSession
    path = sorted_path or temporary_folder(spark)
    with replacing(spark, path) as target:
        _repartition_by_range(df, order).sortWithinPartitions(*order).write.parquet(
            target
        )
    sorted_df = spark.read.schema(df.schema).parquet(path)
    indexed_df = sorted_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )

    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=lambda file: (len(file), file))
    start_offsets = accumulate((row_counts[file] for file in files), initial=0)
    offsets_df = create_small_dataframe(
        spark, zip(files, start_offsets), "_file string, _start bigint"
    )
    joined_df = join_lookup(indexed_df, offsets_df, ["_file"])
    return joined_df.select(*df.columns, F.expr(f"_start + _index AS {output_col}"))


def assign_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and store each row's partition id (its slice) in :data:`SLICE_COLUMN`.

    Range boundaries are sampled, so the result is materialized to ensure every consumer sees the same slices.
    """
    return pin(
        _repartition_by_range(df, order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def repartition_by_slice(df: DataFrame, like: DataFrame) -> DataFrame:
    """Use one partition per slice of the materialized table ``like``; hash partitioning would cause skew."""
    return df.repartitionById(max(1, len(like.inputFiles())), SLICE_COLUMN)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums within a small number of arbitrarily large groups, such as models or classes.

    ``order`` must be unique within a group, and ``group_cols`` must be non-null. ``sums`` maps each output column
    to the SQL expression to sum, up to and including the current row; ``all_<column>`` is the group total.
    Sums are computed per slice, then offset by the totals of the group's preceding slices.
    """
    sliced_df = assign_slices(df, [*group_cols, *order])
    keys = [*group_cols, SLICE_COLUMN]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    preceding_window = f"{group_window} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        sliced_df.groupBy(*keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()))
        .selectExpr(
            *keys,
            *(
                f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS _earlier_{name}"
                for name in sums
            ),
            *(f"sum({name}) OVER ({group_window}) AS all_{name}" for name in sums),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_slice(join_lookup(sliced_df, offsets_df, keys), like=sliced_df)
        .withColumns(
            {
                name: F.expr(f"sum({expr})").over(cumulative_window)
                for name, expr in sums.items()
            }
        )
        .withColumns(
            {name: F.expr(f"coalesce({name}, 0) + _earlier_{name}") for name in sums}
        )
        .drop(SLICE_COLUMN, *(f"_earlier_{name}" for name in sums))
    )
