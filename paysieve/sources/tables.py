"""Helpers for reading Parquet tables with their declared schemas and writing results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.files import file_reader_options, find_files, replacing
from paysieve.functions.amounts import nan_to_null
from paysieve.functions.names import quote_identifiers
from paysieve.runtime import get_parallelism, is_small


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def clean_amounts(transactions: DataFrame) -> DataFrame:
    """Replace NaN amounts with null, as every operator expects."""
    return transactions.withColumn("tx_amount", nan_to_null("tx_amount"))


def with_file_date(df: DataFrame) -> DataFrame:
    """Fill in a missing or null ``file_date`` from the source file path. ``df`` must come directly from a file read."""
    path_date = F.expr(
        r"try_to_date(regexp_extract(_metadata.file_path, r'.*[/=](\d{4}-\d\d-\d\d)[./]', 1))"
    )
    has_file_date = "file_date" in map(str.lower, df.columns)
    return df.withColumn(
        "file_date", F.coalesce("file_date", path_date) if has_file_date else path_date
    )


def load_transactions(
    spark: SparkSession, path: str, extra_columns: bool = False
) -> DataFrame:
    """Recursively load daily transaction Parquet files. Raises if none exist or a required column is missing.

    With ``extra_columns``, schemas are merged across files and undeclared columns are kept.
    ``file_date`` is the only partition column read from directory names.
    """
    if not find_files(spark, path, ".parquet"):
        raise FileNotFoundError(
            f"There are no daily transaction files (*.parquet) at {path}"
        )
    raw_df = spark.read.parquet(
        path, mergeSchema=extra_columns, **file_reader_options(".parquet")
    )
    missing_columns = {"tx_id", *schemas.PAYMENT_COLUMNS} - {
        name.lower() for name in raw_df.columns
    }
    if missing_columns:
        raise ValueError(
            f"The transaction files at {path} lack the columns {sorted(missing_columns)}"
        )
    if not extra_columns:
        raw_df = spark.read.schema(schemas.TRANSACTIONS).parquet(
            path, **file_reader_options(".parquet")
        )
    return clean_amounts(with_file_date(raw_df))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``card_transactions`` table from ``data_dir``, replacing NaN amounts with null."""
    return clean_amounts(read_table(spark, data_dir, "card_transactions"))


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*quote_identifiers(df.columns))
    )


def write_parquet(df: DataFrame, path: str, divided_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned by the ``divided_by`` column."""
    with replacing(df.sparkSession, path) as target:
        df.write.parquet(target, partitionBy=divided_by)


def write_table(
    df: DataFrame, out_dir: str, table_name: str, divided_by: str | None = None
) -> DataFrame:
    """Overwrite a table in ``out_dir`` and return a DataFrame backed by the written files."""
    write_parquet(df, table_path(out_dir, table_name), divided_by)
    return read_back(df, table_path(out_dir, table_name))


def write_json_lines(
    df: DataFrame, out_dir: str, table_name: str, read_as: str | None = None
) -> DataFrame:
    """Like :func:`write_table`, but write JSON Lines without null fields. ``read_as`` overrides the read schema."""
    path = f"{out_dir.rstrip('/')}/{table_name}"
    with replacing(df.sparkSession, path) as target:
        df.write.json(target, ignoreNullFields=True)
    return df.sparkSession.read.schema(read_as or df.schema).json(path)


def rebalance_by_file_date(df: DataFrame) -> DataFrame:
    """Rebalance for a write partitioned by ``file_date``: one task per small partition, several per large one."""
    if is_small(df):
        return df.repartition(get_parallelism(df.sparkSession), "file_date")
    return df.hint("rebalance", "file_date")


def replace_days(df: DataFrame, path: str, days: Sequence[date]) -> None:
    """Overwrite the ``file_date`` partitions for ``days``, clearing those for which ``df`` has no rows."""
    with replacing(
        df.sparkSession, path, [f"file_date={day}" for day in days]
    ) as target:
        df.write.parquet(target, partitionBy="file_date")
