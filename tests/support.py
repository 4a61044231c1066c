"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve import schemas
from paysieve.runtime import create_small_dataframe
from paysieve.sources.releases import open_release


def data_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(
    spark: SparkSession, path: Path, schema: str, rows: Iterable[Sequence]
) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_small_dataframe(spark, rows, schema).toArrow(), path)


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write each table as Parquet using its registered schema and return the data directory."""
    for name, rows in tables.items():
        write_rows(spark, data_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(data_dir)


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect a small DataFrame into a dict of rows indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {df}", df=df).first()[0]


def stop(*arguments):
    """Simulate a crash when patched in place of a job step."""
    raise KeyboardInterrupt


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the latest published tables in a data directory."""
    release = open_release(SparkSession.active(), data_dir)
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(release.home(name), f"{name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
