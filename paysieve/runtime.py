"""Spark runtime helpers shared by all jobs: sessions, scratch storage and size estimates."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.files import make_temporary_folder, short_lived_folder

# Below this much input per core, a scan yields fewer tasks than there are cores.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20

# Without this setting, a duplicate key in a nested JSON value makes the whole object fail to parse.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_TEMPORARY_ROOTS: dict[str, str] = {}
_SCRATCH_LOCK = threading.RLock()
_SCOPE_ROOT: ContextVar[str | None] = ContextVar("scope_root", default=None)


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session. On a cluster, let ``spark-submit`` configure the session instead."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("paysieve")
        .config("spark.driver.memory", memory)
        .config(DUPLICATE_KEYS_SETTING, "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return spark


def submitted_session(app_name: str) -> SparkSession:
    """Get or create the session configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(DUPLICATE_KEYS_SETTING, "true")
        .getOrCreate()
    )


def _scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only a local session may lack one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SCRATCH_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="paysieve-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    return f"{_scratch_root(spark)}/paysieve-{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Return a scratch path that is deleted when the enclosing :func:`scratch_scope`, or else the application, ends."""
    with _SCRATCH_LOCK:
        app_id = spark.sparkContext.applicationId
        if app_id not in _TEMPORARY_ROOTS:
            _TEMPORARY_ROOTS[app_id] = make_temporary_folder(
                spark, _scratch_root(spark)
            )
    return f"{_SCOPE_ROOT.get() or _TEMPORARY_ROOTS[app_id]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary data that this thread materialized inside the ``with`` block."""
    with short_lived_folder(spark, _scratch_root(spark)) as root:
        token = _SCOPE_ROOT.set(root)
        try:
            yield
        finally:
            _SCOPE_ROOT.reset(token)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new path under the shared scratch root."""
    return out_dir or scratch_folder(spark, "output")


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table, which survives executor loss and has a known size."""
    path = temporary_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`pin`, this preserves partitioning and row order."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a stored table is based on its file sizes."""
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_size(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is too small for its scans to use every core."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        _estimated_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size())
    )
    return input_bytes < SMALL_INPUT_BYTES_PER_CORE * get_parallelism(df.sparkSession)


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    return (
        df.repartition(get_parallelism(df.sparkSession), *unique_key)
        if is_small(df)
        else df
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism: the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions in this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession, values: dict[str, Any]) -> SparkSession:
    """Create an isolated session with the configuration of ``spark``, overridden by ``values``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder that reused a running session may have recorded static configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
