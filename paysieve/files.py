"""File utilities for jobs, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

ARCHIVE_FOLDER = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def file_reader_options(suffix: str) -> dict[str, str]:
    """Return the file discovery options shared by all batch and streaming readers.

    Files ending in ``suffix`` are matched recursively. Files and folders starting with ``_`` or ``.`` are skipped.
    """
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"}


def find_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """List the files that a reader using :func:`file_reader_options` loads from ``path``, in sorted order."""
    if not exists(spark, path):
        return []
    return sorted(
        spark.read.options(**file_reader_options(suffix))
        .load(path, "binaryFile")
        .inputFiles()
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a hidden temporary folder under ``parent`` that is deleted when the application exits."""
    path = posixpath.join(parent, f"_paysieve-temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but the folder is deleted at the end of the ``with`` block."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _move_if_present(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(source_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")


@contextmanager
def replacing(
    spark: SparkSession, path: str, subfolders: Sequence[str] | None = None
) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path``, or only its ``subfolders``, on exit.

    Existing data stays in place until the write succeeds. It is then archived, never deleted, in a timestamped
    folder under :data:`ARCHIVE_FOLDER` next to ``path``. If ``path`` does not exist yet, it is yielded directly.
    """
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = f"{make_temporary_folder(spark, parent)}/{name}"
    yield staging_path
    archive_path = posixpath.join(
        parent, ARCHIVE_FOLDER, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}", name
    )
    for subpath in (
        [""] if subfolders is None else [f"/{subfolder}" for subfolder in subfolders]
    ):
        _move_if_present(spark, path + subpath, archive_path + subpath)
        _move_if_present(spark, staging_path + subpath, path + subpath)


def move_files(spark: SparkSession, source: str, target: str, pattern: str) -> None:
    """Move files matching a glob pattern from ``source`` to ``target``, preserving their relative paths."""
    depth = pattern.count("/") + 1
    for file in glob(spark, f"{source}/{pattern}"):
        _move_if_present(spark, file, posixpath.join(target, *file.split("/")[-depth:]))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _move_if_present(spark, staging_path, path)
