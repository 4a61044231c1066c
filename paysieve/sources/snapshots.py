"""Versioned tables in which each commit writes either a full snapshot or only the changed rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import exists, glob, publish_text, read_text
from paysieve.runtime import pin, create_small_dataframe
from paysieve.sources.tables import write_parquet

_COMMIT_MARKER = "_published.json"


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table with primary key ``keys``, stored as numbered Parquet directories (segments).

    Each version's commit marker lists its segments. The marker is written last and committed segments are
    immutable, so an interrupted write leaves either the old version or the new one. Assumes a single writer.
    Old versions are not cleaned up automatically.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}"

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        markers = glob(self.spark, f"{self.folder}/*/{_COMMIT_MARKER}")
        return int(markers[-1].split("/")[-2]) + 1 if markers else 0

    def _parts(self, before: int) -> list[list[int]]:
        """Return the version and row count of each segment in version ``before - 1``, oldest first."""
        return (
            json.loads(
                read_text(self.spark, f"{self._path(before - 1)}/{_COMMIT_MARKER}")
            )
            if before
            else []
        )

    def _stored(self, segments: list[list[int]]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(self._path(version))
            for version, _ in segments
        ]

    def _latest(self, dfs: list[DataFrame]) -> DataFrame:
        """Return the latest record for each key, with later DataFrames in ``dfs`` taking precedence."""
        if len(dfs) < 2:
            return (
                dfs[0] if dfs else create_small_dataframe(self.spark, [], self.schema)
            )
        columns = dfs[0].columns
        combined_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_turn", F.lit(i)) for i, df in enumerate(dfs)),
        )
        latest_values = (
            F.max_by(name, "_turn").alias(name)
            for name in columns
            if name not in self.keys
        )
        return combined_df.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read version ``before - 1`` (the latest by default), optionally filtered to the keys in ``among``."""
        segment_dfs = self._stored(
            self._parts(self.next_version() if before is None else before)
        )
        if among is not None:
            segment_dfs = [
                df.join(among, list(self.keys), "left_semi") for df in segment_dfs
            ]
        return self._latest(segment_dfs)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``updates_df`` as ``version`` (the next by default), unless that version is already committed.

        The updates are compacted only with recent segments of similar or smaller size. This keeps the number of
        segments per version low, and each row is rewritten a logarithmic number of times.
        """
        # Streaming state only advances when a batch is computed, so materialize replayed batches too.
        updates_df = pin(updates_df)
        version = self.next_version() if version is None else version
        if exists(self.spark, f"{self._path(version)}/{_COMMIT_MARKER}"):
            return
        segments = self._parts(version)
        to_compact = []
        row_count = updates_df.count()
        while segments and segments[-1][1].bit_length() <= row_count.bit_length():
            to_compact.insert(0, segments.pop())
            row_count += to_compact[0][1]
        write_parquet(
            self._latest([*self._stored(to_compact), updates_df]), self._path(version)
        )
        publish_text(
            self.spark,
            f"{self._path(version)}/{_COMMIT_MARKER}",
            json.dumps([*segments, [version, row_count]]),
        )
