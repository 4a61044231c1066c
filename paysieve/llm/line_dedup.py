"""Line-level deduplication across documents, backed by an incremental index of line hashes.

The index is an LSM tree of sorted *runs*: Parquet tables of ``key, holders, keeper`` (line hash, document count,
id of the document that retains the line). All runs are bucketed and sorted by key, so sort-merge joins need no
shuffle or sort. Each batch is anti-joined with every run to drop keys it cannot affect, and the rest is written as
a level 0 run. A full level is compacted into one run at the next level, so write amplification is logarithmic.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.files import glob, publish_text, read_text
from paysieve.llm.arrays import (
    WHITESPACE_CHARS,
    list_column,
    concat_ranges,
    struct_column,
)
from paysieve.llm.frames import (
    STEP_SETTINGS,
    apply_in_chunks,
    left_join_as_struct,
    materialise,
    materialised,
    text_version,
)
from paysieve.runtime import (
    settings,
    get_shuffle_partitions,
    create_small_dataframe,
    repartition_if_small,
    temporary_folder,
)

_RUN_SCHEMA = "key binary, holders bigint, keeper bigint"
# Lets sort-merge joins reuse the existing sort order within each bucket.
_MERGE_SETTINGS = STEP_SETTINGS | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": True
}


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for line deduplication. A line's key is its text, trimmed and ASCII-lowercased.

    If a key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents, its lines
    are removed from every document except the one with the largest id.
    """

    min_chars: int = 20
    min_documents: int = 3


def _line_keys(texts: pa.Array, min_chars: int) -> pa.ListArray:
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim(lines.flatten(), WHITESPACE_CHARS)
    offsets = lines.offsets.to_numpy()
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    key_bytes = (
        keys.take(eligible_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    digests = pa.array(
        [hashlib.blake2b(key, digest_size=16).digest() for key in key_bytes],
        pa.binary(),
    )
    line_numbers = concat_ranges(0, np.diff(offsets))[eligible_indices].astype(np.int32)
    return list_column(
        np.searchsorted(eligible_indices, offsets),
        struct_column(line=line_numbers, key=digests),
    )


def hash_lines(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return ``doc_id, version, line, key`` for each line that meets ``min_chars``; ``key`` is a 128-bit hash."""
    keys = apply_in_chunks(
        partial(_line_keys, min_chars=rule.min_chars),
        "text",
        "array<struct<line: int, key: binary>>",
    )
    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("bigint"), "text").filter(
            "doc_id IS NOT NULL"
        )
    )
    return texts.withColumn("version", text_version()).select(
        "doc_id", "version", F.inline(keys)
    )


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Combine two runs with a sort-merge join, summing document counts and keeping the largest id per key."""
    return one.join(
        other.toDF("key", "more", "rival").hint("merge"), "key", "full"
    ).selectExpr(
        "key",
        "coalesce(holders, 0) + coalesce(more, 0) AS holders",
        "greatest(keeper, rival) AS keeper",
    )


class LineIndex:
    """An index of line hashes stored as runs in ``folder``. The latest numbered manifest lists the active runs.

    Each manifest is written after its runs, so a batch commits atomically even if the job is interrupted.
    Assumes a single writer. Compacted runs stay on disk until the caller deletes them. A level is compacted when
    it reaches ``fanout`` runs. A new index uses the session's shuffle partition count as its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupRule = LineDedupRule(),
        fanout: int = 3,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rule = rule
        self.fanout = fanout
        self.manifest = {
            "rule": asdict(rule),
            "buckets": get_shuffle_partitions(spark),
            "batches": [],
            "levels": [],
        }
        if manifest_paths := glob(spark, f"{self.folder}/manifest-*.json"):
            self.manifest = json.loads(read_text(spark, manifest_paths[-1]))
        if self.manifest["rule"] != asdict(rule):
            raise ValueError(
                f"The index at {folder} was built by another rule: {self.manifest['rule']}"
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a table name that is dropped on exit. Spark only supports bucketing through its catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write_run(self, entries: DataFrame) -> str:
        with self._table_name() as run, settings(self.spark, _MERGE_SETTINGS):
            writer = entries.write.bucketBy(self.manifest["buckets"], "key").sortBy(
                "key"
            )
            writer.saveAsTable(run, format="parquet", path=f"{self.folder}/{run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (key) SORTED BY (key)"
                f" INTO {self.manifest['buckets']} BUCKETS LOCATION {{path}}",
                path=f"{self.folder}/{run}",
            )
            return self.spark.table(table_name)

    def _merged(self, runs: list[str]) -> DataFrame:
        return (
            reduce(_merge_runs, map(self._read_run, runs))
            if runs
            else create_small_dataframe(self.spark, [], _RUN_SCHEMA)
        )

    def runs(self) -> list[str]:
        """Return the names of the active runs, lowest level first."""
        return [run for level in self.manifest["levels"] for run in level]

    def news(self, lines: DataFrame) -> DataFrame:
        """Return a batch's index entries, skipping keys already common in a run with an equal or larger ``keeper``."""
        docs_by_key = lines.select("key", "doc_id").distinct().groupBy("key")
        entries = docs_by_key.agg(
            F.count("*").alias("holders"), F.max("doc_id").alias("keeper")
        )
        for run in self.runs():
            common_keys = self._read_run(run).filter(
                F.col("holders") >= self.rule.min_documents
            )
            resolved_keys = common_keys.selectExpr(
                "key AS settled_key", "keeper AS settled_keeper"
            ).hint("merge")
            entries = entries.join(
                resolved_keys,
                F.expr("key = settled_key AND keeper <= settled_keeper"),
                "left_anti",
            )
        return entries

    def add_lines(self, lines: DataFrame, batch: str) -> None:
        """Index a batch of lines already hashed by :func:`hash_lines`; see :meth:`add`."""
        if batch in self.manifest["batches"]:
            return
        levels = [*self.manifest["levels"], []]
        run = self._write_run(
            self.news(lines).repartition(self.manifest["buckets"], "key")
        )
        for level_index, level in enumerate(levels):
            if len(level) + 1 < max(self.fanout, 2):
                levels[level_index] = [*level, run]
                break
            run, levels[level_index] = self._write_run(self._merged([*level, run])), []
        batches = [*self.manifest["batches"], batch]
        manifest = self.manifest | {
            "batches": batches,
            "levels": levels if levels[-1] else levels[:-1],
        }
        publish_text(
            self.spark,
            f"{self.folder}/manifest-{len(batches):010d}.json",
            json.dumps(manifest),
        )
        self.manifest = manifest

    def add(self, documents: DataFrame, batch: str) -> None:
        """Index a batch of documents, idempotently by batch name. Batches must be disjoint but may come in any order."""
        self.add_lines(hash_lines(documents, self.rule), batch)

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to remove for each document version that has duplicates in ``lines``."""
        common_keys = self._merged(self.runs()).filter(
            F.col("holders") >= self.rule.min_documents
        )
        # Materialise as an unbucketed table so Spark can split skewed join keys across tasks.
        duplicates = lines.join(materialise(common_keys), "key").filter(
            "doc_id != keeper"
        )
        return duplicates.groupBy("doc_id", "version").agg(
            F.collect_set("line").alias("lines")
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove lines currently marked as common from already indexed documents; see :func:`drop_common_lines`."""
        return _remove_lines(
            documents, materialise(self.surplus(hash_lines(documents, self.rule)))
        )


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined, temp_col = left_join_as_struct(
        documents, duplicates, {"doc_id": F.col("doc_id"), "version": text_version()}
    )
    dropped_indices = F.col(temp_col)["lines"]
    lines = F.split(F.coalesce("text", F.lit("")), "\n")

    def join_retained_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    # Pass the lines as an argument so the text is split once. Capturing the expression could re-split it per line.
    output_columns = {
        "text": F.when(dropped_indices.isNull(), F.col("text")).otherwise(
            F.transform(F.array(lines), join_retained_lines)[0]
        ),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(temp_col)


@materialised
def _find_duplicates_in_batches(
    documents: DataFrame, rule: LineDedupRule, batches: int
) -> DataFrame:
    """Find duplicate lines, indexing id ranges in descending order so later batches can skip common lines."""
    spark = documents.sparkSession
    lines = materialise(hash_lines(documents, rule))
    index = LineIndex(spark, temporary_folder(spark), rule)
    lower_bounds = lines.agg(
        F.percentile_approx("doc_id", [i / batches for i in range(batches)])
    ).first()[0]
    for upper, lower in pairwise(
        [None, *sorted(set(lower_bounds or ()), reverse=True)]
    ):
        batch = lines.filter(F.col("doc_id") >= lower)
        index.add_lines(
            batch if upper is None else batch.filter(F.col("doc_id") < upper),
            f"from {lower}",
        )
    return index.surplus(lines)


def drop_common_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus using a temporary index. The result does not depend on ``batches``.

    Rewrites ``text`` with the retained lines and adds ``n_lines`` (the original count) and ``n_dropped``, replacing
    any columns with those names. Other columns pass through and no rows are dropped. Null or empty text counts as
    one empty line and is unchanged. Rows sharing an id count as one document. Rows with a null id are not indexed
    and keep all their lines.
    """
    return _remove_lines(
        documents, _find_duplicates_in_batches(documents, rule, batches)
    )
