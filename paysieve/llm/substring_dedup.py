"""Exact substring deduplication across documents, using matching statistics against suffix automata.

Matching every document against the automata of all earlier text would be quadratic, so text is partitioned first:

1. A window's *anchor* (its minimizer) is the smallest hash of the shorter word n-grams inside it. Identical
   windows have the same anchor, and adjacent windows usually share one.
2. An anchor's *owner* is the earliest document containing it. Windows whose anchor appears in no other document
   are not duplicates.
3. The owners' passages form reference shards of bounded size, each with a suffix automaton. Passages from the
   other documents are *queries*, matched against the automaton of their owner's shard.
4. A window not found in its owner may still occur in another document. These few windows repeat the same steps,
   anchored on the whole window, until all are resolved. Hashes are only used for routing; matching compares the
   actual words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    Words,
    lengths_to_offsets,
    run_start_mask,
    iter_chunks,
    ngram_hashes,
    list_column,
    concat_ranges,
    segment_ids,
    struct_column,
    find_true_runs,
)
from paysieve.llm.frames import (
    apply_in_chunks,
    left_join_as_struct,
    materialise,
    materialised,
    text_version,
)
from paysieve.llm.suffix_automaton import SuffixAutomaton
from paysieve.runtime import repartition_if_small

# Word budgets: per reference shard, across all broadcast shards, and per lane (one salted partition of the queries
# for a non-broadcast shard).
SHARD_WORDS = 40_000
BROADCAST_WORDS = 250_000
LANE_WORDS = 1_000_000

# A passage is keyed by its document, the version of that document's text, and the position of its first word.
_PASSAGE_KEYS = ["doc_id", "version", "start"]
_MATCH_SCHEMA = "doc_id bigint, version int, start bigint, end bigint, text binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _anchor_runs(texts: pa.Array, window: int, anchor_words: int) -> pa.ListArray:
    """Return each text's runs of consecutive windows that share an anchor, with their first and last positions."""
    words = Words.of(texts)
    hashes = ngram_hashes(words.hashes(), anchor_words)
    min_hashes = hashes.copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    counts = np.maximum(words.counts() - window + 1, 0)
    anchors = min_hashes[concat_ranges(words.bounds[:-1], counts)]
    positions = concat_ranges(0, counts).astype(np.int32)
    is_start = run_start_mask(anchors) | (positions == 0)
    first_idx = np.flatnonzero(is_start)
    last_idx = np.flatnonzero(np.roll(is_start, -1))
    runs = struct_column(
        anchor=anchors[first_idx].view(np.int64),
        first=positions[first_idx],
        last=positions[last_idx],
    )
    return list_column(np.searchsorted(first_idx, lengths_to_offsets(counts)), runs)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent runs with the same ``owner`` and ``home``, and extract them as passages."""
    for batch in batches:
        words, runs = Words.of(batch["text"]), batch["runs"].flatten()
        first, last, owner, home = (
            runs.field(name).to_numpy() for name in ("first", "last", "owner", "home")
        )
        row = segment_ids(batch["runs"].value_lengths().to_numpy())
        is_start = (
            run_start_mask(row)
            | run_start_mask(owner)
            | run_start_mask(home)
            | (first != np.roll(last, 1) + 1)
        )
        row = row[is_start]
        first = first[is_start]
        end = last[np.roll(is_start, -1)] + window
        byte_ranges = zip(
            words.starts[words.bounds[row] + first],
            words.ends[words.bounds[row] + end - 1],
        )
        doc_id = batch["doc_id"].to_numpy()[row]
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "version": batch["version"].take(row),
                "start": batch["start"].to_numpy()[row] + first,
                "n_words": end - first,
                "home": home[is_start],
                "is_reference": owner[is_start] == doc_id,
                "text": pa.array(
                    [words.data[start:stop].tobytes() for start, stop in byte_ranges],
                    pa.binary(),
                ),
            }
        )


@materialised
def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the passages of ``texts`` whose anchors occur in multiple documents, with the routing key ``home``.

    The key identifies a chunk of the owner's text, so shard size stays bounded even for a very long document.
    """
    kernel = partial(_anchor_runs, window=window, anchor_words=anchor_words)
    runs = apply_in_chunks(
        kernel, "text", "array<struct<anchor: bigint, first: int, last: int>>"
    )
    anchors_df = repartition_if_small(texts).select(*_PASSAGE_KEYS, F.inline(runs))
    owners_df = anchors_df.groupBy("anchor").agg(
        F.expr("min(doc_id) AS owner"),
        F.expr("max(doc_id) AS latest"),
        F.expr(f"min_by((start + first) DIV {SHARD_WORDS}, doc_id) AS stretch"),
    )
    shared_anchors_df = owners_df.filter("owner < latest").selectExpr(
        "anchor", "owner", "hash(owner, stretch) AS home"
    )
    routes_df = materialise(
        anchors_df.join(materialise(shared_anchors_df), "anchor")
        .repartition(*_PASSAGE_KEYS)
        .groupBy(*_PASSAGE_KEYS)
        .agg(
            F.expr("sort_array(collect_set(struct(first, last, owner, home))) AS runs")
        )
    )
    return texts.join(routes_df.hint("shuffle_hash"), _PASSAGE_KEYS).mapInArrow(
        partial(_extract_passages, window=window),
        "doc_id bigint, version int, start bigint, n_words int, home int, is_reference boolean, text binary",
    )


def _build_automaton(texts: list[bytes]) -> SuffixAutomaton:
    return SuffixAutomaton.of(bytes(text).split() for text in texts)


def _match_passages(
    queries: pa.Table, automata: Mapping[int, SuffixAutomaton], window: int
) -> pa.Table:
    """Match ``queries`` against their shards. Return matched spans with null text and unmatched ones with text."""
    rows, starts, ends, texts = [], [], [], []
    for row, (shard, text) in enumerate(
        zip(queries["shard"].to_pylist(), queries["text"].to_pylist())
    ):
        words = text.split()
        is_match = automata[shard].matching_statistics(words)[window - 1 :] >= window
        for run_start, run_end in pairwise(
            [*np.flatnonzero(run_start_mask(is_match)), len(is_match)]
        ):
            rows.append(row)
            starts.append(run_start)
            ends.append(run_end + window - 1)
            texts.append(
                None if is_match[run_start] else b" ".join(words[run_start : ends[-1]])
            )
    passage_keys = queries.select(_PASSAGE_KEYS).take(pa.array(rows, pa.int64()))
    offset = passage_keys["start"].to_numpy()
    return pa.table(
        {
            "doc_id": passage_keys["doc_id"],
            "version": passage_keys["version"],
            "start": offset + np.array(starts, np.int64),
            "end": offset + np.array(ends, np.int64),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _match_by_broadcast(passages_df: DataFrame, window: int) -> DataFrame:
    """Broadcast the automata of a few shards and match their query passages without shuffling them."""
    references = (
        passages_df.filter("is_reference")
        .groupBy("shard")
        .agg(F.collect_list("text"))
        .collect()
    )
    broadcast_automata = passages_df.sparkSession.sparkContext.broadcast(
        {shard: tuple(_build_automaton(texts)) for shard, texts in references}
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            automata = {
                shard: SuffixAutomaton(*fields)
                for shard, fields in broadcast_automata.value.items()
            }
            yield from _match_passages(pa.table(batch), automata, window).to_batches()

    return passages_df.filter("NOT is_reference").mapInArrow(
        match_partition, _MATCH_SCHEMA
    )


def _match_in_lanes(passages_df: DataFrame, window: int) -> DataFrame:
    """Salt each shard's queries into ``lanes`` groups, replicate its reference passages to each, and match them."""

    def match_lane(lane: pa.Table) -> pa.Table:
        is_reference = lane["is_reference"].to_numpy()
        automaton = _build_automaton(lane["text"].filter(is_reference).to_pylist())
        return _match_passages(
            lane.filter(~is_reference), {lane["shard"][0].as_py(): automaton}, window
        )

    salts = F.expr(
        "if(is_reference, sequence(0L, lanes - 1), array(pmod(xxhash64(doc_id, start), lanes)))"
    )
    return (
        passages_df.withColumn("lane", F.explode(salts))
        .groupBy("shard", "lane")
        .applyInArrow(match_lane, _MATCH_SCHEMA)
    )


@materialised
def _run_match_pass(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Run one routing and matching pass. The most queried shards are broadcast, up to :data:`BROADCAST_WORDS`."""
    passages_df = _find_candidate_passages(texts, window, anchor_words)
    n_reference_words = (
        passages_df.filter("is_reference").agg(F.sum("n_words")).first()[0] or 0
    )
    passages_df = passages_df.withColumn(
        "shard", F.pmod("home", F.lit(n_reference_words // SHARD_WORDS + 1))
    )
    shard_stats_df = materialise(
        passages_df.groupBy("shard").agg(
            F.expr("sum(if(is_reference, n_words, 0)) AS size"),
            F.expr("sum(if(is_reference, 0, n_words)) AS traffic"),
        )
    )
    hot_shards = shard_stats_df.orderBy(F.desc("traffic"), "shard").take(
        2 * BROADCAST_WORDS // SHARD_WORDS + 1
    )
    totals = accumulate(shard.size for shard in hot_shards)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, total in zip(hot_shards, totals)
            if total <= BROADCAST_WORDS
        ]
    )
    lanes_df = shard_stats_df.filter(~is_broadcast).selectExpr(
        "shard", f"ceil(traffic / {LANE_WORDS}) AS lanes"
    )
    broadcast_results_df = _match_by_broadcast(passages_df.filter(is_broadcast), window)
    return broadcast_results_df.union(
        _match_in_lanes(passages_df.join(lanes_df, "shard"), window)
    )


@materialised
def _find_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return the word spans that also occur in an earlier document, for each text that has any. Spans may overlap."""
    pending_df = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"),
        text_version().alias("version"),
        F.expr("0L AS start"),
        "text",
    )
    pass_results = [_run_match_pass(pending_df, window, anchor_words=(window + 1) // 2)]
    while (
        pending_df := pass_results[-1].filter("text IS NOT NULL").drop("end")
    ).count():
        pass_results.append(_run_match_pass(pending_df, window, anchor_words=window))
    matched_df = reduce(DataFrame.union, pass_results).filter("text IS NULL")
    return matched_df.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, list[list[int]]]:
    """Remove the words in ``spans`` and their trailing whitespace. Return the remaining text and the merged spans."""
    starts = np.append(Words.of(pa.array([text])).starts, len(text))
    is_removed = np.zeros(len(starts) - 1, bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    merged_spans = find_true_runs(is_removed)
    bounds = [0, *starts[np.ravel(merged_spans)], len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        merged_spans,
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the remaining text, original word count and merged removed spans for each text."""
    originals = texts.cast(pa.binary()).to_pylist()
    results = [
        _remove_spans(text, matches) if matches else (text, [])
        for text, matches in zip(originals, spans.to_pylist())
    ]
    bounds = np.array(
        [span for _, merged in results for span in merged], np.int64
    ).reshape(-1, 2)
    return struct_column(
        text=pa.array([text for text, _ in results], pa.binary()).view(pa.string()),
        n_words=np.concatenate(
            [Words.of(chunk).counts() for chunk in iter_chunks(texts)]
        ),
        removed_spans=list_column(
            lengths_to_offsets([len(merged) for _, merged in results]),
            struct_column(start=bounds[:, 0], end=bounds[:, 1]),
        ),
    )


def remove_repeated_passages(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared exactly, against the original input. Sets ``text`` to the remaining text, preserving its
    whitespace and line breaks. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the merged
    spans as ``[start, end)`` word positions. Existing columns with those names are replaced; others pass through.

    Null text stays null and has zero words. Repeats within a text, or between rows with the same id, are not removed.
    Rows with a null id are neither modified nor matched against. No row is dropped, regardless of its length.
    """
    join_keys = {"doc_id": F.col("doc_id"), "version": text_version()}
    joined_df, temp_name = left_join_as_struct(
        documents, _find_repeated_spans(documents, min_words), join_keys
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, f"text string, n_words bigint, removed_spans {_SPANS_TYPE}"
    )
    temp_col = F.col(temp_name)
    n_removed = F.aggregate(
        temp_col["removed_spans"],
        F.expr("0L"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    output_cols = {
        "text": temp_col["text"],
        "n_words": temp_col["n_words"],
        "n_removed": n_removed,
    }
    return (
        joined_df.withColumn(temp_name, remove_spans_udf("text", temp_col["spans"]))
        .withColumns(output_cols | {"removed_spans": temp_col["removed_spans"]})
        .drop(temp_name)
    )
