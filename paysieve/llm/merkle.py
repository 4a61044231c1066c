"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The levels below the root are sections, paragraphs and sentences. A paragraph is a line plus its trailing newlines.
Sections use content-defined chunking: they end at an empty line or at one in eight paragraphs, selected by hash,
so an insertion does not change later sections. Trees are built and compared row by row, in any DataFrame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paysieve.llm.frames import apply_in_chunks

# A sentence ends at ".", "?", "!" or the end of a line, and includes trailing spaces and newlines.
_SENTENCE = re.compile(r"(?=.)[^.?!\n]*+[.?!]*+ *+\n*+", re.DOTALL)
PARAGRAPHS_PER_SECTION = 8

# Each level stores its node hashes (truncated to 64 bits) and exclusive end offsets (in code points).
_LEVEL = pa.struct({"hashes": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())})
_LEVELS = ("sections", "paragraphs", "sentences")
_TREE = pa.struct({"root": pa.string()} | dict.fromkeys(_LEVELS, _LEVEL))
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_COMPARISON = pa.struct({"likeness": pa.float64(), "removed": _SPANS, "added": _SPANS})

Level = tuple[np.ndarray, np.ndarray]
Span = tuple[int, int]


def _parents(
    tag: bytes, hashes: list[bytes], ends: list[int], is_boundary: list[bool]
) -> tuple[list[bytes], list[int]]:
    """Return the parent level's hashes and end offsets. Each parent ends at a boundary node or the last node."""
    splits = [
        position
        for position, is_last in enumerate(is_boundary, 1)
        if is_last or position == len(is_boundary)
    ]
    digests = [
        sha256(tag + b"".join(hashes[start:end])).digest()
        for start, end in pairwise([0, *splits])
    ]
    return digests, [ends[split - 1] for split in splits]


def _build_tree(text: str) -> dict:
    """Build a text's Merkle tree. Each level has its own hash prefix to prevent collisions across levels."""
    sentence_texts = _SENTENCE.findall(text)
    sentences = [sha256(b"0" + s.encode()).digest() for s in sentence_texts], list(
        accumulate(map(len, sentence_texts))
    )
    paragraphs = _parents(b"1", *sentences, [s[-1] == "\n" for s in sentence_texts])
    is_section_end = [
        text.endswith("\n\n", 0, end) or digest[-1] % PARAGRAPHS_PER_SECTION == 0
        for digest, end in zip(*paragraphs)
    ]
    sections = _parents(b"2", *paragraphs, is_section_end)
    return {"root": sha256(b"3" + b"".join(sections[0])).hexdigest()} | {
        name: {"hashes": np.frombuffer(b"".join(hashes), np.int64)[::4], "ends": ends}
        for name, (hashes, ends) in zip(_LEVELS, (sections, paragraphs, sentences))
    }


def merkle_tree(text: Column | str) -> Column:
    """Return a text's Merkle tree as a struct of ``root`` (hex), ``sections``, ``paragraphs`` and ``sentences``.

    Every character is hashed, including whitespace. Null is treated as empty text, whose tree has only a root.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array([_build_tree(text or "") for text in texts.to_pylist()], _TREE)

    return apply_in_chunks(
        build_trees, F.make_valid_utf8(text), from_arrow_type(_TREE).simpleString()
    )


def _levels_by_row(trees: pa.StructArray) -> Iterator[tuple[Level, ...]]:
    def iter_rows(list_array: pa.ListArray) -> Iterator[np.ndarray]:
        values = list_array.values.to_numpy()
        return (
            values[start:end] for start, end in pairwise(list_array.offsets.to_numpy())
        )

    return zip(*(zip(*map(iter_rows, trees.field(name).flatten())) for name in _LEVELS))


def _nodes_in_spans(level: Level, spans: list[Span] | None) -> list[tuple[int, Span]]:
    """Return ``(hash, span)`` for the level's nodes within ``spans``, or for all nodes if ``spans`` is None."""
    hashes = level[0].tolist()
    offsets = [0, *level[1].tolist()]
    node_ranges = (
        [(0, len(hashes))]
        if spans is None
        else level[1].searchsorted(spans, side="right").tolist()
    )
    return [
        (hashes[i], (offsets[i], offsets[i + 1]))
        for node_range in node_ranges
        for i in range(*node_range)
    ]


def _unmatched_spans(
    nodes: list[tuple[int, Span]], other_nodes: list[tuple[int, Span]]
) -> list[Span]:
    """Return the spans of ``nodes`` minus ``other_nodes`` (a multiset difference by hash), merging adjacent spans."""
    remaining_counts = Counter(digest for digest, _ in other_nodes)
    spans = []
    for digest, (start, end) in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    return spans


def _diff_trees(
    old: tuple[Level, ...], new: tuple[Level, ...]
) -> tuple[float, list[Span], list[Span]]:
    removed = added = None
    for old_level, new_level in zip(old, new):
        old_nodes = _nodes_in_spans(old_level, removed)
        new_nodes = _nodes_in_spans(new_level, added)
        removed, added = _unmatched_spans(old_nodes, new_nodes), _unmatched_spans(
            new_nodes, old_nodes
        )
    total_length = sum(int(ends[-1]) for _, ends in (old[0], new[0]) if len(ends))
    return (
        1 - sum(end - start for start, end in removed + added) / max(total_length, 1),
        removed,
        added,
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, descending only into unmatched nodes. The original texts are not needed.

    Returns a struct. ``removed`` and ``added`` are the ``[start, end)`` code point spans found only in the old or
    only in the new text. ``likeness`` is the fraction of both texts outside those spans, from 0 to 1. Moved content
    counts as unchanged. Two empty texts score 1, and a null tree is treated as the tree of an empty text.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(_diff_trees, _levels_by_row(old_trees), _levels_by_row(new_trees))
            ),
            _COMPARISON,
        )

    return F.arrow_udf(compare, from_arrow_type(_COMPARISON))(old, new)


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``doc_id, tree`` snapshots, returning ``change`` and the :func:`compare_trees` fields per changed id.

    ``change`` is ``added``, ``removed`` or ``edited``. Ids with equal roots are omitted without comparing their
    subtrees. Duplicate ids resolve to the row with the smallest root. Rows with a null id or tree are ignored, as
    are other columns.
    """

    def deduplicate_by_id(trees: DataFrame, alias: str) -> DataFrame:
        return (
            trees.select("doc_id", "tree")
            .dropna()
            .groupBy("doc_id")
            .agg(F.min_by("tree", "tree.root").alias(alias))
        )

    return (
        deduplicate_by_id(old, "old")
        .join(deduplicate_by_id(new, "new"), "doc_id", "full")
        .where("old.root IS DISTINCT FROM new.root")
        .select(
            "doc_id",
            F.expr(
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'edited' END AS change"
            ),
            compare_trees("old", "new").alias("comparison"),
        )
        .select("doc_id", "change", "comparison.*")
    )
