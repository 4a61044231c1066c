"""Byte-level BPE: encode texts to token ids with byte offsets, and decode ids back to bytes.

Ids match tiktoken's for the same rank file, excluding special tokens. No shuffle is required, and
only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysieve.files import read_text
from paysieve.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    iter_chunks,
    list_column,
    flatten_to_bytes,
    struct_column,
)
from paysieve.llm.frames import apply_in_chunks
from paysieve.llm.pretokenizer import Pretokenizer

# Each task resets its cache of merged pieces when it exceeds this size.
CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 130

# Pieces up to this many bytes use the vectorised merge, whose cost is quadratic in piece length.
_MAX_SHORT_PIECE_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max


class Encoder:
    """Per-task BPE encoder with a cache of merged pieces. ``tokens[i]`` holds the bytes of id ``i``, or null."""

    def __init__(
        self, tokens: pa.Array, merges: np.ndarray, pretokenizer: Pretokenizer
    ) -> None:
        self.tokens = tokens
        self.pretokenizer = pretokenizer
        self.ranks = {
            token: rank
            for rank, token in enumerate(tokens.to_numpy(zero_copy_only=False))
            if token
        }
        self.lengths = pc.binary_length(tokens).fill_null(0).to_numpy()
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self.pairs = pd.Index(merges[:, 0] * len(tokens) + merges[:, 1])
        self.merged = np.append(merges[:, 2], _NO_MERGE)
        # A piece found in the vocabulary maps directly to its id, even if merging would not produce that token.
        self.whole = {
            token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()
        }
        self.cache = dict(self.whole)
        self.cached_bytes = 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[self.pairs.get_indexer(left * len(self.lengths) + right)]

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Encode a batch of pieces to packed ids. Each pass merges the leftmost lowest-rank pair of every piece."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_indices = np.arange(len(pieces))
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        packed = [b""] * len(pieces)
        while len(piece_indices):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks, merge_pos = np.divmod(
                np.minimum.reduceat(
                    ranks * len(ids) + np.arange(len(ids)), offsets[:-1]
                ),
                len(ids),
            )
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_pos = merge_pos[can_merge]
            finished_bytes = ids[~keep_mask].astype("<u4").tobytes()
            finished_offsets = 4 * lengths_to_offsets(lengths[~can_merge])
            for piece_index, (start, end) in zip(
                piece_indices[~can_merge].tolist(), pairwise(finished_offsets.tolist())
            ):
                packed[piece_index] = finished_bytes[start:end]
            ids[merge_pos], keep_mask[merge_pos + 1] = min_ranks[can_merge], False
            ranks[merge_pos - 1] = self._pair_ranks(ids[merge_pos - 1], ids[merge_pos])
            ranks[merge_pos] = self._pair_ranks(
                ids[merge_pos], ids[(merge_pos + 2) % len(ids)]
            )
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            piece_indices = piece_indices[can_merge]
            lengths = lengths[can_merge] - 1
        return packed

    def merge_long(self, piece: bytes) -> bytes:
        """Encode one piece of any length to packed ids, using a min-heap of candidate merges."""
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, ends[start], end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end],
            "<u4",
        ).tobytes()

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed ids of distinct pieces, merging only those that are not cached."""
        if self.cached_bytes > CACHE_BYTES:
            self.cache, self.cached_bytes = dict(self.whole), 0
        cache_misses = [piece for piece in pieces if piece not in self.cache]
        short_pieces = [
            piece for piece in cache_misses if len(piece) <= _MAX_SHORT_PIECE_BYTES
        ]
        self.cache.update(zip(short_pieces, self.merge_short(short_pieces)))
        self.cache.update(
            (piece, self.merge_long(piece))
            for piece in cache_misses
            if len(piece) > _MAX_SHORT_PIECE_BYTES
        )
        self.cached_bytes += _BYTES_PER_CACHE_ENTRY * len(cache_misses) + 5 * sum(
            map(len, cache_misses)
        )
        return [self.cache[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids`` and their starting byte ``offsets``."""
        data, text_offsets = flatten_to_bytes(texts)
        piece_offsets = np.append(
            self.pretokenizer.piece_starts(data, text_offsets), len(data)
        )
        pieces = binary_column(piece_offsets, data).dictionary_encode()
        distinct_packed = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, packed_offsets = flatten_to_bytes(
            pa.array(distinct_packed, pa.large_binary()).take(pieces.indices)
        )
        ids = packed.view("<i4")
        list_offsets = packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4
        byte_offsets = lengths_to_offsets(self.lengths[ids])[:-1] - np.repeat(
            text_offsets[:-1], np.diff(list_offsets)
        )
        return struct_column(
            ids=list_column(list_offsets, ids),
            offsets=list_column(list_offsets, byte_offsets.astype(np.int32)),
        )

    def encode_and_verify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids`` and whether they decode back to the original text."""
        ids = self.encode(texts).field("ids")
        round_trips = pc.equal(
            decode_ids(ids, self.tokens), texts.cast(pa.binary()).fill_null(b"")
        )
        return struct_column(ids=ids, round_trips=round_trips)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``packed_ids`` and the bytes ``decoded`` from those ids."""
        ids = self.encode(texts).field("ids")
        packed = binary_column(
            4 * ids.offsets.to_numpy().astype(np.int64),
            ids.values.to_numpy().astype("<u4"),
        )
        return struct_column(packed_ids=packed, decoded=decode_ids(ids, self.tokens))


def decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes by gathering all tokens at once and splitting at the list boundaries."""
    token_bytes = tokens.take(ids.flatten())
    if token_bytes.null_count:
        raise ValueError("An id is null or belongs to no token")
    data, offsets = flatten_to_bytes(token_bytes)
    return binary_column(
        offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())], data
    )


def build_vocabulary_tables(ranks: dict[bytes, int]) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens indexed by id, and a table of ``left id, right id, merged id`` for every possible merge."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    id_to_token = {rank: token for token, rank in ranks.items()}
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
    ), np.array(merges, np.int64).reshape(-1, 3)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = map(str.split, read_text(spark, path).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairCodec:
    """Column functions that encode and decode using one rank file. Rows are independent, so any DataFrame works."""

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        tokens, merges = build_vocabulary_tables(read_ranks(spark, ranks_path))
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._rules = spark.sparkContext.broadcast(
            (merges, tuple(Pretokenizer.build()))
        )

    def _in_tasks(
        self,
        method: Callable[[Encoder, pa.Array], pa.Array],
        text: Column | str,
        return_type: str,
    ) -> Column:
        tokens, rules = self._tokens, self._rules

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            (merges, pretokenizer_tables), encoder = rules.value, None
            for batch in batches:
                encoder = encoder or Encoder(
                    tokens.value, merges, Pretokenizer(*pretokenizer_tables)
                )
                yield from (method(encoder, texts) for texts in iter_chunks(batch))

        return F.arrow_udf(encode, return_type)(F.make_valid_utf8(text))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to a struct of token ``ids`` and their starting UTF-8 byte ``offsets``.

        Tokens ``i`` up to ``j`` decode to the bytes from ``offsets[i]`` up to ``offsets[j]``. A null or empty
        text has no tokens, and invalid UTF-8 is converted to replacement characters.
        """
        return self._in_tasks(
            Encoder.encode, text, "ids array<int>, offsets array<int>"
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Like :meth:`encode`, but return ``round_trips`` (whether the ids decode to the text) instead of offsets."""
        return self._in_tasks(
            Encoder.encode_and_verify, text, "ids array<int>, round_trips boolean"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Run :meth:`encode` and then :meth:`decode` in one Python worker instead of two.

        Returns a struct of ``packed_ids`` (the ids as little-endian uint32 values) and the ``decoded`` bytes.
        """
        return self._in_tasks(
            Encoder.round_trip, text, "packed_ids binary, decoded binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to bytes. A null or empty array returns empty bytes; an unknown id fails the job.

        The result is binary because a slice of a text's tokens may end in the middle of a multi-byte character.
        """
        tokens = self._tokens
        return apply_in_chunks(
            lambda id_lists: decode_ids(id_lists, tokens.value), ids, "binary"
        )
