"""NumPy building blocks for tasks: the bytes, words and hashes of a column of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that separate words, and a run of them as a regular expression.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Tasks work on about this many bytes at a time, so that their temporary arrays stay small.
CHUNK_SIZE = 1 << 20
_ROW_OVERHEAD = 64

_NON_WHITESPACE_TABLE = bytes(chr(byte) not in WHITESPACE_CHARS for byte in range(256))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(column: pa.Array) -> Iterator[pa.Array]:
    """Cut a column of texts or lists into runs of whole rows of about :data:`CHUNK_SIZE` bytes or elements."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD)[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(starts // CHUNK_SIZE)), len(column)]
    ):
        yield column[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive segments of these lengths, the segment of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_true_runs(flags: np.ndarray) -> list[list[int]]:
    """The start and the end of each maximal run of true flags."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def list_column(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_column(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """One byte string per segment of ``data``, without copying it."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each position, a hash of the ``size`` values that start there; zeros stand in beyond the end."""
    grams = hashes.copy()
    for step in range(1, size):
        grams *= _GOLDEN_RATIO
        grams[:-step] += hashes[step:]
    return mix64(grams)


class Words(NamedTuple):
    """The words of several texts as slices of ``data``; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = _NON_WHITESPACE_TABLE) -> Words:
        """The maximal runs of the bytes that are flagged in ``word_bytes``: by default, all but blanks."""
        data, text_bounds = flatten_to_bytes(texts)
        inside = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[text_bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(inside & ~joined[1:]) + 1,
            np.searchsorted(starts, text_bounds),
        )

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        at_every_byte = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return at_every_byte[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a number, with the first byte lowest."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + lengths.astype(np.uint64) * _GOLDEN_RATIO)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        rest = self._eight_bytes(self.starts[word] + offset, self.ends[word])
        np.add.at(
            hashes, word, mix64(rest + mix64(hashes[word] + offset.astype(np.uint64)))
        )
        return hashes
