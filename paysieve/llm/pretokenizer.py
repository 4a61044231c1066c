r"""Vectorized pre-tokenization for byte-level BPE. Merges are applied within each pre-token.

The pre-tokens are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex engine is used. Each code point is assigned a character class that also encodes the pattern's
lookahead. Each class defines a transition function of a small DFA. Function composition is associative, so a
single prefix scan gives the state before every code point, and a lookup table marks where pre-tokens start.
"""

from __future__ import annotations

from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English contraction suffixes, without the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. Whitespace directly before non-whitespace is LEADING_SPACE if it is a space, else LAST_BLANK.
# An apostrophe is QUOTE_ONE or QUOTE_TWO when followed by a one- or two-letter contraction suffix.
LETTER, NUMBER, SIGN, BLANK, LEADING_SPACE, LAST_BLANK, QUOTE_ONE, QUOTE_TWO = (
    _CLASSES
) = range(8)
# DFA states. The first four represent a run of the character class with the same value.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_SIGNS,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = _STATES = range(8)

_START_STATES = {
    LEADING_SPACE: AFTER_SPACE,
    LAST_BLANK: BETWEEN,
    QUOTE_ONE: ONE_TO_GO,
    QUOTE_TWO: TWO_TO_GO,
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of ``char_class``, and whether that code point starts a pre-token."""
    if state in (TWO_TO_GO, ONE_TO_GO):
        return (ONE_TO_GO if state == TWO_TO_GO else BETWEEN), False
    base_class = SIGN if char_class in (QUOTE_ONE, QUOTE_TWO) else char_class
    if base_class <= BLANK and state in (base_class, AFTER_SPACE):
        return base_class, False
    return _START_STATES.get(char_class, char_class), True


def _unicode_classes() -> np.ndarray:
    """Build the lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    characters = pa.array(code_points.view("U1"))
    classes = np.full(0x110000, SIGN, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[WHITE_SPACE] = BLANK
    return classes


def prefix_scan(values: np.ndarray, op_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive scan of ``values`` in O(n) work. ``op_table`` defines the associative operator."""
    if len(values) < 2:
        return values
    odd_prefixes = prefix_scan(op_table[values[:-1:2], values[1::2]], op_table)
    prefixes = values.copy()
    prefixes[1::2] = odd_prefixes
    prefixes[2::2] = op_table[odd_prefixes[: (len(values) - 1) // 2], values[2::2]]
    return prefixes


class Pretokenizer(NamedTuple):
    """Lookup tables for the DFA. ``images[f, state]`` applies the transition function with id ``f``.

    Function ``c`` consumes a code point of class ``c``, and function ``c + 8`` does so at the start of a text.
    """

    classes: np.ndarray
    images: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Pretokenizer:
        """Build the tables by enumerating every composition of the per-class transition functions."""
        functions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        functions += [
            (_transition(BETWEEN, char_class)[0],) * len(_STATES)
            for char_class in _CLASSES
        ]
        generators = list(functions)
        ids = {function: index for index, function in enumerate(functions)}
        for first in functions:
            for second in generators:
                if (composition := itemgetter(*first)(second)) not in ids:
                    ids[composition] = len(functions)
                    functions.append(composition)
        return cls(
            _unicode_classes(),
            np.array(functions, np.uint8),
            np.array(
                [
                    [ids[itemgetter(*first)(second)] for second in functions]
                    for first in functions
                ],
                np.uint16,
            ),
            np.array(
                [
                    [_transition(state, char_class)[1] for char_class in _CLASSES]
                    for state in _STATES
                ]
            ),
        )

    def _classify(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the character class of each code point. Lookahead stops at the text boundaries in ``is_boundary``."""
        char_classes = self.classes[code_points]
        is_whitespace = char_classes == BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        char_classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
        return char_classes

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token. ``data`` holds concatenated texts and must be valid UTF-8."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
        char_classes = self._classify(code_points, is_boundary)
        is_start = is_boundary[:-1]
        states = self.images[:, BETWEEN][
            prefix_scan(
                char_classes + is_start * np.uint16(len(_CLASSES)), self.composed
            )
        ]
        is_start[1:] |= self.starts_piece[states[:-1], char_classes[1:]]
        return byte_offsets[is_start]
