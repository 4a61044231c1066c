"""Word-level suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts every contiguous word sequence in a set of passages.

    Stores each state's transitions (``moves``), suffix link and longest sequence length.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Sequence[bytes]]) -> SuffixAutomaton:
        """Build the automaton in linear time. Passages are separated by a None sentinel, which matches no word."""
        automaton, last_state = cls([{}], [-1], [0]), 0
        for passage in passages:
            for word in (*passage, None):
                last_state = automaton._extend(last_state, word)
        return automaton

    def _add_state(self, transitions: dict, link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _extend(self, state: int, word: bytes | None) -> int:
        transitions, links, lengths = self
        new_state = self._add_state({}, 0, lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        next_state = transitions[state][word]
        if lengths[next_state] == lengths[state] + 1:
            links[new_state] = next_state
            return new_state
        clone = self._add_state(
            transitions[next_state].copy(), links[next_state], lengths[state] + 1
        )
        links[new_state] = links[next_state] = clone
        while state >= 0 and transitions[state][word] == next_state:
            transitions[state][word] = clone
            state = links[state]
        return new_state

    def matching_statistics(self, words: Sequence[bytes]) -> np.ndarray:
        """Return, for each word, the length of the longest sequence that ends there and occurs in a passage."""
        transitions, links, lengths = self
        state, match_length, statistics = 0, 0, []
        for word in words:
            while (next_state := transitions[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if next_state is not None:
                state, match_length = next_state, match_length + 1
            statistics.append(match_length)
        return np.array(statistics, np.int64)
