"""A suffix automaton (Blumer et al., 1985) over word hashes, stored as arrays for vectorized matching of many texts."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd

_UNKNOWN, _SEPARATOR, _FIRST_WORD = range(3)


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in a set of reference texts, using about 50 bytes per word."""

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray):
        word_ids, vocabulary = pd.factorize(word_hashes)
        self._vocabulary = pd.Index(vocabulary)
        symbols = np.insert(word_ids + _FIRST_WORD, offsets[1:], _SEPARATOR)
        edges, link, length, first_end = _build_states(symbols.tolist())
        sources = np.repeat(
            np.arange(len(edges)), np.fromiter(map(len, edges), np.int64)
        )
        self._edges = pd.Index(
            sources << 32 | np.fromiter(chain.from_iterable(edges), np.int64)
        )
        self._targets = np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32
        )
        self._link = np.maximum(np.array(link, np.int32), 0)
        self._length = np.array(length, np.int32)
        self._first_end = (np.cumsum(symbols != _SEPARATOR, dtype=np.int32) - 1)[
            first_end
        ]

    def matching_statistics(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest reference match ending at each input word."""
        word_ids = self._vocabulary.get_indexer(word_hashes)
        symbols = np.where(word_ids < 0, _UNKNOWN, word_ids + _FIRST_WORD)
        lengths, states = np.zeros((2, len(word_hashes)), np.int64)
        position, end = offsets[:-1], offsets[1:]
        state, length = np.zeros((2, len(position)), np.int64)
        while (active := position < end).any():
            position = position[active]
            end = end[active]
            state = state[active]
            length = length[active]
            edge = self._edges.get_indexer(state << 32 | symbols[position])
            # Each text either consumes its next word, or follows the suffix link and retries the same word.
            consumed = (edge >= 0) | (state == 0)
            state = np.where(edge >= 0, self._targets[edge], self._link[state]).astype(
                np.int64
            )
            length = np.where(edge >= 0, length + 1, self._length[state])
            lengths[position], states[position] = length, state
            position = position + consumed
        return lengths, states

    def first_starts(self, states: np.ndarray, width: int) -> np.ndarray:
        """Return the reference word index at which the last ``width`` words of each match first occur.

        Matches must be at least ``width`` words long.
        """
        ancestor = np.where(
            self._length[self._link] >= width, self._link, np.arange(len(self._link))
        )
        while not np.array_equal(ancestor, next_ancestor := ancestor[ancestor]):
            ancestor = next_ancestor
        return self._first_end[ancestor[states]] - (width - 1)


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build the automaton and return each state's edges, suffix link, maximum length and first end position."""
    edges: list[dict[int, int]] = [{}]
    link, length, first_end = [-1], [0], [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_end.append(first_end[target])
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
        link[target] = link[last] = clone
    return edges, link, length, first_end
