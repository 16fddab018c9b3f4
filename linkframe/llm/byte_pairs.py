"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*, meaning the pair is
the encoding of its own bytes (Berglund and van der Merwe, 2023). So among the tokens a prefix ends with, exactly one
is compatible with the last token of the preceding prefix. That *last token* is stored for every prefix, and the
encoding is recovered by backtracking. No entry depends on later bytes, so encoding can resume after any edit.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkframe.llm.arrays import binary_array

# Pieces are encoded in a vectorized loop, one byte position per iteration. The longest few would add many nearly
# empty iterations, so they are encoded individually.
PIECES_DONE_SINGLY = 128

_PAIR_CACHE_SIZE = 1_048_573


class Vocabulary:
    """A BPE vocabulary with tokens ordered by rank. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens])
        # The merge pair that produces each token, or (-1, -1) if there is none.
        self.halves = np.array([_find_merge_pair(token, ranks) for token in tokens])
        merged_ids = np.flatnonzero(self.halves[:, 0] >= 0)
        self._age = np.where(self.halves[:, 0] >= 0, np.arange(len(tokens)), -1)
        if (
            self._age[self.halves[merged_ids]].max(axis=1, initial=-1) > merged_ids
        ).any():
            raise ValueError("A token ranks before one that it is merged from.")
        self._merges = pd.Index(
            self.halves[merged_ids, 0] << 32 | self.halves[merged_ids, 1]
        )
        self._merged = np.append(merged_ids, len(tokens))
        self._verdicts: np.ndarray | None = None

        reachable = (self._age >= 0) | (self.lengths == 1)
        self._only_whole = {
            tokens[rank]: rank for rank in np.flatnonzero(~reachable).tolist()
        }
        self._index_endings(
            {token: rank for token, rank in ranks.items() if reachable[rank]}
        )

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the prefix ending at each byte, for a batch of non-empty pieces."""
        last_ids = np.zeros(len(data), np.int64)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        for piece_idx in longest_first[:PIECES_DONE_SINGLY]:
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            last_ids[span] = self.continued(data[span].tobytes(), [])

        batched_idx = longest_first[PIECES_DONE_SINGLY:]
        starts = offsets[batched_idx]
        negated_lengths = -lengths[batched_idx]
        for size in range(1, lengths[batched_idx].max(initial=0) + 1):
            positions = (
                starts[: np.searchsorted(negated_lengths, -size, "right")] + size - 1
            )
            candidates = self._longest_endings(data, positions, size)
            while len(positions):
                last_ids[positions] = candidates
                invalid = self.lengths[candidates] < size
                invalid[invalid] = ~self._compatible(
                    last_ids[(positions - self.lengths[candidates])[invalid]],
                    candidates[invalid],
                )
                positions = positions[invalid]
                candidates = self._shorter[candidates[invalid]]

        if self._only_whole:
            match_idx = pc.index_in(
                binary_array(data, offsets),
                pa.array(list(self._only_whole), pa.large_binary()),
            )
            ends = offsets[1:][match_idx.is_valid().to_numpy(zero_copy_only=False)]
            last_ids[ends - 1] = np.array(list(self._only_whole.values()))[
                match_idx.drop_null()
            ]
        return last_ids

    def continued(self, piece: bytes, known_ids: Sequence[int]) -> list[int]:
        """Return the last token of every prefix of ``piece``, resuming after the prefixes covered by ``known_ids``."""
        last_ids = list(known_ids)
        for size in range(len(last_ids) + 1, len(piece) + 1):
            node = 0
            for position in range(size - 1, -1, -1):
                if (edge := node << 8 | piece[position]) not in self._steps:
                    break
                node = self._steps.get_loc(edge) + 1
            token = self._longest.item(node)
            while (
                start := size - self.lengths.item(token)
            ) and not self._one_compatible(last_ids[start - 1], token):
                token = self._shorter.item(token)
            last_ids.append(token)
        # A token that is unreachable through merges still applies when it matches the entire piece.
        last_ids[-1] = self._only_whole.get(piece, last_ids[-1])
        return last_ids

    def token_ends(self, last_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each piece and return the tokens' positions in ``last_ids``, in ascending order."""
        is_end = np.zeros(len(last_ids), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while (in_bounds := positions >= starts).any():
            starts = starts[in_bounds]
            positions = positions[in_bounds]
            is_end[positions] = True
            positions = positions - self.lengths[last_ids[positions]]
        return np.flatnonzero(is_end)

    def _index_endings(self, ranks: dict[bytes, int]) -> None:
        """Build a trie of reversed tokens. Each node stores the longest token that is a suffix of its bytes."""
        suffixes = sorted(
            {token[start:] for token in ranks for start in range(len(token) + 1)},
            key=len,
        )
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}
        longest = [-1]
        for suffix in suffixes[1:]:
            longest.append(ranks.get(suffix, longest[nodes[suffix[1:]]]))
        self._steps = pd.Index(
            [nodes[suffix[1:]] << 8 | suffix[0] for suffix in suffixes[1:]]
        )
        self._longest = np.array(longest)
        self._shorter = np.full(len(self.lengths), -1)
        self._shorter[list(ranks.values())] = [
            longest[nodes[token[1:]]] for token in ranks
        ]

    def _longest_endings(
        self, data: np.ndarray, ends: np.ndarray, size: int
    ) -> np.ndarray:
        nodes = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        for depth in range(size):
            child = (
                self._steps.get_indexer(nodes[active] << 8 | data[ends[active] - depth])
                + 1
            )
            active = active[child > 0]
            if not len(active):
                break
            nodes[active] = child[child > 0]
        return self._longest[nodes]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility, computing results only for cache misses."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        keys = left << 32 | right
        slots = keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        self._verdicts[slots[misses]] = entries[misses] = keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _one_compatible(self, left: int, right: int) -> bool:
        """Check one token pair for compatibility by undoing the merges at its boundary in reverse order.

        The pair is incompatible if any boundary pair would merge before the merge that was just undone.
        """
        rank_limit = len(self.lengths)
        while True:
            key = left << 32 | right
            if (
                key in self._merges
                and self._merged.item(self._merges.get_loc(key)) < rank_limit
            ):
                return False
            if self._age.item(left) > self._age.item(right):
                rank_limit, left = left, self.halves.item(left, 1)
            elif self._age.item(right) >= 0:
                rank_limit = right + 1
                right = self.halves.item(right, 0)
            else:
                return True

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``_one_compatible``."""
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), len(self.lengths))
        while len(active):
            compatible[active] = (
                self._merged[self._merges.get_indexer(left << 32 | right)] >= rank_limit
            )
            unresolved = compatible[active] & (
                np.maximum(self._age[left], self._age[right]) >= 0
            )
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = self._age[left] > self._age[right]
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self.halves[left, 1], left)
            right = np.where(undo_left, right, self.halves[right, 0])
        return compatible


@lru_cache(maxsize=4)
def read_ranks(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return Vocabulary([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])


@lru_cache(maxsize=4)
def read_tokenizer(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a local ``tokenizers`` JSON file. Special tokens are treated as ordinary text."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or config.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # This format stores printable Latin-1 bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    special_ids = {token["id"] for token in config.get("added_tokens", [])}
    token_to_id = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token_id not in special_ids
    }
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    vocabulary = Vocabulary(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    )
    merges = [
        [
            token_to_id[part]
            for part in (pair.split(" ") if isinstance(pair, str) else pair)
        ]
        for pair in model["merges"]
    ]
    if merges != vocabulary.halves[vocabulary.lengths > 1].tolist():
        raise ValueError(f"The ids of {path} are not in the order of its merges.")
    return vocabulary


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Merge a token's bytes in rank order and return the ids of the final pair, or (-1, -1) if there is none."""
    parts = [token[position : position + 1] for position in range(len(token))]
    while len(parts) > 2:
        merges = [
            (ranks[merged], idx)
            for idx, merged in enumerate(map(b"".join, pairwise(parts)))
            if merged in ranks
        ]
        if not merges:
            break
        idx = min(merges)[1]
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else (-1, -1)
