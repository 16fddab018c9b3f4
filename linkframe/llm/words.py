"""Vectorized word splitting over the UTF-8 bytes of a text batch, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from linkframe.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    mix64,
    concat_ranges,
)

_MAX_VECTORIZED_LENGTH = 64
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_GAMMA
            ^ u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            digest = blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest)
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids that are collision-free within this batch."""
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps[::2].dictionary_encode().indices.to_numpy().astype(np.uint64)
            + 1
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and per-text window offsets."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), lengths_to_offsets(
            window_counts
        )


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing A to Z."""
    data, offsets = to_byte_buffers(texts)
    return _find_token_spans(
        _lowercase_ascii(data) if lower else data, offsets, ~is_ascii_whitespace(data)
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into search terms: runs of letters, digits and non-ASCII characters, with A to Z lowercased."""
    data, offsets = to_byte_buffers(texts)
    return _find_token_spans(
        _lowercase_ascii(data),
        offsets,
        is_ascii_letter(data) | (data - ord("0") < 10) | (data > 127),
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes A to Z and a to z."""
    return (data | 32) - ord("a") < 26


def _lowercase_ascii(data: np.ndarray) -> np.ndarray:
    return data | (data - ord("A") < 26).view(np.uint8) << 5


def _find_token_spans(
    data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray
) -> Words:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[:-1] & in_token[1:]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(in_token & ~continues_token[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
