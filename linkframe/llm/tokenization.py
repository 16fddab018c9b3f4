"""Encode, decode and edit a DataFrame's text with a byte-level BPE vocabulary.

Text is split into *pre-tokens*, the matches of ``SPLIT_PATTERN``, and each is encoded by ``byte_pairs``. No step
requires a shuffle. Nulls are treated as empty, rows are processed independently, and there are no special tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, udf

from linkframe.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    changes,
    list_array,
    run_offsets,
)
from linkframe.llm.byte_pairs import Vocabulary
from linkframe.llm.tasks import shared, struct_array, make_text_udf, with_struct_fields
from linkframe.llm.words import is_ascii_letter, is_ascii_whitespace

# GPT-2 pre-tokenization pattern (Radford et al., 2019).
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODE_BATCH_BYTES = 4 * 2**20
ENCODER_CACHE_BYTES = 6 * 2**20

_DECODE_BATCH_SIZE = 2**19


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of ``text``."""
    encoder = shared(docs.sparkSession, Encoder(vocabulary))
    encode_udf = make_text_udf(
        lambda texts: list_array(*encoder.value.encode(texts)),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``. Null and out-of-vocabulary ids are skipped."""
    tokens = shared(df.sparkSession, vocabulary.tokens)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            for start, end in pairwise(
                run_offsets(changes(offsets[:-1] // _DECODE_BATCH_SIZE)).tolist()
            ):
                ids = batch[start:end].flatten().fill_null(-1).to_numpy()
                yield _decode(
                    tokens.value, ids, offsets[start : end + 1] - offsets[start]
                )

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Equivalent to ``with_token_ids`` then ``with_decoded``, but uses one Python worker per task instead of two."""
    encoder = shared(docs.sparkSession, Encoder(vocabulary))

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoded = encoder.value.encode(texts)
        return struct_array(
            token_ids=list_array(*encoded),
            decoded=_decode(encoder.value.vocabulary.tokens, *encoded),
        )

    round_trip_udf = make_text_udf(
        round_trip, "token_ids array<int>, decoded binary", ENCODE_BATCH_BYTES
    )
    return with_struct_fields(docs, round_trip_udf("text"))


def with_edit(
    df: DataFrame, vocabulary: Vocabulary, start: Column, end: Column, inserted: Column
) -> DataFrame:
    """Update ``token_ids`` to reflect replacing the bytes from ``start`` to ``end`` with the string ``inserted``.

    Only the words around the edit are re-encoded. A null ``start`` appends, and a null ``end`` removes nothing.
    """
    broadcast = shared(df.sparkSession, vocabulary)

    def apply_edit(
        ids: list[int] | None,
        edit_start: int | None,
        edit_end: int | None,
        text: str | None,
    ) -> list[int]:
        table = PrefixTable(broadcast.value, ids or [])
        edit_start = len(table.data) if edit_start is None else edit_start
        table.replace(
            edit_start,
            edit_start if edit_end is None else edit_end,
            (text or "").encode(),
        )
        return table.ids()

    return df.withColumn(
        "token_ids",
        udf(apply_edit, "array<int>", useArrow=True)("token_ids", start, end, inserted),
    )


class PrefixTable:
    """A text buffer storing the last token of each byte prefix, so appends and edits cost time linear in their length.

    A table built from token ids starts with entries only at token ends, and computes the others on demand.
    """

    _UNKNOWN = -1

    def __init__(self, vocabulary: Vocabulary, ids: Sequence[int] = ()):
        data, offsets = to_byte_buffers(
            vocabulary.tokens.take(pa.array(ids, pa.int64()))
        )
        last_tokens = np.full(len(data), self._UNKNOWN)
        last_tokens[offsets[1:] - 1] = ids
        self.data = bytearray(data)
        self._last: list[int] = last_tokens.tolist()
        self._vocabulary = vocabulary

    def ids(self) -> list[int]:
        """Return the token ids of the current text."""
        ids, end = [], len(self._last)
        while end:
            ids.append(self._last[end - 1])
            end -= self._vocabulary.lengths.item(ids[-1])
        return ids[::-1]

    def append(self, data: bytes) -> int:
        """Append bytes and return the number of entries computed."""
        return self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace a byte slice and return the number of entries computed."""
        start, end, _ = slice(start, end).indices(len(self.data))
        end = max(start, end)
        low, high = self._borders_around(start, end)
        old_ends = dict(pairwise(_piece_offsets(bytes(self.data[low:high]), low)))
        self.data[start:end] = data
        entries, num_computed = [], 0
        for left, right in pairwise(
            _piece_offsets(
                bytes(self.data[low : high + len(data) - (end - start)]), low
            )
        ):
            cached = self._last[
                left : max(left, min(start, old_ends.get(left, left) - 1, right - 1))
            ]
            cached = [] if self._UNKNOWN in cached else cached
            entries += self._vocabulary.continued(bytes(self.data[left:right]), cached)
            num_computed += right - left - len(cached)
        self._last[low:high] = entries
        return num_computed

    def _borders_around(self, start: int, end: int) -> tuple[int, int]:
        """Return the nearest pre-token boundaries that an edit of this slice cannot affect."""
        radius = 64
        while True:
            low = max(start - radius, 0)
            high = min(end + radius, len(self.data))
            boundaries = low + np.flatnonzero(
                _find_safe_boundaries(np.frombuffer(self.data[low:high], np.uint8))
            )
            before = boundaries[boundaries < start]
            after = boundaries[boundaries >= end + 3]
            if (len(before) or low == 0) and (len(after) or high == len(self.data)):
                return int(before.max(initial=0)), int(after.min(initial=high))
            radius *= 4


class Encoder:
    """A batch text encoder that encodes each distinct word once and keeps recent words in an LRU cache."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._recent = pa.table(
            {
                "word": pa.array([], pa.large_binary()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated little-endian int32 token ids of all texts, and each text's offsets into them."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed_ids, packed_offsets = to_byte_buffers(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<i4"),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding cache misses and updating the cache."""
        cache = self._recent
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        take_indices = np.full(len(words), -1)
        take_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(cache) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [*cache["ids"].chunks, self._work_out(words.take(misses))]
        ).take(take_indices)

        cache = pa.concat_tables(
            [pa.table({"word": words, "ids": ids}), cache.filter(word_indices < 0)]
        )
        self._recent = cache[
            : np.searchsorted(
                np.cumsum(pc.binary_length(cache["word"])), ENCODER_CACHE_BYTES
            )
        ]
        return ids

    def _work_out(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_single_pretoken = pc.match_substring_regex(
            words.view(pa.large_string()), r"^ ?\p{L}+$"
        )
        for i in np.flatnonzero(
            ~is_single_pretoken.to_numpy(zero_copy_only=False)
        ).tolist():
            is_boundary[
                _piece_offsets(data[offsets[i] : offsets[i + 1]].tobytes(), offsets[i])
            ] = True
        pretoken_offsets = np.flatnonzero(is_boundary)
        last_tokens = self.vocabulary.last_tokens(data, pretoken_offsets)
        token_ends = self.vocabulary.token_ends(last_tokens, pretoken_offsets)
        return binary_array(
            last_tokens[token_ends].astype("<i4"), np.searchsorted(token_ends, offsets)
        )


def _decode(tokens: pa.Array, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    data, token_offsets = to_byte_buffers(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return binary_array(data, token_offsets[row_offsets])


def _piece_offsets(data: bytes, offset: int) -> list[int]:
    pretokens = _pretokenize(data.decode(errors="surrogateescape"))
    return list(
        accumulate(
            (len(pretoken.encode(errors="surrogateescape")) for pretoken in pretokens),
            initial=offset,
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions that no pre-token can span, based on each byte and the three before it.

    No pre-token continues from a letter to a non-letter, or from a visible character to whitespace. Characters with
    the UTF-8 lead bytes C2 and E1 to E3 are not treated as visible, because some of them are whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    ends_letter_run = (
        is_ascii_letter(prev1) & ~is_ascii_letter(current) & (current < 128)
    )
    prev_is_visible = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    is_boundary[3:-1] = ends_letter_run | prev_is_visible & is_ascii_whitespace(current)
    return is_boundary


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens. Newer letters known to ``regex`` but not to tiktoken and Arrow count as symbols."""
    if text.isascii():
        return SPLIT_PATTERN.findall(text)
    unassigned = (char for char in set(text) if unicodedata.category(char) == "Cn")
    unknown = [
        char
        for char in unassigned
        if not (pc.utf8_is_alpha(char).as_py() or pc.utf8_is_numeric(char).as_py())
    ]
    if not unknown:
        return SPLIT_PATTERN.findall(text)
    masked = text.translate(dict.fromkeys(map(ord, unknown), "?"))
    return [
        text[match.start() : match.end()] for match in SPLIT_PATTERN.finditer(masked)
    ]
