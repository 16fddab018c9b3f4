"""Count-based text quality signals for any space-delimited language, shared by the quality rules and quality model."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkframe.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    changes,
    count_per_list,
    distinct_per_list,
    hash_pairs,
    merge_spans,
    parent_indices,
    reduce_windows,
)
from linkframe.llm.tasks import struct_array, make_text_udf, with_struct_fields
from linkframe.llm.words import Words, split_words

REPEAT_WINDOW = 5

SIGNALS = {
    "n_words": "words, the runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_letters": "ASCII letters, and characters of the Unicode blocks that mostly hold letters",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_stops": "full stops and commas",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_ended_lines": "lines that end like a sentence",
    "n_distinct_words": "different words",
    "n_letter_words": "words that begin with a letter",
    "n_short_words": "words of up to three bytes that begin with a letter, as most function words do",
    "n_doubled_words": "words equal to the word before",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
}

# The possible UTF-8 leading bytes of each character class.
_FIRST_BYTES = {
    "word_chars": set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r"),
    "n_symbols": b"#*$%&|<>",
    "n_letters": {
        *string.ascii_letters.encode(),
        *range(0xC3, 0xE2),
        *range(0xE3, 0xEE),
    },
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,",
}
_BYTE_CLASS_MASKS = {
    name: np.isin(np.arange(256), list(first_bytes))
    for name, first_bytes in _FIRST_BYTES.items()
}


def with_signals(docs: DataFrame) -> DataFrame:
    """Add one bigint column for each of ``SIGNALS``. All are 0 for a text without words."""
    return with_struct_fields(
        docs,
        make_text_udf(
            _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
        )("text"),
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    counts = {
        **_count_characters(texts),
        **_count_lines(texts),
        **_count_words(split_words(texts)),
    }
    return struct_array(**{name: counts[name] for name in SIGNALS})


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, byte_offsets = to_byte_buffers(texts)
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    return {
        name: histograms[:, mask].sum(axis=1)
        for name, mask in _BYTE_CLASS_MASKS.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
    data, byte_offsets = to_byte_buffers(pc.ascii_rtrim_whitespace(lines))
    has_word = np.diff(byte_offsets) > 0
    ends_sentence = has_word & np.isin(
        np.append(data, np.uint8(0))[byte_offsets[1:] - 1], list(b'.!?"')
    )
    is_duplicate = pd.Index(
        parent_indices(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    masks = {
        "n_lines": has_word,
        "n_dup_lines": has_word & is_duplicate,
        "n_ended_lines": ends_sentence,
    }
    return {name: count_per_list(mask, offsets) for name, mask in masks.items()}


def _count_words(words: Words) -> dict[str, np.ndarray]:
    # Mix the row index into each hash so that words from different texts do not compare equal.
    hashes = hash_pairs(words.hashes(), parent_indices(words.bounds).view(np.uint64))
    starts_with_letter = _BYTE_CLASS_MASKS["n_letters"][words.data[words.starts]]
    starts, _ = words.windows(REPEAT_WINDOW)
    starts = starts[
        pd.Index(reduce_windows(hashes, REPEAT_WINDOW)[starts]).duplicated(keep=False)
    ]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.diff(distinct_per_list(hashes, words.bounds)[2]),
        "n_letter_words": count_per_list(starts_with_letter, words.bounds),
        "n_short_words": count_per_list(
            starts_with_letter & (words.ends - words.starts <= 3), words.bounds
        ),
        "n_doubled_words": count_per_list(~changes(hashes), words.bounds),
        "n_repeat_words": np.diff(
            lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.bounds)]
        ),
    }
