"""Test the array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkframe.llm.tasks import iter_slices, rebatch_by_key
from linkframe.llm.words import split_words
from tests.llm.corpus import split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aA é\t\n\x00 ", "x" * 8, "y" * 60])).map("".join)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_map_one_to_one_to_hashes_and_ids(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    for symbols in (words.hashes().tolist(), words.numbers().tolist()):
        assert (
            len(set(expected))
            == len(set(symbols))
            == len(set(zip(expected, symbols, strict=True)))
        )


def test_slices_cover_all_texts_and_respect_groups():
    texts = pa.array(["x" * 1_000] * 10)
    assert [
        index
        for row_slice in iter_slices(texts, 3_000)
        for index in range(10)[row_slice]
    ] == list(range(10))
    assert list(iter_slices(texts, 3_000, np.array([0, 7, 10]))) == [
        slice(0, 7),
        slice(7, 10),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
