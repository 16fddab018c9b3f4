"""Test byte-level BPE against tiktoken."""

from __future__ import annotations

import json
from functools import cache
from hashlib import sha256
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linkframe.llm import byte_pairs, queries
from linkframe.llm.byte_pairs import Vocabulary, read_ranks, read_tokenizer
from linkframe.llm.tokenization import (
    SPLIT_PATTERN,
    Encoder,
    PrefixTable,
    with_decoded,
    with_edit,
    with_token_ids,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t'.=-0é世  　\x85\x1c\U0001f600",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "ing",
    "12",
    "A",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x58F), max_size=40
).map("".join)


def english_vocabulary() -> Vocabulary:
    return read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


@cache
def library(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_encoding_matches_reference(vocabulary: Vocabulary, texts: list[str]) -> None:
    for scalar_threshold in (0, 10**6):
        with patch.object(byte_pairs, "PIECES_DONE_SINGLY", scalar_threshold):
            encoder = Encoder(vocabulary)
            encoder.encode(pa.array(texts[::2], pa.string()))
            token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == list(map(library(vocabulary), texts))


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None, max_examples=50)
@given(texts=st.lists(TEXT_STRATEGY))
def test_encoding_matches_tiktoken_for_arbitrary_text(file, texts):
    assert_encoding_matches_reference(
        read_ranks(queries.get_tokenizer_path(file)), texts
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    vocabulary = Vocabulary(
        [b"aa", *(bytes([byte]) for byte in range(256)), b"aaaa", b"xyz"]
    )
    assert_encoding_matches_reference(
        vocabulary, ["xyz", "xyzz", "axyz.xyz", *("a" * length for length in range(12))]
    )


@settings(deadline=None)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 9), TEXT_STRATEGY), max_size=5
    ),
)
def test_incremental_edits_match_full_reencoding(text, edits):
    prefix_table = PrefixTable(
        english_vocabulary(), library(english_vocabulary())(text)
    )
    for start, n_removed, inserted in edits:
        prefix_table.replace(
            len(text[:start].encode()),
            len(text[: start + n_removed].encode()),
            inserted.encode(),
        )
        text = text[:start] + inserted + text[start + n_removed :]
        assert prefix_table.ids() == library(english_vocabulary())(text)


def test_appends_and_edits_recompute_only_nearby_positions():
    prefix_table = PrefixTable(english_vocabulary())
    prefix_table.append(b"many words " * 500 + b"x" * 3_000)
    assert prefix_table.append(b"yz") <= 3
    assert prefix_table.replace(2_000, 2_001, b"new") < 30
    assert prefix_table.ids() == library(english_vocabulary())(
        prefix_table.data.decode()
    )


def test_round_trip_of_edge_case_rows(table):
    rows = with_decoded(
        with_token_ids(
            with_conflicting_columns(table(EDGE_CASE_DOCS, DOCS_SCHEMA)),
            english_vocabulary(),
        ),
        english_vocabulary(),
    ).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [
        (doc_id, library(english_vocabulary())(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids, bytes(row.decoded)) for row in rows], expected
    )
    assert (
        with_decoded(
            with_token_ids(table([], DOCS_SCHEMA), english_vocabulary()),
            english_vocabulary(),
        ).collect()
        == []
    )


def test_decoding_skips_null_and_unknown_token_ids(table):
    token_ids_df = table(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(
        with_decoded(token_ids_df, english_vocabulary()).select("decoded")
    ) == [(b"",), (b"ab",)]


def test_with_edit_updates_token_ids(table):
    edits = [
        ("an old text", 3, 6, "older"),
        ("token", None, None, "izer"),
        (None, 5, 9, "x"),
        ("gone", 0, 99, None),
    ]
    tokenized_df = with_token_ids(
        table(edits, "text string, start int, end int, inserted string"),
        english_vocabulary(),
    )
    edited_df = with_edit(
        tokenized_df, english_vocabulary(), col("start"), col("end"), col("inserted")
    )
    expected = [
        (library(english_vocabulary())(text),)
        for text in ("an older text", "tokenizer", "x", "")
    ]
    assert_same_rows(collect_sorted_rows(edited_df.select("token_ids")), expected)


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary([b"a"])
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer(queries.get_tokenizer_path("word_bpe_49k.json"))
    tokenizer_config = json.loads(
        queries.get_tokenizer_path("byte_bpe_50k.json").read_bytes()
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="order of its merges"):
        read_tokenizer(tmp_path / "reversed.json")


def test_query_matches_tiktoken_on_sample(spark, sample, ask):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in ask("SELECT doc_id, text FROM documents")
        for token_ids in [library(english_vocabulary())(text)]
    ]
    assert_same_rows(
        collect_sorted_rows(queries.token_round_trip(spark, sample)), expected
    )


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_pretokenization_matches_tiktoken_for_recent_unicode_characters(file):
    texts = [
        f"{char}'s a{char}b 1{char}'ll {char}"
        for char in "\u058b\u1c89\U00010d40\U00011de0\U000323b0"
    ]
    assert_encoding_matches_reference(
        read_ranks(queries.get_tokenizer_path(file)), texts
    )
