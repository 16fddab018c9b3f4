"""Test substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkframe.llm import queries, repeated_spans
from linkframe.llm.arrays import lengths_to_offsets
from linkframe.llm.repeated_spans import remove_repeated_spans
from linkframe.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows


def brute_force_repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    def extract_ngrams(doc_id, text):
        words = split_on_whitespace(text) if doc_id is not None else []
        return [
            ((doc_id, start), tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]

    first_occurrence = {
        ngram: location
        for location, ngram in sorted(
            (entry for row in rows for entry in extract_ngrams(*row)), reverse=True
        )
    }
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            location[1]
            for location, ngram in extract_ngrams(doc_id, text)
            if first_occurrence[ngram] < location
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_on_whitespace(text))
            if pos not in removed_positions
        ]
        spans = zip(
            sorted(removed_positions - {pos + 1 for pos in removed_positions}),
            sorted({pos + 1 for pos in removed_positions} - removed_positions),
        )
        results.append(
            (
                doc_id,
                remaining_words,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                list(spans),
            )
        )
    return results


def generate_corpus() -> list[tuple]:
    rng = random.Random(2)
    passage = random_words(rng, 60)
    original = random_words(rng, 700)
    doc_words = [
        *(
            random_words(rng, 5 * n, 9) + passage[: 15 + n] + random_words(rng, 30, 9)
            for n in range(45)
        ),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (0, 0, 3, 30)),
        *(random_words(rng, 300, 2) for _ in range(5)),
        *(["again"] * length for length in (19, 20, 21, 400)),
        ["only", "here"] * 11,
        random_words(rng, 150) * 2,
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
        for words in doc_words
    ]
    null_and_duplicate_id_rows = [
        (None, texts[46]),
        (-600, texts[44]),
        (-600, texts[43]),
        (700, texts[47]),
        (700, texts[47]),
    ]
    return [
        *zip(rng.sample(range(-500, 500), len(doc_words)), texts),
        *null_and_duplicate_id_rows,
        *EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize(("width", "broadcast_shards"), [(20, 1), (7, 100)])
def test_spans_match_brute_force(
    table, monkeypatch, tiny_batches, width, broadcast_shards
):
    monkeypatch.setattr(repeated_spans, "PASSAGES_PER_SHARD", 4)
    monkeypatch.setattr(repeated_spans, "BROADCAST_SHARDS", broadcast_shards)
    rows = remove_repeated_spans(
        with_conflicting_columns(table(generate_corpus(), DOCS_SCHEMA)), width
    ).collect()
    assert_conflicting_columns_preserved(rows)
    actual = [
        (
            r.doc_id,
            split_on_whitespace(r.text),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
        )
        for r in rows
    ]
    assert_same_rows(actual, brute_force_repeated_spans(generate_corpus(), width))


def test_preserves_whitespace_in_remaining_text(table):
    docs_df = table(
        [(1, "a b c"), (2, " x\n\na  b\tc y\n"), (3, "z a b c "), (4, None)],
        DOCS_SCHEMA,
    )
    cleaned = collect_sorted_rows(
        remove_repeated_spans(docs_df, 3).select("doc_id", "text")
    )
    assert cleaned == [(1, "a b c"), (2, " x\n\ny\n"), (3, "z "), (4, None)]


def test_empty_table(table):
    assert remove_repeated_spans(table([], DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample, ask):
    assert_same_rows(
        collect_sorted_rows(queries.repeated_spans(spark, sample)),
        ask(queries.REPEATED_SPANS_SQL),
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1), st.text("abc", max_size=20))
def test_matching_statistics(reference_texts, text):
    def encode_symbols(texts):
        return np.array(
            [ord(letter) for letter in "".join(texts)], np.uint64
        ), lengths_to_offsets(list(map(len, texts)))

    lengths, _ = SuffixAutomaton(*encode_symbols(reference_texts)).matching_statistics(
        *encode_symbols([text])
    )
    joined_reference = "|".join(reference_texts)
    ends = range(1, len(text) + 1)
    assert lengths.tolist() == [
        max(n for n in range(end + 1) if text[end - n : end] in joined_reference)
        for end in ends
    ]
