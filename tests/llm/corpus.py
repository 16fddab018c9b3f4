"""Synthetic documents for the corpus operator tests."""

from __future__ import annotations

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

# Null and blank texts, unusual characters, a long word, a long text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_DOCS = [
    (-9_000_000_000, None),
    (9001, ""),
    (9002, " \t\n\r\x0b\x0c"),
    (9003, "é x 　 \U0001f600 世界 \x00 \x1c"),
    (9004, "w" * 5_000),
    (9005, " ".join(f"long{i * 7919 % 30_011}" for i in range(30_000))),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9007, "one id with one text"),
    (9007, "and that id with another text"),
    (None, "a text without any id at all"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "digest",
    "size",
    "count",
    "place",
    "shard",
    "node",
    "hot_size",
    "_salt",
    "lookup",
    "a.b",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(10**9)}"
    return edited_words


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
