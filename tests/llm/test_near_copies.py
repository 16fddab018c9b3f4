"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from linkframe.llm import hyperminhash, near_copies, queries
from linkframe.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in doc_words
    ]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for index in (merged := groups[left] | groups[right]):
                groups[index] = merged
    group_ids = [
        min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        for members in groups
    ]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    original = random_words(rng, 120)
    chain = [random_words(rng, 100)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # Similar pairs that share the original's LSH buckets but are too dissimilar to match it or the other pairs.
    variants = [apply_random_edits(rng, original, 9) for _ in range(15)]
    texts = [
        *chain,
        *(apply_random_edits(rng, original, i % 3) for i in range(60)),
        *variants,
        *(apply_random_edits(rng, variant, 6) for variant in variants),
        *(random_words(rng, length, 3) for length in range(1, 12) for _ in range(3)),
        *(
            list(letters)
            for letters in (
                "abcde",
                "abcdef",
                "ABCDEF",
                "uvwx",
                "uvwxy",
                "É",
                "é",
                "Q",
                "q",
            )
        ),
    ]
    return [
        *zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)),
        *EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize("block", [4, 128])
def test_groups_match_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(near_copies, "NODES_PER_BLOCK", block)
    assert_same_rows(
        collect_sorted_rows(
            near_duplicate_groups(
                table(generate_corpus(), DOCS_SCHEMA), SimilarityConfig(2)
            )
        ),
        brute_force_near_duplicates(generate_corpus(), 2),
    )


def test_finds_edges_not_involving_first_bucket_member(table, monkeypatch):
    def assign_single_bucket(nodes_df, _):
        first = nodes_df.orderBy("key").first().node
        return nodes_df.selectExpr(
            "0L AS bucket", "node", "1000L AS size", f"{first}L AS first"
        )

    monkeypatch.setattr(near_copies, "_shared_buckets", assign_single_bucket)
    monkeypatch.setattr(near_copies, "NODES_PER_BLOCK", 32)
    assert_same_rows(
        collect_sorted_rows(
            near_duplicate_groups(
                table(generate_corpus(), DOCS_SCHEMA), SimilarityConfig(2)
            )
        ),
        brute_force_near_duplicates(generate_corpus(), 2),
    )


def test_keeps_one_document_per_group(table, tiny_batches):
    docs_df = with_conflicting_columns(table(generate_corpus(), DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(rows)
    expected = [
        row
        for row, result in zip(
            generate_corpus(), brute_force_near_duplicates(generate_corpus(), 5)
        )
        if result[-1]
    ]
    assert_same_rows([row[:2] for row in rows], expected)


def test_empty_table(table):
    assert drop_near_duplicates(table([], DOCS_SCHEMA)).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample, ask):
    expected = brute_force_near_duplicates(ask("SELECT doc_id, text FROM documents"), 2)
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicates(spark, sample)), expected
    )


def sketches(hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.build_sketches(
        hash_sets.ravel(), np.arange(len(hash_sets) + 1) * hash_sets.shape[1]
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_a_band_and_pass_jaccard_prefilter(size):
    union = np.random.default_rng(size).integers(
        2**64, size=(2_000, size * 10 // 9), dtype=np.uint64
    )
    sketch_pair = (sketches(union[:, :size]), sketches(union[:, -size:]))
    sizes = np.full((2, len(union)), size)
    assert hyperminhash.estimate_jaccard(*sketch_pair, *sizes).mean() == pytest.approx(
        0.8, abs=0.005
    )
    assert hyperminhash.may_reach_threshold(0.8, *sketch_pair, *sizes).all()
    assert (
        np.equal(
            *(
                hyperminhash.band_keys(side, hyperminhash.choose_band_width(0.8))
                for side in sketch_pair
            )
        )
        .any(axis=1)
        .all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.random.default_rng(0).integers(
        2**64, size=(300, 3_000), dtype=np.uint64
    )
    small_sketches = sketches(hashes[:, :1_000])
    large_sketches = sketches(hashes[:, 1_000:])
    observed = np.mean(
        [
            ((small_sketches == sketch) & (small_sketches > 0)).sum(axis=1).mean()
            for sketch in large_sketches
        ]
    )
    assert hyperminhash.expected_collisions(
        np.array([1_000]), np.array([2_000])
    ) == pytest.approx(observed, rel=0.1)
