"""Tests for similarity joins and sketches on highly similar or skewed values."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from linkframe.operators import estimates, similarity
from tests.support import model
from tests.support.rows import assert_same_rows, collect_sorted_rows


def test_finds_all_typo_pairs_among_short_strings(table):
    texts = sorted(
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab𝒸", repeat=length)
    )
    expected = []
    for a, b in combinations(texts, 2):
        if model.within_edit_distance(a, b, 1):
            expected.append((a, b, "substitution" if len(a) == len(b) else "insertion"))
        elif any(a[:n] + a[n : n + 2][::-1] + a[n + 2 :] == b for n in range(len(a))):
            expected.append((a, b, "transposition"))
    assert_same_rows(
        collect_sorted_rows(
            similarity.find_typo_pairs(
                table([(text,) for text in texts], "value string")
            )
        ),
        expected,
    )


def test_splitting_oversized_band_buckets_preserves_pairs(table, monkeypatch):
    rng = random.Random(0)
    names = sorted(
        {
            "UNITED HOLDINGS " + "".join(rng.choices("ABC", k=rng.randint(2, 12)))
            for _ in range(120)
        }
    )
    values_df = table([(name,) for name in [*names, "A", "AB"]], "value string")
    results = []
    for limit in (3, 1_000):
        monkeypatch.setattr(similarity, "MAX_BAND_BUCKET", limit)
        results.append(
            collect_sorted_rows(similarity.find_similar_texts(values_df, threshold=0.7))
        )
    ngrams = {name: model.char_ngrams(name, 3) for name in names}
    scored_pairs = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in combinations(names, 2)
    )
    similar_pairs = {row for row in scored_pairs if row[2] >= 0.7}
    assert results[0] == results[1]
    assert (
        set(results[0]) <= similar_pairs
        and len(results[0]) >= 0.95 * len(similar_pairs) > 100
    )


def test_frequency_estimates_stay_within_bounds_when_sketches_overflow_and_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    value_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 256 = 1 THEN 'warm' ELSE string(id % 70001) END AS std_value"
    keys_df = spark.range(200_000, numPartitions=5).selectExpr(
        "0 AS attr_type", value_expr
    )
    [(_, frequent_value, key_count, estimate)] = collect_sorted_rows(
        estimates.estimate_frequent_values(keys_df, share=0.005, tolerance=0.001)
    )
    assert (frequent_value, key_count, estimate) == (
        "hot",
        200_000,
        pytest.approx(1_000, abs=200),
    )
