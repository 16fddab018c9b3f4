"""Tests for exact deduplication and its Bloom filters."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import avg, col

from linkframe.llm import queries
from linkframe.llm.bloom import build_bloom_filter, build_duplicate_filter
from linkframe.llm.exact_copies import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows

ROWS = [
    *EDGE_CASE_DOCS,
    (None, "hot"),
    (5000, "Hot"),
    (5001, "hot "),
    *(
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 250}")
        for doc_id in range(300)
    ),
]


def group_ids_by_text() -> dict[str, list]:
    return {
        text
        or "": [
            doc_id for doc_id, other_text in ROWS if (other_text or "") == (text or "")
        ]
        for _, text in ROWS
    }


def max_non_null_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_groups_are_exact_regardless_of_bloom_filter_saturation(
    table, max_filter_bytes
):
    ids_by_text = group_ids_by_text()
    expected = [
        (
            doc_id,
            max_non_null_id(ids),
            len(ids),
            doc_id == max_non_null_id(ids),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in ROWS
        for ids in [ids_by_text[text or ""]]
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_duplicate_groups(table(ROWS, DOCS_SCHEMA), max_filter_bytes)
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_text(table):
    docs = with_conflicting_columns(table(ROWS, DOCS_SCHEMA))
    deduplicated = drop_exact_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [(row.doc_id, row.text or "") for row in rows],
        [(max_non_null_id(v), k) for k, v in group_ids_by_text().items()],
    )


def test_empty_table(table):
    assert (
        exact_duplicate_groups(table([], DOCS_SCHEMA)).count()
        == drop_exact_duplicates(table([], DOCS_SCHEMA)).count()
        == 0
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "id", "xxhash64(IF(id < 10000, id % 5000, id)) AS hash"
    )
    maybe_duplicate = build_duplicate_filter(df.select("hash"), 100_000)("hash")
    maybe_member = build_bloom_filter(df.filter("id < 5000").select("hash"), 5_000)(
        "hash"
    )
    hit_rates = df.groupBy(col("id") < 10_000).agg(
        avg(maybe_duplicate.cast("int")), avg(maybe_member.cast("int"))
    )
    negatives, positives = collect_sorted_rows(hit_rates)
    assert positives[1:] == (1, 1) and max(negatives[1:]) < 0.01


def test_query_matches_reference_sql(spark, sample, ask):
    assert_same_rows(
        collect_sorted_rows(queries.exact_duplicates(spark, sample)),
        ask(queries.EXACT_DUPLICATES_SQL),
    )
