"""Test quality signals, labeling functions and the additive classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from linkframe.llm import queries
from linkframe.llm.quality_model import fit_quality_model, with_quality_score
from linkframe.llm.quality_rules import (
    LabelingFunction,
    fit_label_model,
    with_quality_verdict,
)
from linkframe.llm.signals import with_signals
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"
ROWS = [
    *EDGE_CASE_DOCS,
    (1, "a\n\na\n \n \na \nb\r\nb\r\nb"),
    (2, "a a a a a a"),
    (3, "p q r s t # p q r\ns t <é> u v w x y z"),
    (4, "p q r s t"),
]


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_verdicts_on_edge_case_rows(table):
    signals_df = with_signals(
        with_conflicting_columns(table(ROWS, DOCS_SCHEMA))
        .selectExpr("*", "'stale' AS n_words")
        .coalesce(2)
    )
    rows = with_quality_verdict(signals_df, fit_label_model(signals_df)).collect()
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in rows],
        [expected_base_counts(*row) for row in ROWS],
    )
    assert not any(row.kept for row in rows if row.base_failed)


def test_label_model_learns_accuracies_unsupervised_and_beats_all_must_pass_baseline(
    table,
):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.random(20_000) < 0.7
    votes = np.where(
        (rng.random((len(true_labels), 6)) < accuracies) == true_labels[:, None], 1, -1
    )
    votes *= rng.random(votes.shape) < 0.9
    votes_df = table(
        zip(true_labels.tolist(), votes.tolist()), "good boolean, votes array<int>"
    )
    model = fit_label_model(
        votes_df,
        [
            LabelingFunction(str(n), f"votes[{n}] < 0", f"votes[{n}] > 0")
            for n in range(6)
        ],
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    verdicts_df = with_quality_verdict(
        votes_df.selectExpr("*", "50 AS n_words", "0 AS n_repeat_words"), model
    )
    assert (
        verdicts_df.filter("kept = good").count() / len(true_labels)
        > 0.95
        > ((votes >= 0).all(axis=1) == true_labels).mean()
    )


def test_votes_on_sample_keep_high_quality_and_drop_low_quality_documents(
    spark, sample, ask
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_votes(spark, sample).collect()
    }
    expected = [
        expected_base_counts(*row) for row in ask("SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in rows_by_id.values()], expected
    )
    labelled = [
        (rows_by_id[doc_id], quality)
        for doc_id, quality in ask("SELECT doc_id, quality FROM labels")
    ]
    assert (
        np.mean(
            [row.kept for row, quality in labelled if quality and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for row, quality in labelled if not quality]) < 0.1


def test_keeps_documents_when_entire_corpus_is_high_quality(table, ask):
    signals_df = with_signals(
        table(
            ask(
                "SELECT doc_id, text FROM documents NATURAL JOIN labels WHERE quality = 1"
            ),
            DOCS_SCHEMA,
        )
    )
    rows = (
        with_quality_verdict(signals_df, fit_label_model(signals_df))
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows]) > 0.98


def test_pairwise_terms_capture_feature_interactions(spark):
    df = spark.range(4_000).selectExpr(
        "id AS doc_id", *(f"hash(id, {n}) / pow(2, 31) AS x{n}" for n in range(3))
    )
    df = df.selectExpr("*", "int(x0 * x2 > 0) AS quality")
    features = {name: name for name in ("x0", "x1", "x2")}
    correct_counts = []
    for n_pairs in (0, 1):
        model = fit_quality_model(
            df, df.filter("doc_id < 3000"), features, max_examples=1_000, pairs=n_pairs
        )
        correct_counts.append(
            with_quality_score(df, model)
            .filter("doc_id >= 3000 AND int(score > 0.5) = quality")
            .count()
        )
    assert model.terms[-1].features == ("x0", "x2")
    assert correct_counts[0] < 600 and correct_counts[1] > 900


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (1, 0), (2, None), (None, 1), (9006, 1), (9001, 0), (77, 0)]],
)
def test_scores_on_edge_case_rows(table, labels):
    signals_df = with_signals(with_conflicting_columns(table(ROWS, DOCS_SCHEMA)))
    rows = with_quality_score(
        signals_df, fit_quality_model(signals_df, table(labels, LABEL_SCHEMA))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(ROWS) and all(
        0 < row.score < 1 if labels else row.score == 0.5 for row in rows
    )


def test_empty_table(table):
    signals_df = with_signals(table([], DOCS_SCHEMA))
    assert with_quality_verdict(signals_df, fit_label_model(signals_df)).collect() == []
    assert (
        with_quality_score(
            signals_df, fit_quality_model(signals_df, table([], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_scores_on_held_out_documents(spark, sample, ask):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample).collect()
    }
    labels = ask("SELECT doc_id, quality FROM labels")
    assert len(rows_by_id) == 1_000
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == quality
                for doc_id, quality in labels
                if rows_by_id[doc_id].held_out
            ]
        )
        > 0.95
    )
