"""Tests for language identification: held-out accuracy and rejection."""

from __future__ import annotations

import numpy as np
import pytest

from linkframe.llm import queries
from linkframe.llm.languages import fit_language_model, with_language
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.rows import collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_language_model(
        queries.read_documents(spark, sample), examples_per_language=80
    )


def test_held_out_accuracy_is_high_and_prose_is_rarely_rejected(spark, sample, ask):
    predictions = {
        row.doc_id: row for row in queries.predicted_languages(spark, sample).collect()
    }
    languages = ask("SELECT doc_id, lang FROM documents")
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, lang in languages
                if predictions[doc_id].held_out
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                predictions[doc_id].rejected
                for (doc_id,) in ask("SELECT doc_id FROM labels WHERE quality = 1")
            ]
        )
        < 0.01
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert (
        model.languages == ["de", "en", "es", "fr"]
        and np.bincount(model.owner).min() > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


def test_unknown_languages_are_rejected(table, model):
    unknown_language_texts = [
        "Съешь же ещё этих мягких французских булок да выпей чаю",
        "天地玄黄宇宙洪荒日月盈昃辰宿列张",
        "Hyvää päivää, kuinka voitte? Minä kävelen kaupunkiin ja ostan maitoa, juustoa sekä kukkia kotiin.",
    ]
    rows = with_language(
        table(enumerate(unknown_language_texts), DOCS_SCHEMA), model
    ).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in rows)


def test_handles_edge_case_documents(table, model):
    rows = with_language(
        with_conflicting_columns(
            table([*EDGE_CASE_DOCS, (1, "12 ?"), (2, "a1")], DOCS_SCHEMA)
        ),
        model,
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_DOCS) + 2
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_score_is_independent_of_other_rows_in_batch(table, model):
    docs = table(
        [
            (doc_id, text)
            for doc_id in range(8)
            for text in ("the thing", "é", "und der")
        ],
        DOCS_SCHEMA,
    )
    assert (
        with_language(docs.coalesce(2), model)
        .select("text", "score")
        .distinct()
        .count()
        == 3
    )


def test_small_training_set_with_tied_languages(table):
    docs = table(
        [
            ("same words", "zz"),
            ("same words", "aa"),
            ("x1", "code"),
            (None, "no"),
            ("text", None),
        ],
        LABELLED_TEXT_SCHEMA,
    )
    tied_model = fit_language_model(docs)
    assert tied_model.languages == ["aa", "code", "zz"]
    assert (
        with_language(docs.filter("lang = 'zz'"), tied_model).first().lang_pred == "aa"
    )


def test_empty_training_set(table):
    empty_model = fit_language_model(table([], LABELLED_TEXT_SCHEMA))
    assert collect_sorted_rows(
        with_language(table([(1, "words")], DOCS_SCHEMA), empty_model)
    ) == [(1, "words", "und", 0.0, True)]
    assert with_language(table([], DOCS_SCHEMA), empty_model).collect() == []
