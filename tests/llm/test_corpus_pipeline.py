"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from linkframe.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

pytestmark = pytest.mark.filterwarnings("ignore:Anyone can undo")


def test_each_stage_filters_or_transforms_expected_documents(spark, table, sample, ask):
    prose = ask(
        """SELECT documents.* FROM documents NATURAL JOIN labels WHERE quality = 1 AND length(text) > 1500
           QUALIFY row_number() OVER (PARTITION BY lang ORDER BY doc_id) <= 25 ORDER BY doc_id"""
    )
    first, second, third = (row[1] for row in prose[:3])
    # The email address is fake test data.
    injected_docs = {
        2001: "Это совсем другой язык",
        2002: first,
        2003: f"{second} the",
        -1: f"{third} jo.1@example.com",
    }
    rows = [
        *prose,
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in [*injected_docs.items(), *EDGE_CASE_DOCS]
        ),
    ]
    docs = with_conflicting_columns(table(rows, DOCUMENT_SCHEMA)).selectExpr(
        "*", "'own' AS score", "'own' AS replaced"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample))
        outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert {row[0] for row in prose} | {2002, 2003, -1} <= outputs["language_id"].keys()
    assert not {2001, 9001, 9002} & outputs["language_id"].keys()
    assert 2002 in outputs["exact_dedup"] and prose[0][0] not in outputs["exact_dedup"]
    assert 2003 in outputs["exact_dedup"] and 2003 not in outputs["near_dedup"]
    masked_doc = outputs["pii"][-1]
    assert (
        "jo.1@example.com" not in masked_doc.text
        and masked_doc.n_chars == len(masked_doc.text)
        and masked_doc.score == "own"
    )
    assert (
        outputs["near_dedup"].keys()
        == outputs["pii"].keys()
        == outputs["packing"].keys()
    )


def test_empty_corpus(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "sequence_id" in result.columns
