"""Corpus preparation pipeline: language filtering, exact and near deduplication, PII pseudonymization, packing.

Each stage takes a session, the previous stage's output, and the table directory. All stages but the last preserve
their input columns. See ``linkframe.llm`` for how nulls, ties and duplicate rows are handled.
Stages that send text to Python workers lower the session's Arrow batch size, unless it is explicitly configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linkframe.llm.exact_copies import drop_exact_duplicates
from linkframe.llm.languages import fit_language_model, with_language
from linkframe.llm.near_copies import SimilarityConfig, drop_near_duplicates
from linkframe.llm.pseudonyms import pseudonymize
from linkframe.llm.queries import (
    pack_with_checksums,
    read_documents,
    get_session_secret,
)
from linkframe.llm.tasks import limit_arrow_batch_size
from linkframe.runtime.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labeled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. If no document has a language label, all are dropped.
    """
    limit_arrow_batch_size(spark)
    classified = with_language(
        _alias_columns_by_position(docs), fit_language_model(docs)
    )
    return _restore_columns(classified.filter("NOT rejected"), docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (at least 80% similarity on five-word shingles), keeping the smallest id per group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. No rows are dropped."""
    pseudonymized = _restore_columns(
        pseudonymize(_alias_columns_by_position(docs), get_session_secret(spark)), docs
    )
    return pseudonymized.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack related ones together. Return one row per sequence segment, with its ids."""
    limit_arrow_batch_size(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_columns_by_position(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``text`` by position to avoid collisions with columns that an operator adds."""
    return docs.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*df.columns[: len(docs.columns)]).toDF(*docs.columns)
