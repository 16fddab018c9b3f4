"""Queries that run each corpus operator on a directory's full ``documents`` table and return a few columns per row.

Texts and token ids are reported as digests. The SQL constants are DuckDB equivalents of two of the queries. The most
memory-intensive queries lower the session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    trim,
)

from linkframe.llm.byte_pairs import read_ranks, read_tokenizer
from linkframe.llm.exact_copies import exact_duplicate_groups
from linkframe.llm.languages import fit_language_model, with_language
from linkframe.llm.near_copies import SimilarityConfig, near_duplicate_groups
from linkframe.llm.packing import pack_documents
from linkframe.llm.pseudonyms import pseudonymize
from linkframe.llm.quality_model import fit_quality_model, with_quality_score
from linkframe.llm.quality_rules import fit_label_model, with_quality_verdict
from linkframe.llm.repeated_spans import remove_repeated_spans
from linkframe.llm.signals import with_signals
from linkframe.llm.tasks import limit_arrow_batch_size
from linkframe.llm.tokenization import with_round_trip
from linkframe.runtime.frames import repartition_if_small
from linkframe.runtime.scratch import materialize
from linkframe.runtime.session import get_configured_secret

SECRET_CONF_KEY = "spark.linkframe.pseudonyms.secret"
SEPARATOR_ID = 1
SEQUENCE_TOKENS = 2048

_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_SPANS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS content
    FROM placed),
judged AS (
    SELECT *, place + 20 <= n AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across the cores if the input is too small to be split."""
    return repartition_if_small(
        spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet"),
        "doc_id",
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_session_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the session config, or warn and fall back to a public default."""
    return get_configured_secret(spark, SECRET_CONF_KEY)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with what was replaced."""
    texts = pseudonymize(read_documents(spark, data_dir), get_session_secret(spark))
    return texts.select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded bytes."""
    vocabulary = read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return with_round_trip(read_documents(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80% similar."""
    limit_arrow_batch_size(spark)
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 20 words, returning word counts and a digest of the remaining words."""
    limit_arrow_batch_size(spark)
    single_spaced = trim(
        regexp_replace(concat_ws("", "text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), width=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 2,048-token sequences, returning each piece's position and token id checksum."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_bytes"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences with the 50k vocabulary, adding a CRC-32 of each piece's token ids."""
    vocabulary = read_tokenizer(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    pieces = pack_documents(docs, vocabulary, SEPARATOR_ID, SEQUENCE_TOKENS)
    return pieces.select(
        *pieces.columns[:3],
        crc32("token_bytes").alias("ids_crc32"),
        *pieces.columns[3:],
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    signals = _load_signals(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    classified = with_quality_verdict(signals, fit_label_model(signals))
    return classified.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text."""
    return exact_duplicate_groups(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One of five folds is excluded from training and flagged ``held_out``."""
    signals = _load_signals(spark, data_dir)
    labels = spark.read.schema("doc_id bigint, quality int").parquet(
        f"{data_dir}/labels.parquet"
    )
    scored = with_quality_score(
        signals, fit_quality_model(signals, labels.filter(_assign_fold(5) != 0))
    )
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        expr("int(score >= 0.3) AS predicted"),
    )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        with_signals(read_documents(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        )
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
