"""Two-pass exact deduplication.

The first pass uses a Bloom filter to find candidate duplicate hashes. The second shuffles only the candidate rows
and groups them by SHA-256; all other rows bypass the shuffle. Texts are compared without normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from linkframe.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from linkframe.llm.tasks import temp_column_name
from linkframe.runtime.scratch import materialize, materialize_counted
from linkframe.runtime.skew import salted_join, top_per_group


def exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are scanned once. Each group of identical texts keeps its largest id, with null ids ranked lowest. Null and
    empty texts form one group. Rows with the same id and text all count towards ``group_size`` and get the same
    ``kept`` value.
    """
    digests_df, count = materialize_counted(
        docs.select("doc_id", _text_sha256().alias("digest"))
    )
    is_candidate = build_duplicate_filter(
        digests_df.select(xxhash64("digest")), count, max_filter_bytes
    )(xxhash64("digest"))
    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )

    candidates_df = digests_df.filter(is_candidate)
    groups_df = materialize(
        candidates_df.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("size")
        )
    )
    joined_df = salted_join(
        candidates_df,
        groups_df,
        ["digest"],
        ["doc_id"],
        sizes=groups_df.select("digest", "size"),
    )
    return unique_df.unionByName(
        joined_df.withColumnRenamed("size", "group_size")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id per group and preserving all columns.

    Null ids rank lowest. Null and empty texts form one group. Ties on id are broken by a hash of the whole row.
    """
    text_hash = xxhash64(coalesce("text", lit("")))
    is_candidate = build_duplicate_filter(
        docs.select(text_hash), docs.count(), max_filter_bytes
    )(text_hash)
    digest_col = temp_column_name()
    rank_col = temp_column_name()
    candidates_df = docs.filter(is_candidate).withColumn(digest_col, _text_sha256())
    order_by = [
        desc_nulls_last("doc_id"),
        xxhash64(to_json(struct("*").dropFields(digest_col))),
    ]
    return docs.filter(~is_candidate).union(
        top_per_group(candidates_df, [digest_col], order_by, 1, rank_col).drop(
            digest_col, rank_col
        )
    )


def _text_sha256() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))
