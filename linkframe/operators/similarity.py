"""Similarity joins: find near-duplicate values that blocking on exact keys misses."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    transform,
    xxhash64,
)

from linkframe.functions.comparisons import jaccard
from linkframe.functions.text import ngrams
from linkframe.operators.blocking import (
    PAIR_COLUMNS,
    generate_bucket_pairs,
    pair_within_groups,
)
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import join_pair_records, generate_wide_pairs
from linkframe.runtime.frames import repartition_if_small
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import with_group_size

# More hashes per band produce fewer false-positive candidates, but require more bands for the same recall.
_HASHES_PER_BAND = 6

# Larger LSH buckets use prefix filtering: members are paired only if they also share one of their rarest n-grams.
MAX_BAND_BUCKET = 50


def token_pairs(index: RecordIndex) -> DataFrame:
    """Return the pairs that share a token whose bucket is within the cap, given an index with one tokenizing rule.

    ``usable_tokens`` counts those tokens. ``similarity`` is the Jaccard index over all tokens, including frequent ones.
    """
    (token_column,) = index.value_columns
    similarity = jaccard(col(token_column), col(f"other_{token_column}"))
    pairs = (
        generate_bucket_pairs(index.keys_with_values(), index.cap)
        .dropna(subset=[token_column, f"other_{token_column}"])
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("usable_tokens"), F.max(similarity).alias("similarity"))
    )
    if not index.has_wide_records:
        return pairs
    return pairs.union(
        generate_wide_pairs(index, index.values.select("pk", token_column)).select(
            *PAIR_COLUMNS, "shared_buckets", similarity
        )
    )


def find_typo_pairs(values: DataFrame) -> DataFrame:
    """Find all pairs of distinct non-empty strings in the ``value`` column that differ by a single edit.

    The greater string is ``other_value``, and ``edit_kind`` is ``substitution``, ``insertion`` or ``transposition``.
    Strings are joined on an edit signature: a position plus the string without that character, or the result of a
    deletion or transposition. The cost therefore scales with the output size, and common prefixes add no work.
    Signatures are hashed to reduce shuffle size, and each pair is then verified against the original strings.
    """
    values_with_ids = materialize(
        values.withColumn("pk", monotonically_increasing_id())
    )
    positions = repartition_if_small(values_with_ids, "pk").selectExpr(
        "pk", "value", "explode(sequence(1, length(value))) AS place"
    )
    deletion_sql = "overlay(value PLACING '' FROM place FOR 1)"
    build_swap_sql = (
        "overlay({0} PLACING reverse(substr({0}, place, 2)) FROM place)".format
    )

    # Strings with the same signature differ in only one character, so the group size is bounded by the alphabet size.
    substitution_signatures = positions.selectExpr(
        "pk", f"xxhash64({deletion_sql}, place) AS signature"
    )
    substitutions = substitution_signatures.join(
        substitution_signatures.toDF("other_pk", "signature").hint("merge"), "signature"
    )

    chars_ascending_sql = "substr(value, place, 1) < substr(value, place + 1, 1)"
    edit_signatures_sql = f"array(xxhash64({deletion_sql}), IF({chars_ascending_sql}, xxhash64({build_swap_sql('value')}), NULL))"
    value_signatures = values_with_ids.selectExpr(
        "pk AS other_pk", "xxhash64(value) AS signature"
    )
    edit_candidates = positions.selectExpr(
        "pk", "place", f"explode({edit_signatures_sql}) AS signature"
    ).join(value_signatures, "signature")

    candidates = substitutions.filter("other_pk < pk").unionByName(
        edit_candidates, allowMissingColumns=True
    )
    edit_kind_sql = f"""CASE WHEN levenshtein(value, other_value, 1) = 1
                    THEN IF(length(value) = length(other_value), 'substitution', 'insertion')
                    WHEN value != other_value AND {build_swap_sql("value")} = other_value THEN 'transposition' END"""
    verified_pairs = (
        join_pair_records(candidates, values_with_ids)
        .selectExpr("*", f"{edit_kind_sql} AS edit_kind")
        .dropna(subset="edit_kind")
    )
    return _order_pair_values(verified_pairs, values.columns, "edit_kind").distinct()


def find_similar_texts(
    values: DataFrame, threshold: float, gram_length: int = 3, miss_rate: float = 0.02
) -> DataFrame:
    """Find pairs of distinct strings in the ``value`` column with an n-gram Jaccard index of at least ``threshold``.

    The greater string is ``other_value``, and ``similarity`` is exact. Candidates come from MinHash LSH. A pair at
    the threshold is missed with probability ``miss_rate``, and more similar pairs are missed far less often.
    """
    values_with_ngrams = values.select(
        "*", ngrams(col("value"), gram_length).alias("grams")
    )
    values_with_ids = materialize(
        values_with_ngrams.withColumn("pk", monotonically_increasing_id())
    )
    collision_probability = min(threshold**_HASHES_PER_BAND, 1 - miss_rate)
    band_keys = _band_keys(
        col("grams"), math.ceil(math.log(miss_rate, 1 - collision_probability))
    )
    band_assignments = materialize(
        repartition_if_small(values_with_ids, "pk").select(
            "pk", explode(band_keys).alias("band")
        )
    )
    members, metrics = materialize_measured(
        with_group_size(band_assignments, ["band"], "size", ["pk"]).filter("size > 1"),
        crowded=expr(f"count_if(size > {MAX_BAND_BUCKET})"),
    )
    candidates = pair_within_groups(
        members.filter(f"size <= {MAX_BAND_BUCKET}").drop("size"), ["band"]
    ).select(*PAIR_COLUMNS)
    if metrics["crowded"]:
        oversized_members = members.filter(f"size > {MAX_BAND_BUCKET}").drop("size")
        candidates = candidates.union(
            _generate_prefix_filtered_pairs(
                oversized_members, values_with_ids, threshold
            )
        )
    similarity = jaccard(col("grams"), col("other_grams"))
    scored_pairs = join_pair_records(candidates.distinct(), values_with_ids).withColumn(
        "similarity", similarity
    )
    return _order_pair_values(
        scored_pairs.filter(col("similarity") >= threshold),
        values.columns,
        "similarity",
    )


def _band_keys(grams: Column, num_bands: int) -> Column:
    """Compute one LSH key per band. Two n-gram sets share a key if all the band's MinHash values are equal."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def band_keys(gram_hashes: pa.Array) -> pa.Array:
        flat_hashes = gram_hashes.flatten().to_numpy().view(np.uint64)
        row_starts = (
            gram_hashes.offsets.to_numpy()[:-1] - gram_hashes.offsets[0].as_py()
        )
        keys = [
            sum(
                np.minimum.reduceat(flat_hashes * multiplier, row_starts)
                for multiplier in band
            )
            for band in multipliers
        ]
        offsets = np.arange(len(gram_hashes) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(keys).ravel().view(np.int64)
        )

    return band_keys(transform(grams, lambda gram: xxhash64(gram)))


def _generate_prefix_filtered_pairs(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs within LSH buckets that pass the prefix filter, which has no false negatives.

    With all n-grams ordered by frequency, two similar sets must share one of the few rarest n-grams of each
    (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
    """
    grams = texts.join(members, "pk", "left_semi").selectExpr(
        "pk", "size(grams) AS size", "explode(grams) AS gram"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("pk").orderBy("frequency", "gram")
    )
    relaxed_threshold = threshold - 1e-9
    prefixes = (
        with_group_size(grams, ["gram"], "frequency", ["pk"])
        .withColumn("rest", col("size") - frequency_rank + 1)
        .filter(f"rest >= size * {relaxed_threshold} AND frequency > 1")
    )
    keys = materialize(
        members.join(prefixes, "pk").select("band", "gram", "pk", "size", "rest")
    )
    other_keys = keys.toDF("band", "gram", "other_pk", "other_size", "other_rest")
    positional_filter = f"least(rest, other_rest) >= (size + other_size) * {relaxed_threshold / (1 + relaxed_threshold)}"
    return (
        keys.join(other_keys, ["band", "gram"])
        .filter(f"other_pk < pk AND {positional_filter}")
        .select(*PAIR_COLUMNS)
    )


def _order_pair_values(
    pairs: DataFrame, record_columns: list[str], *shared_columns: str
) -> DataFrame:
    left_exprs = (
        f"IF(value < other_value, {name}, other_{name}) AS {name}"
        for name in record_columns
    )
    right_exprs = (
        f"IF(value < other_value, other_{name}, {name}) AS other_{name}"
        for name in record_columns
    )
    return pairs.selectExpr(*left_exprs, *right_exprs, *shared_columns)
