"""Cheap estimates for sizing a run, using sketches and sampling to avoid shuffling all values or all pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    BUCKET_PAIR_COUNT_SQL,
    bucket_sizes,
    pair_within_groups,
)
from linkframe.operators.diagnostics import explode_caps
from linkframe.operators.index import RecordIndex
from linkframe.operators.keys import explode_values
from linkframe.operators.matching import compute_shared_values
from linkframe.runtime.frames import small_table
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import salted_join

# 2**14 registers give HyperLogLog a standard error of 0.8 percent.
_LOG_REGISTERS = 14

# Pre-merge sketches in groups of this many partitions, so no single task receives them all.
SKETCHES_PER_MERGE = 1_000

# Pairs are sampled by splitting a bucket into small random cells and generating all pairs within the sampled cells.
_CELL_SIZE = 4


def estimate_distinct_values(keys: DataFrame, group_column: str) -> DataFrame:
    """Return the exact ``key_count`` and a ``distinct_estimate`` per attribute type and non-null ``group_column``.

    Each type also gets a rollup row with a null ``group_column``, computed by merging the sketches of all its groups.
    """
    sketch = hll_sketch_agg("std_value", _LOG_REGISTERS)
    return (
        keys.groupBy("attr_type", group_column)
        .agg(count("*").alias("keys"), sketch.alias("sketch"))
        .selectExpr(
            "attr_type",
            f"explode(array({group_column}, NULL)) AS {group_column}",
            "keys",
            "sketch",
        )
        .groupBy("attr_type", group_column)
        .agg(
            F.sum("keys").alias("key_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(
    keys: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Use a frequent-items sketch to find values that make up at least ``share`` of their type's ``key_count``.

    No value below ``share - tolerance`` is reported, and the error in ``size_estimate`` is less than
    ``tolerance * key_count``. The sketch's error is at most ``3.5 / num_counters`` of the keys, so it is sized to stay
    within a third of the tolerance.
    """
    num_counters = math.ceil(3 * 3.5 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    merge_groups = keys.withColumn(
        "bundle", expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")
    )
    return (
        merge_groups.groupBy("attr_type", "bundle")
        .agg(
            expr("count(*) AS keys"),
            expr(f"approx_top_k_accumulate(std_value, {num_counters}) AS sketch"),
        )
        .groupBy("attr_type")
        .agg(
            expr("sum(keys) AS key_count"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "attr_type", "key_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .selectExpr(
            "attr_type", "item AS std_value", "key_count", "count AS size_estimate"
        )
        .filter(col("size_estimate") >= col("key_count") * (share - tolerance / 2))
    )


def estimate_candidate_count(
    index: RecordIndex, caps: Sequence[int], pairs_per_tier: int = 30_000
) -> DataFrame:
    """For each cap, return the exact ``pairs_with_repeats`` over all buckets and a deduplicated ``pair_estimate``.

    A pair that shares m buckets has weight 1/m in each (Karp and Luby, 1983). Buckets are stratified into tiers by the
    smallest cap they fit within, and the mean weight is estimated from about ``pairs_per_tier`` sampled pairs per tier,
    regardless of data size. A tier with fewer pairs is counted exactly.
    """
    caps = sorted(caps)
    tier_sql = (
        "CASE "
        + " ".join(f"WHEN bucket_size <= {cap} THEN {cap}L" for cap in caps)
        + " END AS tier"
    )
    sizes = (
        bucket_sizes(index.keys())
        .filter(f"bucket_size BETWEEN 2 AND {caps[-1]}")
        .selectExpr("*", tier_sql)
    )
    pair_count_exprs = {
        str(cap): expr(f"sum(IF(tier = {cap}, {BUCKET_PAIR_COUNT_SQL}, 0))")
        for cap in caps
    }
    sizes, metrics = materialize_measured(sizes, **pair_count_exprs)
    tier_counts = {cap: metrics[str(cap)] or 0 for cap in caps}
    sample_rates = {
        cap: pairs_per_tier / max(pair_count, pairs_per_tier)
        for cap, pair_count in tier_counts.items()
    }

    sample_columns = [*PAIR_COLUMNS, "tier", "drawn_in"]
    shared_values = materialize(
        compute_shared_values(
            _sample_pairs(index, sizes, sample_rates), index.rules, sample_columns
        )
    )
    weight_rows = (
        salted_join(
            explode_values(shared_values, index.rules, sample_columns),
            sizes.drop("tier"),
            BUCKET_COLUMNS,
            PAIR_COLUMNS,
        )
        .select("*", explode_caps(caps))
        .filter("tier <= cap AND bucket_size <= cap")
        .groupBy(*sample_columns, "cap")
        .agg(count("*").alias("buckets"))
        .groupBy("tier", "cap")
        .agg(expr("double(avg(CAST(1 / buckets AS DECIMAL(10, 9)))) AS mean"))
        .collect()
    )
    mean_weights = {(row.tier, row.cap): row.mean for row in weight_rows}
    rows = []
    for cap in caps:
        eligible_counts = {
            tier: pair_count for tier, pair_count in tier_counts.items() if tier <= cap
        }
        estimate = sum(
            pair_count * mean_weights.get((tier, cap), 1)
            for tier, pair_count in eligible_counts.items()
        )
        rows.append(
            (
                cap,
                sum(eligible_counts.values()),
                min(round(estimate), sum(eligible_counts.values())),
            )
        )
    return small_table(
        sizes.sparkSession,
        rows,
        "cap bigint, pairs_with_repeats bigint, pair_estimate bigint",
    )


def _sample_pairs(
    index: RecordIndex, sizes: DataFrame, sample_rates: dict[int, float]
) -> DataFrame:
    """Sample each bucket's pairs at its tier's rate, without generating the unsampled pairs.

    A bucket's records are hashed into cells, so a pair shares a cell with probability 1 / cells. Each cell is then
    sampled with the probability needed to reach the tier's rate.
    """
    sample_rate_sql = (
        "CASE tier "
        + " ".join(
            f"WHEN {tier} THEN {rate:.12e}" for tier, rate in sample_rates.items()
        )
        + " END"
    )
    cell_count_sql = (
        f"least(ceil(bucket_size / {_CELL_SIZE}), floor(1 / chance)) AS cells"
    )
    is_sampled = "shiftrightunsigned(xxhash64(std_value, attr_type, cell), 11) / power(2, 53) < chance * cells"
    sampled_buckets = (
        sizes.selectExpr("*", f"{sample_rate_sql} AS chance")
        .selectExpr(*BUCKET_COLUMNS, "tier", "chance", cell_count_sql)
        .filter(f"exists(sequence(0, cells - 1), cell -> {is_sampled})")
    )
    sampled_records = (
        salted_join(index.keys(), sampled_buckets, BUCKET_COLUMNS, ["pk"])
        .selectExpr("*", "pmod(xxhash64(pk, std_value, attr_type), cells) AS cell")
        .filter(is_sampled)
        .selectExpr("pk", "tier", "xxhash64(cell, std_value, attr_type) AS drawn_in")
        .join(index.values.select("pk", *index.value_columns), "pk")
    )
    return pair_within_groups(sampled_records, ["drawn_in", "tier"])
