"""Recover candidate pairs from buckets that exceed the cap, at a cost linear in the bucket size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, count, expr, lag, struct

from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    bucket_sizes,
    with_bucket_size,
)
from linkframe.operators.index import RecordIndex
from linkframe.operators.keys import explode_values
from linkframe.operators.matching import score_joined_pairs
from linkframe.runtime.frames import estimate_source_bytes, union_all
from linkframe.runtime.layout import estimate_task_count, scale_up_partitions
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import (
    broadcast_if_few,
    with_group_size,
    with_global_row_number,
)

# Sorted members are compared in chunks of this size, which are distributed across tasks.
MEMBERS_PER_STRETCH = 2_000

# Approximate ratio of in-memory to stored size for a record replicated to each of its oversized buckets.
_MEMBER_EXPANSION_FACTOR = 16


def split_oversized_buckets(index: RecordIndex) -> DataFrame:
    """Intersect oversized buckets of different types until the blocks fit the cap.

    Returns one row per block of 2 to ``cap`` records for which every proper subset of its values is still oversized.
    Each row has ``block_size``, the sorted ``members`` and the block's value for each type, or the empty string.
    Only oversized blocks are extended, one value at a time (McNeill, Kardes and Borthwick, "Dynamic Record
    Blocking", 2012).
    """
    block_columns = index.value_columns
    cap = index.cap
    frequent_keys = materialize(
        with_bucket_size(index.keys()).filter(f"bucket_size > {cap}")
    )
    single_value_exprs = (
        f"IF(attr_type = {rule.attr_type}, std_value, NULL) AS {rule.output}"
        for rule in index.rules
    )
    level = frequent_keys.selectExpr(
        "pk",
        f"struct({', '.join(single_value_exprs)}) AS block",
        "bucket_size AS block_size",
    )
    levels = [level]
    for length in range(2, len(block_columns) + 1):
        extended = materialize(
            _extend_blocks(
                level.filter(f"block_size > {cap}"), frequent_keys, index, length
            )
        )
        level, metrics = materialize_measured(
            with_group_size(extended, ["block"], "block_size", ["pk"]).filter(
                "block_size > 1"
            ),
            oversized=expr(f"count_if(block_size > {cap})"),
        )
        levels.append(level)
        if not metrics["oversized"]:
            break
    return (
        union_all(levels)
        .filter(f"block_size <= {cap}")
        .groupBy("block", "block_size")
        .agg(expr("sort_array(collect_list(pk)) AS members"))
        .selectExpr(
            *(f"coalesce(block.{name}, '') AS {name}" for name in block_columns),
            "block_size",
            "members",
        )
    )


def _extend_blocks(
    oversized: DataFrame, frequent_keys: DataFrame, index: RecordIndex, length: int
) -> DataFrame:
    """Return each record's blocks of ``length`` values whose parent blocks (one value fewer) are all oversized."""
    is_unused_type = " OR ".join(
        f"attr_type = {rule.attr_type} AND block.{rule.output} IS NULL"
        for rule in index.rules
    )
    value_exprs = (
        f"IF(attr_type = {rule.attr_type}, std_value, block.{rule.output}) AS {rule.output}"
        for rule in index.rules
    )
    return (
        oversized.join(frequent_keys.hint("merge"), "pk")
        .filter(is_unused_type)
        .selectExpr("pk", *value_exprs)
        .groupBy("pk", *index.value_columns)
        .count()
        .filter(f"count = {length}")
        .select("pk", struct(*index.value_columns).alias("block"))
    )


def score_sorted_neighbours(
    index: RecordIndex, order: Sequence[Column], reach: int
) -> DataFrame:
    """Sort each oversized bucket and score every member against the preceding ``reach`` members.

    Members are sorted by the index columns in ``order`` (ascending, nulls last), then by id. Each pair appears once,
    with its minimum distance in any bucket as ``gap``. The sort is distributed, so it handles buckets of any size.
    """
    sort_keys = {f"_order_{position}": key for position, key in enumerate(order)}
    keys = explode_values(
        index.values.withColumns(sort_keys), index.rules, ["pk", *sort_keys]
    )
    oversized, metrics = materialize_measured(
        bucket_sizes(keys).filter(f"bucket_size > {index.cap}").select(*BUCKET_COLUMNS),
        count=count("*"),
        longest=expr("coalesce(max(octet_length(std_value)), 0)"),
    )
    members = keys.join(
        broadcast_if_few(oversized, **metrics), BUCKET_COLUMNS, "left_semi"
    )
    ranked_members = with_global_row_number(
        members, [*BUCKET_COLUMNS, *map(asc_nulls_last, sort_keys), "pk"], "position"
    )
    joined_pairs = _pair_with_predecessors(
        ranked_members.drop(*sort_keys), index, reach
    )
    return score_joined_pairs(
        joined_pairs, index, index, None, gap=F.min("gap")
    ).select(*PAIR_COLUMNS, "gap", "score")


def _pair_with_predecessors(
    ranked_members: DataFrame, index: RecordIndex, reach: int
) -> DataFrame:
    """Pair each member with its predecessors, including both records' values and their ``gap``.

    The greater id is ``pk``. Values are shuffled once per member rather than once per pair. The last members of each
    chunk (``stretch``) are replicated to the next one to cover pairs that cross the boundary.
    """
    num_partitions = estimate_task_count(
        ranked_members.sparkSession,
        _MEMBER_EXPANSION_FACTOR * estimate_source_bytes(index.values),
    )
    records = index.carried_values()
    chunk_id_sql = f"position DIV {MEMBERS_PER_STRETCH}"
    chunk_ids = expr(
        f"explode(sequence({chunk_id_sql}, (position + {reach}) DIV {MEMBERS_PER_STRETCH})) AS stretch"
    )
    window = Window.partitionBy("stretch", *BUCKET_COLUMNS).orderBy("position")
    predecessors = array(
        *(lag("later", gap).over(window) for gap in range(1, reach + 1))
    )
    pair_exprs = [
        f"IF(later.pk {comparison} earlier.pk, later.{name}, earlier.{name}) AS {prefix}{name}"
        for prefix, comparison in (("", ">"), ("other_", "<"))
        for name in records.columns
    ]
    return (
        ranked_members.join(
            scale_up_partitions(records, ["pk"], num_partitions).hint("merge"), "pk"
        )
        .select(
            *BUCKET_COLUMNS,
            "position",
            struct(*records.columns).alias("later"),
            chunk_ids,
        )
        .repartition(num_partitions, "stretch")
        .withColumn("before", predecessors)
        .filter(f"stretch = {chunk_id_sql}")
        .selectExpr("later", "posexplode(before) AS (skipped, earlier)")
        .filter("earlier IS NOT NULL")
        .selectExpr(*pair_exprs, "skipped + 1 AS gap")
    )
