"""Blocking: group records that share a value into buckets and generate candidate pairs within them.

Every function takes ``keys``, a table with one row per ``pk``, ``attr_type`` and ``std_value``, and scans it more than
once. The cap is inclusive: a larger bucket is oversized, keeps only its count and produces no pairs. Buckets are
counted before members are collected or paired, so no task ever holds more than ``cap`` members of a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    struct,
    when,
)

from linkframe.runtime import skew
from linkframe.runtime.frames import estimate_source_bytes
from linkframe.runtime.layout import estimate_task_count, scale_up_partitions

# The value comes first because sorting is fastest when the leading column has high cardinality.
BUCKET_COLUMNS = ["std_value", "attr_type"]
PAIR_COLUMNS = ["pk", "other_pk"]
_PARTITION_COLUMNS = [*BUCKET_COLUMNS, "part"]

# Work is quadratic in bucket size, so buckets with more members than this are split across tasks.
MEMBERS_PER_TASK = 1_000

# Approximate in-memory bytes of keys per stored byte of source records. Keys may carry their records' values.
_KEY_EXPANSION_FACTOR = 16

# n(n-1)/2. Null for a bucket of more than 2**32 records, where the pair count overflows a bigint.
BUCKET_PAIR_COUNT_SQL = "try_multiply(bucket_size DIV 2, (bucket_size - 1) | 1)"


def bucket_sizes(keys: DataFrame) -> DataFrame:
    """Return one row per bucket with its exact ``bucket_size``."""
    return keys.groupBy(*BUCKET_COLUMNS).agg(count("*").alias("bucket_size"))


def with_bucket_size(keys: DataFrame) -> DataFrame:
    """Add ``bucket_size`` to every key."""
    return skew.with_group_size(keys, BUCKET_COLUMNS, "bucket_size", ["pk"])


def filter_keys_by_bucket_size(
    keys: DataFrame, cap: int, min_size: int = 1, sizes: DataFrame | None = None
) -> DataFrame:
    """Keep keys in buckets of ``min_size`` to ``cap`` records and add ``bucket_size``, from ``sizes`` if given."""
    sizes = (
        bucket_sizes(keys)
        if sizes is None
        else sizes.select(*BUCKET_COLUMNS, "bucket_size")
    )
    # Limit the keys per task, because the same task sorts them for the join and collects them for pairing.
    num_tasks = estimate_task_count(
        keys.sparkSession, _KEY_EXPANSION_FACTOR * estimate_source_bytes(keys)
    )
    eligible = sizes.filter(f"bucket_size BETWEEN {min_size} AND {cap}")
    return scale_up_partitions(
        _drop_hot_keys(keys, sizes, cap), BUCKET_COLUMNS, num_tasks
    ).join(scale_up_partitions(eligible, BUCKET_COLUMNS, num_tasks), BUCKET_COLUMNS)


def buckets(keys: DataFrame, cap: int) -> DataFrame:
    """Build the blocking index: one row per bucket with ``members`` in ascending order, or null if ``oversized``."""
    sizes = bucket_sizes(keys)
    members_sql = f"sort_array(collect_list(pk) FILTER (WHERE bucket_size <= {cap}))"
    return (
        sizes.join(_drop_hot_keys(keys, sizes, cap), BUCKET_COLUMNS, "left")
        .groupBy(*BUCKET_COLUMNS, "bucket_size")
        .agg(expr(f"IF(bucket_size <= {cap}, {members_sql}, NULL) AS members"))
        .selectExpr(
            "attr_type",
            "std_value",
            "bucket_size",
            f"bucket_size > {cap} AS oversized",
            "members",
        )
    )


def with_related_records(keys: DataFrame, cap: int) -> DataFrame:
    """Add ``bucket_size`` and ``related``, the smaller ids in each key's bucket (empty if the bucket is oversized)."""
    if cap > MEMBERS_PER_TASK:
        keys_with_members = skew.salted_join(
            keys, buckets(keys, cap), BUCKET_COLUMNS, ["pk"]
        )
        related_sql = "coalesce(slice(members, 1, int(array_position(members, pk)) - 1), array()) AS related"
        return keys_with_members.selectExpr(*keys.columns, "bucket_size", related_sql)
    salted = skew.salt_hot_groups(
        keys, BUCKET_COLUMNS, "bucket_size", ["pk"], keep_whole=cap
    )
    return salted.withColumn(
        "related",
        collect_list(_id_if_within_cap(cap)).over(
            _preceding_rows_window(_PARTITION_COLUMNS, "pk")
        ),
    ).drop("part")


def related_summary(keys: DataFrame, cap: int) -> DataFrame:
    """Like ``with_related_records``, but return the count, min and max of the smaller ids instead of listing them.

    The lists are quadratic in bucket size, while this summary is linear and scales to any cap. A hot bucket is
    range-partitioned by id; each range is aggregated separately and combined with the totals of preceding ranges.
    """
    partitioned = skew.split_hot_groups_by_range(keys, BUCKET_COLUMNS, "pk", up_to=cap)
    preceding = _preceding_rows_window(_PARTITION_COLUMNS, "pk")
    member_id = _id_if_within_cap(cap)
    partition_size = count("*").over(
        preceding.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        partitioned.join(
            _compute_preceding_range_totals(partitioned.filter("part > 0")),
            _PARTITION_COLUMNS,
            "left",
        )
        .withColumn("bucket_size", coalesce("hot_size", partition_size))
        .select(
            *keys.columns,
            "bucket_size",
            (
                expr("coalesce(count_before, 0)") + count(member_id).over(preceding)
            ).alias("related_count"),
            least("least_before", F.min(member_id).over(preceding)).alias(
                "related_min"
            ),
            greatest("greatest_before", F.max(member_id).over(preceding)).alias(
                "related_max"
            ),
        )
    )


def generate_bucket_pairs(
    keys: DataFrame, cap: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair of members in each bucket within the cap, with the greater id as ``pk``.

    Additional columns of ``keys`` are included for both records, prefixed with ``other_`` for the second.
    """
    return pair_within_buckets(
        filter_keys_by_bucket_size(keys, cap, min_size=2, sizes=sizes), cap
    )


def pair_within_buckets(members: DataFrame, cap: int) -> DataFrame:
    """Like ``generate_bucket_pairs``, for keys that are known to be within the cap and already have ``bucket_size``."""
    bucket = [*BUCKET_COLUMNS, "bucket_size"]
    return (
        pair_within_groups(members, bucket)
        if cap <= MEMBERS_PER_TASK
        else _pair_in_tiles(members, bucket)
    )


def generate_flagged_pairs(
    members: DataFrame, bucket: list[str], cap: int, mark: str
) -> DataFrame:
    """Return the pairs from ``pair_within_buckets`` where the flag column ``mark`` is true for at least one member.

    ``bucket`` lists the columns that identify a bucket and must include ``bucket_size``.
    """
    if cap > MEMBERS_PER_TASK:
        return _pair_in_tiles(members, bucket).filter(f"{mark} OR other_{mark}")
    columns = [name for name in members.columns if name not in bucket]
    other_columns = [f"other_{name}" for name in columns]
    flagged_members = collect_list(when(col(mark), struct(*columns))).over(
        Window.partitionBy(*bucket)
    )
    swap_exprs = (
        f"IF(other_pk < pk, {name}, {other}) AS {name}"
        for name, other in zip(columns + other_columns, other_columns + columns)
    )
    return (
        members.withColumn("_marked", flagged_members)
        .selectExpr(
            *bucket, *columns, f"inline(_marked) AS ({', '.join(other_columns)})"
        )
        .filter(f"other_pk < pk OR {mark} IS NOT TRUE")
        .selectExpr(*bucket, *swap_exprs)
    )


def pair_within_groups(members: DataFrame, group_columns: list[str]) -> DataFrame:
    """Pair the members of each group as in ``generate_bucket_pairs``. The caller must bound the group size."""
    columns = [name for name in members.columns if name not in group_columns]
    other_columns_sql = ", ".join(f"other_{name}" for name in columns)
    return (
        members.groupBy(*group_columns)
        .agg(expr(f"collect_list(struct({', '.join(columns)})) AS _members"))
        .selectExpr(*group_columns, "_members", "inline(_members)")
        .selectExpr(
            *group_columns, *columns, f"inline(_members) AS ({other_columns_sql})"
        )
        .filter("other_pk < pk")
    )


def with_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except ``keep`` with ``other_``."""
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def generate_candidate_pairs(keys: DataFrame, cap: int) -> DataFrame:
    """Return the distinct pairs that share a bucket within the cap, with those buckets' count and minimum size."""
    return (
        generate_bucket_pairs(keys, cap)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("shared_buckets"),
            F.min("bucket_size").alias("smallest_bucket"),
        )
    )


def _drop_hot_keys(keys: DataFrame, sizes: DataFrame, cap: int) -> DataFrame:
    """Drop the keys of the largest oversized buckets map-side, before the join with the bucket sizes."""
    remaining = keys.join(
        skew.select_hot_keys(sizes, BUCKET_COLUMNS, "bucket_size", cap),
        BUCKET_COLUMNS,
        "left_anti",
    )
    # Force a sort-merge join: both sides grow with the data, and the planner's estimates ignore that keys are exploded.
    return remaining.hint("merge")


def _pair_in_tiles(members: DataFrame, bucket: list[str]) -> DataFrame:
    """Distribute a large bucket's pairs across tasks by hashing members into chunks, with one tile per chunk pair."""
    tiled = (
        members.selectExpr("*", f"ceil(bucket_size / {MEMBERS_PER_TASK}) AS chunks")
        .selectExpr(
            "*",
            "pmod(xxhash64(pk), chunks) AS chunk",
            "explode(sequence(0, chunks - 1)) AS partner",
        )
        .selectExpr(
            *members.columns,
            "chunk",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
        )
    )
    tile_key = [*bucket, "low", "high"]
    pairs = pair_within_groups(tiled.repartition(*tile_key), tile_key).filter(
        "low = high OR chunk != other_chunk"
    )
    return pairs.drop("low", "high", "chunk", "other_chunk")


def _id_if_within_cap(cap: int) -> Column:
    return expr(f"IF(bucket_size <= {cap}, pk, NULL)")


def _compute_preceding_range_totals(partitioned: DataFrame) -> DataFrame:
    range_stats = partitioned.groupBy(*BUCKET_COLUMNS, "part").agg(
        count("*").alias("size"),
        F.min("pk").alias("least"),
        F.max("pk").alias("greatest"),
    )
    preceding = _preceding_rows_window(BUCKET_COLUMNS, "part")
    return range_stats.select(
        *BUCKET_COLUMNS,
        "part",
        F.sum("size").over(Window.partitionBy(*BUCKET_COLUMNS)).alias("whole_size"),
        F.sum("size").over(preceding).alias("count_before"),
        F.min("least").over(preceding).alias("least_before"),
        F.max("greatest").over(preceding).alias("greatest_before"),
    )


def _preceding_rows_window(partition_columns: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
