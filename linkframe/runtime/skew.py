"""Skew-resistant counts, joins and rankings, for data in which one key holds a large share of the rows.

Hot keys are detected by a count with map-side partial aggregation, so detection itself is never skewed. Only a
bounded list of the hottest keys is broadcast. Any other key has at most ``HOT_ROWS`` rows or at most
``1 / MAX_HOT_KEYS`` of the table, and gets no special handling. Results never depend on the list. To bound its size
in bytes, keys longer than ``MAX_KEY_BYTES`` are also excluded and left to adaptive query execution (AQE).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from linkframe.runtime.frames import quoted, small_table
from linkframe.runtime.layout import scale_up_partitions
from linkframe.runtime.scratch import materialize

HOT_ROWS = 5_000
MAX_HOT_KEYS = 20_000
MAX_KEY_BYTES = 8_192
MAX_SALTS = 4_096
_NUM_RANGES = 128

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def select_hot_keys(
    sizes: DataFrame, keys: Sequence[str], size: str, threshold: int
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the largest groups with more than ``threshold`` rows, marked for broadcast."""
    key_bytes = sum(
        octet_length(concat_ws("", col(key).cast("string"))) for key in keys
    )
    # A single predicate keeps the key length check from being pushed below the count, so its shuffle can be reused.
    candidates = sizes.filter(col(size) > when(key_bytes <= MAX_KEY_BYTES, threshold))
    return broadcast(candidates.orderBy(desc(size), *keys).limit(MAX_HOT_KEYS))


def broadcast_if_few(keys: DataFrame, count: int, longest: int) -> DataFrame:
    """Mark ``count`` keys of up to ``longest`` bytes for broadcast if they are within the hot key limits."""
    return (
        broadcast(keys) if count <= MAX_HOT_KEYS and longest <= MAX_KEY_BYTES else keys
    )


def rebalanced(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Shuffle by ``keys``, letting AQE coalesce small partitions and split large ones, even within a key."""
    partition_args = [num_partitions, *keys] if num_partitions else list(keys)
    # Without AQE, Spark would ignore the hint and not shuffle at all.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_args)
    return df.repartition(*partition_args)


def with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    salt_cols: Sequence[str],
    tasks: int = 0,
) -> DataFrame:
    """Add the number of rows that share each row's non-null ``keys``. ``salt_cols`` should vary within a group."""
    return salt_hot_groups(df, keys, name, salt_cols, tasks=tasks).drop("part")


def salt_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    salt_cols: Sequence[str],
    keep_whole: int = 0,
    tasks: int = 0,
) -> DataFrame:
    """Add each row's group size and the salt column ``part``. The result is partitioned by ``keys`` and ``part``.

    Hot groups get their size from the broadcast list and are salted across many parts. All other groups, including
    any with at most ``keep_whole`` rows, stay in a single part and are counted with a window function. Set ``tasks``
    to use more partitions than the session default.
    """
    tagged_df = df.join(_detect_hot_keys(df, keys, keep_whole), list(keys), "left")
    salted_df = tagged_df.withColumn(
        "part", when(isnotnull("hot_size"), xxhash64(*salt_cols))
    )
    salted_df = scale_up_partitions(salted_df, [*keys, "part"], tasks)
    window_count = F.count("*").over(Window.partitionBy(*keys, "part"))
    return salted_df.select(
        *map(quoted, df.columns), coalesce("hot_size", window_count).alias(name), "part"
    )


def split_hot_groups_by_range(
    df: DataFrame, keys: Sequence[str], number: str, up_to: int
) -> DataFrame:
    """Add ``part`` and, for rows in hot groups, the group size as ``hot_size``.

    A hot group with at most ``up_to`` rows is split into approximate quantile ranges of the column ``number``,
    numbered from 1 in ascending order. Larger hot groups are hashed to negative parts. All other groups use part 0.
    """
    quantiles = [i / _NUM_RANGES for i in range(1, _NUM_RANGES)]
    boundaries = percentile_approx(
        expr(f"IF(hot_size <= {up_to}, {number}, NULL)"), quantiles
    ).alias("_cuts")
    # One row per hot key. Materialize it because approximate percentiles may change when recomputed.
    hot_keys = materialize(
        df.join(_detect_hot_keys(df, keys), list(keys))
        .groupBy(*keys, "hot_size")
        .agg(boundaries)
    )
    part_sql = f"""CASE WHEN hot_size IS NULL THEN 0 WHEN _cuts IS NULL THEN -1 - abs(bigint(hash({number})))
                    ELSE array_position(sort_array(array_append(_cuts, {number})), {number}) END"""
    return (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn("part", expr(part_sql))
        .drop("_cuts")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join where ``left`` may have hot keys and ``right`` has few rows per key.

    For each hot key, left rows are salted by a hash of ``salt_cols`` and right rows are replicated to every salt.
    AQE can only split a skewed key when both sides come directly from a shuffle; salting also works when the right
    side is an aggregate or another join. Pass ``sizes`` (the join keys followed by their left row count) to avoid
    recounting. Set ``tasks`` to use more partitions than the session default.
    """
    num_salts = expr(f"least(hot_size DIV {HOT_ROWS} + 1, {MAX_SALTS})").alias("_salts")
    sizes = left.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = select_hot_keys(
        sizes.toDF(*keys, "hot_size"), keys, "hot_size", HOT_ROWS
    ).select(*keys, num_salts)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return scale_up_partitions(salted_df, [*keys, "_salt"], tasks)

    # Null keys never match, so their rows can take any salt.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    left_salt = pmod(
        xxhash64(*salt_cols),
        expr(f"coalesce(_salts, IF({has_null_key}, {MAX_SALTS}, 1))"),
    )
    right_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        add_salt(left, left_salt)
        .join(add_salt(right, right_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in a new column.

    Spark applies the limit in each task before the shuffle, so hot groups are truncated map-side. This only applies
    to limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(f"{name} <= {count}")


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers in a total order, without moving any group into a single task.

    Rows are range partitioned, sorted and numbered within each partition. Only the per-partition counts are
    collected, to compute the offset of each partition.
    """
    numbered_df = materialize(
        df.orderBy(*order).withColumn("_number", monotonically_increasing_id())
    )
    numbered_df = numbered_df.withColumn("_range", shiftright("_number", _ROW_BITS))
    offsets, cumulative_count = [], 0
    for partition_id, row_count in sorted(
        numbered_df.groupBy("_range").count().collect()
    ):
        offsets.append((partition_id, cumulative_count - (partition_id << _ROW_BITS)))
        cumulative_count += row_count
    offsets_df = broadcast(
        small_table(df.sparkSession, offsets, "_range bigint, _shift bigint")
    )
    return numbered_df.join(offsets_df, "_range").select(
        *df.columns, expr("_number + _shift").alias(name)
    )


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = 0
) -> DataFrame:
    sizes = df.groupBy(*keys).agg(F.count("*").alias("hot_size"))
    return select_hot_keys(sizes, keys, "hot_size", max(threshold, HOT_ROWS))
