"""Timelines: validity intervals for an entity's attribute values, in the style of SCD Type 2.

An *observation* is the ``std_value`` of an ``entity_id`` at timestamp ``seen_at``. An *interval* is a maximal run of
an entity's consecutive observations with the same value, so reverting to an earlier value starts a new interval.

To handle skew, entities with many observations are partitioned into time ranges. Each range is processed
independently, using a one-row-per-range summary for offsets and boundary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    unix_micros,
)

from linkframe.operators.index import build_standardized_values
from linkframe.operators.keys import explode_values
from linkframe.operators.rules import Rule
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import split_hot_groups_by_range, salted_join

_OBSERVATION_COLUMNS = ["entity_id", "seen_at", "std_value"]
_RANGE_COLUMNS = ["entity_id", "part"]
_UNLIMITED_SIZE = 2**63 - 1


def get_current_observations(
    members: DataFrame, rule: Rule, timestamp_col: str
) -> DataFrame:
    """Extract observations from records that already have an ``entity_id`` and standardized values."""
    return (
        explode_values(members, [rule], ["entity_id", timestamp_col])
        .withColumnRenamed(timestamp_col, "seen_at")
        .select(*_OBSERVATION_COLUMNS)
    )


def get_historical_observations(
    history: DataFrame, entities: DataFrame, rule: Rule, timestamp_col: str
) -> DataFrame:
    """Extract observations from raw rows with ``pk``, a timestamp and the rule's column. Unmatched rows are dropped."""
    values = (
        explode_values(
            build_standardized_values(history, [rule], [timestamp_col]),
            [rule],
            ["pk", timestamp_col],
        )
        .dropna()
        .distinct()
    )
    observations = materialize(values.withColumnRenamed(timestamp_col, "seen_at"))
    return salted_join(observations, entities, ["pk"], ["seen_at", "std_value"]).select(
        *_OBSERVATION_COLUMNS
    )


def build_validity_intervals(observations: DataFrame) -> DataFrame:
    """Collapse observations into one row per validity interval.

    The output columns are ``entity_id``, ``stay_no`` (1-based interval number), ``std_value``, ``valid_from``,
    ``valid_to`` and ``sightings`` (observation count).

    Each interval ends when the next starts, and the last is open-ended. Observations with nulls are ignored. Only the
    minimum value per entity and timestamp is kept, so duplicates and row order do not affect the result.
    """
    grouped = (
        observations.select(*_OBSERVATION_COLUMNS)
        .dropna()
        .groupBy("entity_id", unix_micros("seen_at").alias("micros"))
    )
    deduplicated_df = materialize(grouped.agg(F.min("std_value").alias("std_value")))
    interval_starts = materialize(
        _find_interval_starts(
            split_hot_groups_by_range(
                deduplicated_df, ["entity_id"], "micros", up_to=_UNLIMITED_SIZE
            )
        )
    )
    start_struct = struct("micros", "position")
    range_stats = (
        interval_starts.filter("part > 0")
        .groupBy(*_RANGE_COLUMNS)
        .agg(count("*").alias("size"), F.min(start_struct).alias("first"))
    )
    range_boundaries = range_stats.select(
        *_RANGE_COLUMNS,
        (F.sum("size").over(_across_ranges_window()) - col("size")).alias(
            "stays_before"
        ),
        lead("first").over(_across_ranges_window()).alias("start_after"),
    )
    return (
        interval_starts.join(range_boundaries, _RANGE_COLUMNS, "left")
        .withColumn("place", row_number().over(_within_range_window()))
        .withColumn(
            "next",
            coalesce(lead(start_struct).over(_within_range_window()), "start_after"),
        )
        .selectExpr(
            "entity_id",
            "coalesce(stays_before, 0) + place AS stay_no",
            "std_value",
            "timestamp_micros(micros) AS valid_from",
            "timestamp_micros(next.micros) AS valid_to",
            "coalesce(next.position, total + 1) - position AS sightings",
        )
    )


def _find_interval_starts(partitioned_df: DataFrame) -> DataFrame:
    """Return each interval's first observation, with its ``position`` among the entity's ``total`` observations."""
    last_value = max_by("std_value", "micros").alias("last")
    range_stats = (
        partitioned_df.filter("part > 0")
        .groupBy(*_RANGE_COLUMNS)
        .agg(count("*").alias("size"), last_value)
    )
    range_boundaries = range_stats.select(
        *_RANGE_COLUMNS,
        (F.sum("size").over(_across_ranges_window()) - col("size")).alias(
            "rows_before"
        ),
        lag("last").over(_across_ranges_window()).alias("value_before"),
    )
    full_range_window = _within_range_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = partitioned_df.join(range_boundaries, _RANGE_COLUMNS, "left").select(
        *_RANGE_COLUMNS,
        "micros",
        "std_value",
        (
            expr("coalesce(rows_before, 0)") + row_number().over(_within_range_window())
        ).alias("position"),
        coalesce("hot_size", count("*").over(full_range_window)).alias("total"),
        coalesce(lag("std_value").over(_within_range_window()), "value_before").alias(
            "previous"
        ),
    )
    return numbered_df.filter("std_value IS DISTINCT FROM previous").drop("previous")


def _within_range_window() -> WindowSpec:
    return Window.partitionBy(*_RANGE_COLUMNS).orderBy("micros")


def _across_ranges_window() -> WindowSpec:
    return Window.partitionBy("entity_id").orderBy("part")
