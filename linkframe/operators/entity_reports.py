"""Reports on resolved entities: golden records, quality metrics, change logs, households and source overlap.

``entities`` has one row per ``pk`` with its ``entity_id``. Rows are pre-aggregated by entity and value before the final
aggregation by entity, so a single task receives only the distinct values of a very large entity, and only when the
output lists them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from linkframe.operators.blocking import BUCKET_COLUMNS, filter_keys_by_bucket_size
from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.index import RecordIndex
from linkframe.runtime.frames import build_stack_sql, union_all
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import salted_join


def summarize_entities(
    members: DataFrame,
    aggregates: Sequence[Column] = (),
    most_common: Mapping[str, Column] | None = None,
    listed: Mapping[str, Column] | None = None,
    counted: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``members`` to one row per ``entity_id``, with ``record_count`` and any additional ``aggregates``.

    Each mapping goes from an output column name to an expression for a member's value set. Per entity,
    ``most_common`` returns the mode (the smallest on a tie, null if there are no values), ``listed`` returns the
    distinct values in ascending order, and ``counted`` returns the distinct count.
    """
    agg_specs = [
        (
            "(min(struct(-records, {0})) FILTER (WHERE {0} IS NOT NULL)).{0} AS {0}",
            most_common or {},
        ),
        ("sort_array(collect_list({0})) AS {0}", listed or {}),
        ("count({0}) AS {0}", counted or {}),
    ]
    value_sets = {
        name: values for _, columns in agg_specs for name, values in columns.items()
    }
    # Count all value sets in one pass: each value gets its own row, with nulls in the other sets' columns.
    stack_rows = (
        [name if name == active_name else "NULL" for name in value_sets]
        for active_name in value_sets
    )
    values = members.withColumns(value_sets).selectExpr(
        "entity_id", build_stack_sql(list(value_sets), stack_rows)
    )
    for name in value_sets:
        values = values.withColumn(name, explode_outer(name))
    per_entity = (
        values.groupBy("entity_id", *value_sets)
        .agg(F.count("*").alias("records"))
        .groupBy("entity_id")
        .agg(
            *(
                expr(template.format(name))
                for template, columns in agg_specs
                for name in columns
            )
        )
    )
    return (
        members.groupBy("entity_id")
        .agg(F.count("*").alias("record_count"), *aggregates)
        .join(per_entity, "entity_id")
    )


def latest_value(value: Column, condition: Column, *order_by: Column | str) -> Column:
    """Return an aggregate for ``value`` in the last row matching ``condition``, sorted by ``order_by``, nulls first."""
    return F.max(when(condition, struct(*order_by, value.alias("_newest"))))["_newest"]


def with_link_quality(
    summaries: DataFrame, entities: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add link count, density and score statistics to entity summaries, dropping entities without matches."""
    link_stats = (
        matches.join(entities, "pk")
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("link_count"),
            F.min("score").alias("min_score"),
            avg("score").alias("mean_score"),
        )
    )
    density = expr("link_count / (double(record_count) * (record_count - 1) / 2)")
    return summaries.join(link_stats, "entity_id").withColumn("density", density)


def build_change_log(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each record's old and new entity across two runs, with ``was_split`` and ``was_merged`` flags.

    Only records present in both runs determine the flags, so a changed entity id, an insert or a delete sets neither.
    """
    old_entities = previous.selectExpr("pk", "entity_id AS old_entity_id")
    change_log = materialize(
        old_entities.join(
            current.selectExpr("pk", "entity_id AS new_entity_id"), "pk", "full"
        )
    )
    stack_args = (
        "true, old_entity_id, new_entity_id, false, new_entity_id, old_entity_id"
    )
    mappings = change_log.selectExpr(
        "*", f"stack(2, {stack_args}) AS (is_old, entity, counterpart)"
    ).filter("entity IS NOT NULL")
    fanout_flags = mappings.groupBy("entity", "is_old").agg(
        expr("min(counterpart) != max(counterpart) AS divided")
    )
    return (
        salted_join(
            mappings,
            fanout_flags.filter("divided"),
            ["entity", "is_old"],
            ["pk"],
            "left",
        )
        .groupBy(*change_log.columns)
        .agg(
            expr("count_if(divided AND is_old) > 0 AS was_split"),
            expr("count_if(divided AND NOT is_old) > 0 AS was_merged"),
        )
    )


def assign_stable_ids(previous: DataFrame, current: DataFrame, run: str) -> DataFrame:
    """Assign each ``current`` record a ``stable_id`` that downstream systems can keep using across runs.

    An ``entity_id`` from ``previous`` is inherited by the entity with the most of its records. An entity with several
    candidate ids takes the one with the largest overlap; ties go to the smallest id. An entity with no candidate has
    ``inherited`` set to false and gets an id hashed from ``run``, which must be unique to this run. Ids that collide
    are regenerated.
    """
    common_records = previous.selectExpr("pk", "entity_id AS earlier_id").join(
        current, "pk"
    )
    inherited_ids = (
        common_records.groupBy("earlier_id", "entity_id")
        .count()
        .groupBy("earlier_id")
        .agg(expr("min(struct(-count AS loss, entity_id)) AS heir"))
        .groupBy("heir.entity_id")
        .agg(expr("min(struct(heir.loss, earlier_id)).earlier_id AS earlier_id"))
    )
    inherited_ids = materialize(inherited_ids)
    new_entities = (
        current.select("entity_id")
        .distinct()
        .join(inherited_ids, "entity_id", "left_anti")
    )
    generated_ids = _generate_unused_ids(
        new_entities, previous.selectExpr("entity_id AS stable_id"), run
    )
    generated_ids = generated_ids.withColumn("inherited", lit(False))
    ids = inherited_ids.selectExpr(
        "entity_id", "earlier_id AS stable_id", "true AS inherited"
    ).unionByName(generated_ids)
    return salted_join(current, ids, ["entity_id"], ["pk"]).select(
        "pk", "entity_id", "stable_id", "inherited"
    )


def _generate_unused_ids(
    entities: DataFrame, existing_ids: DataFrame, run: str
) -> DataFrame:
    """Generate a unique ``stable_id`` that is not in ``existing_ids`` for each ``entity_id``, retrying on collisions."""
    results: list[DataFrame] = []
    for attempt in count():
        candidate_ids = entities.select(
            "entity_id",
            xxhash64(lit(run + "+" * attempt), "entity_id").alias("stable_id"),
        )
        id_counts = (
            union_all(
                ids.select("stable_id")
                for ids in [existing_ids, candidate_ids, *results]
            )
            .groupBy("stable_id")
            .count()
        )
        checked_ids, metrics = materialize_measured(
            candidate_ids.join(id_counts, "stable_id"),
            clashes=expr("count_if(count > 1)"),
        )
        results.append(checked_ids.filter("count = 1").drop("count"))
        if not metrics["clashes"]:
            return union_all(results)
        entities = checked_ids.filter("count > 1")


def assign_households(
    index: RecordIndex, entities: DataFrame, address_type: int, surname_type: int
) -> DataFrame:
    """Return each entity with its ``household_id`` and the household's entity and record counts.

    Two entities are linked if they have records that share a surname and an address whose bucket size is within the
    cap. Households are the connected components of these links.
    """
    surname_column = f"std_{surname_type}"
    address_index = replace(
        index, rules=[rule for rule in index.rules if rule.attr_type == address_type]
    )
    address_keys = filter_keys_by_bucket_size(
        address_index.keys(surname_column), index.cap, min_size=2
    )
    household_links = (
        address_keys.join(entities, "pk")
        .select(*BUCKET_COLUMNS, "entity_id", explode(surname_column).alias("surname"))
        .groupBy(*BUCKET_COLUMNS, "surname")
        .agg(collect_set("entity_id").alias("mates"))
        .selectExpr("explode(mates) AS pk", "array_min(mates) AS other_pk")
        .filter("pk != other_pk")
    )
    entity_sizes = materialize(
        entities.groupBy(col("entity_id").alias("pk")).agg(
            F.count("*").alias("records")
        )
    )
    households = cluster_connected_components(entity_sizes, household_links)
    households = materialize(
        households.selectExpr("pk AS entity_id", "entity_id AS household_id", "records")
    )
    sizes = households.groupBy("household_id").agg(
        F.count("*").alias("household_entities"),
        F.sum("records").alias("household_records"),
    )
    return salted_join(households, sizes, ["household_id"], ["entity_id"]).select(
        "entity_id", *sizes.columns
    )


def find_values_shared_by_entities(keys: DataFrame) -> DataFrame:
    """Find values that occur under more than one ``entity_id`` in ``keys``, and the entity where each occurs most."""
    return (
        keys.groupBy(*BUCKET_COLUMNS, "entity_id")
        .agg(F.count("*").alias("records"))
        .groupBy(*BUCKET_COLUMNS)
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("entity_count"),
            expr("min(struct(-records, entity_id)).entity_id AS main_entity_id"),
            F.max("records").alias("main_records"),
        )
        .filter("entity_count > 1")
    )


def compute_source_overlap(members: DataFrame, source_system: Column) -> DataFrame:
    """Count the entities shared by each pair of source systems, and those with duplicates within each system."""
    source_counts = members.groupBy("entity_id", source_system.alias("system")).agg(
        F.count("*").alias("records")
    )
    left = source_counts.toDF("entity_id", "system_a", "in_a")
    right = source_counts.toDF("entity_id", "system_b", "in_b")
    return (
        left.join(right, "entity_id")
        .filter("system_a < system_b OR system_a = system_b AND in_a > 1")
        .groupBy("system_a", "system_b")
        .agg(
            F.count("*").alias("entity_count"),
            expr("sum(IF(system_a = system_b, in_a, in_a + in_b)) AS record_count"),
        )
    )
