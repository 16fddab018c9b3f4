"""Match and merge: iteratively merge entities on the combined values of their records until no matches remain.

This finds duplicates whose evidence is spread over several records (Benjelloun et al., "Swoosh", 2009). Entities can
only merge through shared buckets of the anchor types, so those buckets partition the register into independent
connected components. Small components are merged in memory, and large ones by iterative matching and clustering.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list

from linkframe.graph.components import connected_components, relabel_endpoints
from linkframe.graph.pieces import solve_components, split_by_size
from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    pair_within_groups,
    with_bucket_size,
)
from linkframe.operators.index import KeyIndex, RecordIndex
from linkframe.operators.matching import score_pairs
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize, materialize_counted
from linkframe.runtime.skew import salted_join

# A fact is a value of entity pk that occurs in more than one record. Only entities that share an anchor are compared.
_FACT_COLUMNS = ["pk", "attr_type", "std_value", "is_anchor"]


def match_and_merge(
    index: RecordIndex, entities: DataFrame, anchor_types: Sequence[int], threshold: int
) -> DataFrame:
    """Return every ``pk`` with its input entity as ``first_entity_id`` and its final ``entity_id``.

    Two entities merge if they share a value of an anchor type whose bucket size is within the cap, and the
    exact-match score of their combined values reaches ``threshold``. The result is independent of merge order.
    """
    is_anchor = col("attr_type").isin(*anchor_types) & (col("bucket_size") <= index.cap)
    facts = materialize(
        with_bucket_size(index.keys())
        .filter("bucket_size > 1")
        .join(entities, "pk")
        .select(
            col("entity_id").alias("pk"),
            "attr_type",
            "std_value",
            is_anchor.alias("is_anchor"),
        )
        .distinct()
    )
    anchor_buckets = (
        facts.filter("is_anchor")
        .groupBy(*BUCKET_COLUMNS)
        .agg(collect_list("pk").alias("sharers"))
    )
    edges = anchor_buckets.selectExpr(
        "explode(sharers) AS pk", "array_min(sharers) AS other_pk"
    ).filter("pk != other_pk")
    small_components, large_components = split_by_size(
        salted_join(facts, connected_components(edges), ["pk"], BUCKET_COLUMNS),
        ["pk", *BUCKET_COLUMNS],
    )
    solver = partial(
        _merge_in_memory,
        weights={rule.attr_type: rule.weight for rule in index.rules},
        threshold=threshold,
    )
    merged = solve_components(
        small_components, _FACT_COLUMNS, solver, "pk bigint, component bigint"
    )
    if large_components is not None:
        merged = merged.unionByName(_merge_by_joins(large_components, index, threshold))
    id_mapping = materialize(merged.toDF("entity_id", "merged_id"))
    return salted_join(entities, id_mapping, ["entity_id"], ["pk"], "left").selectExpr(
        "pk",
        "entity_id AS first_entity_id",
        "coalesce(merged_id, entity_id) AS entity_id",
    )


def _merge_by_joins(facts: DataFrame, index: RecordIndex, threshold: int) -> DataFrame:
    keys = facts.select("pk", *BUCKET_COLUMNS)
    pairs = materialize(
        pair_within_groups(
            facts.filter("is_anchor").select("pk", *BUCKET_COLUMNS), BUCKET_COLUMNS
        )
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    merge_edges, pending_pairs = pairs.limit(0), pairs
    while True:
        entity_index = KeyIndex(keys, index.rules)
        matches = score_pairs(pending_pairs, entity_index).filter(
            f"exact_score >= {threshold}"
        )
        matches, match_count = materialize_counted(matches.select(*PAIR_COLUMNS))
        if not match_count:
            return connected_components(merge_edges)
        merge_edges = materialize(merge_edges.union(matches))
        labels = connected_components(matches)
        pairs = materialize(relabel_endpoints(pairs, labels).distinct())
        # Only groups merged in this iteration can produce new matches.
        changed_components = labels.select("component").distinct()
        pending_pairs = union_all(
            pairs.join(changed_components.toDF(id_column), id_column, "left_semi")
            for id_column in PAIR_COLUMNS
        )
        keys = (
            entity_index.keys()
            .join(labels, "pk", "left")
            .withColumn("pk", coalesce("component", "pk"))
        )


@dataclass(eq=False)
class _EntityGroup:
    """A group of entities merged in memory, with their combined values by attribute type and their anchor keys."""

    entities: list[int]
    values: defaultdict[int, set[str]] = field(default_factory=lambda: defaultdict(set))
    anchors: set[tuple[int, str]] = field(default_factory=set)

    def score(self, other: _EntityGroup, weights: Mapping[int, int]) -> int:
        return sum(
            weight
            for t, weight in weights.items()
            if not self.values[t].isdisjoint(other.values[t])
        )

    def absorb(self, other: _EntityGroup) -> None:
        self.entities += other.entities
        self.anchors |= other.anchors
        for attr_type, values in other.values.items():
            self.values[attr_type] |= values


def _merge_in_memory(
    facts: list[tuple], weights: Mapping[int, int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Merge matching groups that share an anchor, requeuing each merged group for comparison."""
    group_by_entity = {
        entity: _EntityGroup([entity]) for entity in {fact[0] for fact in facts}
    }
    entities_by_anchor = defaultdict(list)
    for entity, attr_type, value, is_anchor in facts:
        group_by_entity[entity].values[attr_type].add(value)
        if is_anchor:
            group_by_entity[entity].anchors.add((attr_type, value))
            entities_by_anchor[attr_type, value].append(entity)
    pending_groups = set(group_by_entity.values())
    while pending_groups:
        group = pending_groups.pop()
        group.anchors = {
            key
            for key in group.anchors
            if any(
                group_by_entity[entity] is not group
                for entity in entities_by_anchor[key]
            )
        }
        for neighbour in {
            group_by_entity[entity]
            for key in group.anchors
            for entity in entities_by_anchor[key]
        } - {group}:
            if group.score(neighbour, weights) >= threshold:
                smaller_group, group = sorted(
                    [group, neighbour], key=lambda g: len(g.entities)
                )
                group.absorb(smaller_group)
                group_by_entity.update(dict.fromkeys(smaller_group.entities, group))
                pending_groups.discard(smaller_group)
                pending_groups.add(group)
    for group in set(group_by_entity.values()):
        min_id = min(group.entities)
        yield from ((entity, min_id) for entity in group.entities if entity != min_id)
