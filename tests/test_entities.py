"""Edge-case tests for stable entity IDs and cluster size limits."""

from __future__ import annotations

from linkframe.operators.entities import cluster_with_max_size
from linkframe.operators.entity_reports import assign_stable_ids
from tests.support.rows import collect_sorted_rows

ENTITY_SCHEMA = "pk bigint, entity_id bigint"


def test_new_stable_id_is_regenerated_on_collision(table):
    current_df = table([(1, 1), (2, 2)], ENTITY_SCHEMA)
    colliding_id = collect_sorted_rows(
        assign_stable_ids(table([(1, 1)], ENTITY_SCHEMA), current_df, "run")
    )[1][2]
    existing_entity, new_entity = collect_sorted_rows(
        assign_stable_ids(table([(1, colliding_id)], ENTITY_SCHEMA), current_df, "run")
    )
    assert existing_entity[2:] == (colliding_id, True)
    assert new_entity[2] != colliding_id and not new_entity[3]


def test_oversized_cluster_splits_at_lowest_probability_links(spark, table):
    chain = [(pk + 1, pk, 0.8 if pk % 2 else 0.9) for pk in range(7)]
    links_df = table(
        [*chain, (9, 8, 0.1)], "pk bigint, other_pk bigint, probability double"
    )
    entities_df = cluster_with_max_size(
        spark.range(11).toDF("pk"), links_df, "probability", 3
    )
    assert collect_sorted_rows(entities_df) == [(pk, pk - pk % 2) for pk in range(11)]
