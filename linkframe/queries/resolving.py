"""Queries for entity resolution and entity-level reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, size

from linkframe.functions.text import clean_names
from linkframe.operators import entities, entity_reports, timelines
from linkframe.operators.changes import apply_changes_to_index
from linkframe.operators.ids import with_ids
from linkframe.operators.keys import explode_values
from linkframe.operators.match_merge import match_and_merge
from linkframe.operators.matching import cross_match
from linkframe.operators.rules import Rule
from linkframe.queries.inputs import (
    ADDRESS,
    GIVEN_NAME,
    IDENTIFIER,
    SURNAME,
    Resolution,
    bind_job,
    load_clerk_verdicts,
    resolve_register,
    create_scratch_store,
)
from linkframe.sources.changes import to_record_changes
from linkframe.sources.tables import read_table


def entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients by connected components, returning each client's entity ID and entity size."""
    return entities.with_entity_size(resolve_register(spark, folder).entities)


def entity_clusters_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients with confirmed pairs as must-link and rejected pairs as cannot-link constraints."""
    resolution = resolve_register(spark, folder)
    return entities.cluster_with_verdicts(
        resolution.records, resolution.matches, load_clerk_verdicts(spark, folder)
    )


def entity_match_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Match and merge entities on their combined values, requiring a shared identifier or address."""
    resolution = resolve_register(spark, folder)
    return match_and_merge(
        resolution.index,
        resolution.entities,
        [IDENTIFIER, ADDRESS],
        resolution.job.threshold,
    )


def entity_pivot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clients so that every member directly matches its entity's pivot record."""
    resolution = resolve_register(spark, folder)
    return entities.cluster_by_pivot(resolution.records, resolution.matches)


def entity_link_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find a shortest path in the match graph from each client to its entity's first record."""
    resolution = resolve_register(spark, folder)
    return entities.find_link_paths(resolution.records, resolution.matches)


def entity_weak_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find bridges in the match graph: single matches whose removal would split an entity in two."""
    return entities.find_weak_links(resolve_register(spark, folder).matches)


def entity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report link density and attribute conflicts for each entity with multiple records."""
    resolution = resolve_register(spark, folder, "birth_date", write_matches=True)
    count_columns = {
        "birth_dates": array("birth_date"),
        "identifiers": col(f"std_{IDENTIFIER}"),
        "addresses": col(f"std_{ADDRESS}"),
    }
    summaries = entity_reports.summarize_entities(
        resolution.members, counted=count_columns
    )
    quality_metrics = entity_reports.with_link_quality(
        summaries, resolution.entities, resolution.matches
    )
    return quality_metrics.select(
        "entity_id",
        "record_count",
        "link_count",
        "density",
        "min_score",
        "mean_score",
        *count_columns,
    )


def entity_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Report the entities that are merged, split, created or removed by applying the change log."""
    return entity_reports.build_change_log(
        *_resolve_before_and_after_changes(spark, folder)
    )


def entity_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign entity IDs that stay stable even if the change log deletes or displaces an entity's first record."""
    return entity_reports.assign_stable_ids(
        *_resolve_before_and_after_changes(spark, folder), run="after changes"
    )


def entity_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build address validity intervals for each entity from its records' current and historical addresses."""
    resolution = resolve_register(spark, folder, "updated_at")
    rule = resolution.job.rules[ADDRESS]
    address_attributes = read_table(spark, folder, "person_attributes").filter(
        "attr_name = 'address'"
    )
    history = address_attributes.selectExpr(
        "clientid AS pk", f"attr_value AS {rule.column}", "recorded_at"
    )
    past_addresses = timelines.get_historical_observations(
        history, resolution.entities, rule, "recorded_at"
    )
    current_addresses = timelines.get_current_observations(
        resolution.members, rule, "updated_at"
    )
    return timelines.build_validity_intervals(
        current_addresses.union(past_addresses)
    ).withColumnRenamed("std_value", "std_address")


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write one golden record per entity and the client-to-entity mapping, then read back the golden records."""
    resolution = resolve_register(
        spark, folder, "lastnames", "address", "birth_date", "updated_at"
    )
    latest_address = entity_reports.latest_value(
        col("address"), size(f"std_{ADDRESS}") > 0, "updated_at", "pk"
    )
    mode_columns = {
        "given_name": col(f"std_{GIVEN_NAME}"),
        "surname": clean_names(col("lastnames")),
        "birth_date": array("birth_date"),
    }
    collect_columns = {"identifiers": col(f"std_{IDENTIFIER}")}
    summaries = entity_reports.summarize_entities(
        resolution.members,
        [latest_address.alias("address")],
        mode_columns,
        collect_columns,
    )
    store = create_scratch_store(spark)
    store.write(
        "golden",
        summaries.select(
            "entity_id", "record_count", *mode_columns, "address", *collect_columns
        ),
        ["entity_id"],
    )
    store.write("entities", resolution.entities, ["pk"])
    store.commit()
    return store.read("golden")


def keyless_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate contact forms to one row per person, weighting a shared email the same as a shared identifier."""
    job = bind_job(spark, folder, "contact_forms", cap=100, threshold=4)
    email_rule = Rule(
        len(job.rules), "email", "email", weight=job.rules[IDENTIFIER].weight
    )
    resolution = Resolution(
        spark, replace(job, rules=[*job.rules, email_rule]), "submitted_at"
    )
    time_range_aggs = [
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    ]
    collect_columns = {
        "identifiers": col(f"std_{IDENTIFIER}"),
        "emails": col(email_rule.output),
    }
    summaries = entity_reports.summarize_entities(
        resolution.members, time_range_aggs, listed=collect_columns
    )
    return summaries.drop("entity_id").withColumnRenamed("record_count", "form_count")


def household_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each entity to a household based on shared addresses and surnames."""
    resolution = resolve_register(spark, folder)
    return entity_reports.assign_households(
        resolution.index, resolution.entities, ADDRESS, SURNAME
    )


def shared_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Find identifiers shared by multiple entities, which indicate misuse, placeholders or missed matches."""
    resolution = resolve_register(spark, folder)
    identifiers = explode_values(
        resolution.members, [resolution.job.rules[IDENTIFIER]], ["entity_id"]
    )
    return entity_reports.find_values_shared_by_entities(identifiers).drop("attr_type")


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entities shared by each pair of source systems and those duplicated within each system."""
    resolution = resolve_register(spark, folder, "source_system")
    return entity_reports.compute_source_overlap(
        resolution.members, expr("coalesce(source_system, '')")
    )


def _resolve_before_and_after_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    baseline = resolve_register(spark, folder, "updated_at")
    changes = with_ids(
        to_record_changes(read_table(spark, folder, "person_changes")), baseline.job.key
    )
    updated_index = apply_changes_to_index(baseline.index, changes)
    matches = cross_match(updated_index, baseline.job.threshold)
    return baseline.entities, entities.cluster_connected_components(
        updated_index.values.select("pk"), matches
    )
