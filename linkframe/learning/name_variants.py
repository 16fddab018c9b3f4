"""Mine nicknames and spelling variants from matched records to extend a name dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from linkframe.functions.text import clean_names
from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.operators.matching import join_pair_records
from linkframe.operators.rules import Rule


def find_name_variants(members: DataFrame, matches: DataFrame, rule: Rule) -> DataFrame:
    """Find pairs of differing names among matched records that each have exactly one name.

    ``members`` must have ``pk``, ``entity_id`` and the raw and standardized columns of the name ``rule``. Each pair is
    returned with its ``match_count``, its distinct ``entity_count``, and an ``already_known`` flag that is true if the
    rule maps both names to a shared standardized value.
    """
    single_name_records = (
        members.select(
            "pk", "entity_id", clean_names(col(rule.column)).alias("names"), rule.output
        )
        .filter("size(names) = 1")
        .selectExpr("pk", "entity_id", "names[0] AS name", f"{rule.output} AS results")
    )
    return (
        join_pair_records(matches.select(*PAIR_COLUMNS), single_name_records)
        .filter("name != other_name")
        .groupBy(
            expr("least(name, other_name) AS name_a"),
            expr("greatest(name, other_name) AS name_b"),
        )
        .agg(
            count("*").alias("match_count"),
            count_distinct("entity_id").alias("entity_count"),
            expr("bool_or(arrays_overlap(results, other_results)) AS already_known"),
        )
    )
