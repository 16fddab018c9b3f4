"""Link records from another source to the register, using the scored pairs from ``matching.match_against``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from linkframe.graph.greedy import greedy_matching
from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import top_per_group


def select_best_match(probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every probe with its ``match_count`` and highest-scoring match, breaking ties by lowest ``other_pk``."""
    best_matches = matches.groupBy("pk").agg(
        expr("min(struct(-score AS loss, other_pk)) AS best"),
        F.count("*").alias("matches"),
    )
    return probes.join(best_matches, "pk", "left").selectExpr(
        *probes.columns,
        "best.other_pk",
        "-best.loss AS score",
        "coalesce(matches, 0) AS match_count",
    )


def select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` matches for each probe, with their 1-based rank as ``place``."""
    return top_per_group(matches, ["pk"], [desc("score"), "other_pk"], count)


def match_one_to_one(
    probes: DataFrame, matches: DataFrame, ties: Sequence[str] = ("pk",)
) -> DataFrame:
    """Greedily select matches by descending score, using each probe and each register record at most once.

    Ties are broken by register id and then by the ``ties`` columns, which must uniquely identify a probe.
    """
    enriched_matches = materialize(
        matches.select(*PAIR_COLUMNS, "score").join(probes, "pk")
    )
    rank = struct((-col("score")).alias("loss"), "other_pk", *ties)
    return enriched_matches.join(
        greedy_matching(enriched_matches.withColumn("rank", rank)), PAIR_COLUMNS
    )
