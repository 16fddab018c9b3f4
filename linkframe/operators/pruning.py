"""Meta-blocking: keep only each record's top-ranked candidates (Papadakis et al., "Meta-Blocking", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from linkframe.operators.blocking import PAIR_COLUMNS, generate_bucket_pairs
from linkframe.runtime.skew import top_per_group

# A shared bucket of n records has weight 1/n. Fixed-point arithmetic keeps sums exact, so ties are deterministic.
_WEIGHT_SCALE = 1_000_000


def prune_candidates(keys: DataFrame, cap: int, choices: int) -> DataFrame:
    """Return the candidate pairs that rank in the top ``choices`` for at least one of their records.

    Each record's candidates are ranked by descending ``weight``, then by id. The weight is higher for pairs that
    share more and smaller buckets. A pair is ``mutual`` if it ranks in the top ``choices`` for both records.
    """
    weighted_pairs = (
        generate_bucket_pairs(keys, cap)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr(f"sum({_WEIGHT_SCALE} DIV bucket_size) AS weight"))
    )
    directed_pairs = weighted_pairs.selectExpr(
        "weight", "stack(2, pk, other_pk, other_pk, pk) AS (chooser, partner)"
    )
    return (
        top_per_group(directed_pairs, ["chooser"], [desc("weight"), "partner"], choices)
        .selectExpr(
            "greatest(chooser, partner) AS pk",
            "least(chooser, partner) AS other_pk",
            "weight",
        )
        .groupBy(*PAIR_COLUMNS, "weight")
        .agg(expr("count(*) = 2 AS mutual"))
    )
