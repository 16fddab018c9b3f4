"""Active learning: select the most informative pairs to label.

Pairs are scored by the expected reduction in prediction variance, summed over all unreviewed pairs (Schein and
Ungar, "Active Learning for Logistic Regression", 2007). This favours pairs that are uncertain, unlike those already
labelled, and representative of many others. The score does not depend on the label's value, so each selection can
account for the pending labels of earlier selections, which avoids redundant queries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from linkframe.learning.classifier import PairClassifier, ComparisonPatterns
from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.runtime.frames import small_table, estimate_source_bytes, union_all
from linkframe.runtime.layout import materialize_bucketed, estimate_task_count
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import top_per_group

# Approximate in-memory bytes of candidate pairs per stored byte of source data.
_PAIR_EXPANSION_FACTOR = 32


class ActiveLearningSession:
    """Selects pairs to review in rounds from ``candidates`` with ``features`` columns. ``asked`` holds past batches.

    Pairs in ``reviewed`` are never selected, whether or not their labels are passed to a round. Candidates are
    materialized once as a bucketed table, so each round shuffles only the pairs to exclude.
    """

    def __init__(
        self,
        candidates: DataFrame,
        features: Sequence[str],
        reviewed: DataFrame | None = None,
    ):
        num_buckets = estimate_task_count(
            candidates.sparkSession,
            _PAIR_EXPANSION_FACTOR * estimate_source_bytes(candidates),
        )
        self._pool = materialize_bucketed(
            candidates.select(*PAIR_COLUMNS, *features), PAIR_COLUMNS, num_buckets
        )
        self._reviewed = [] if reviewed is None else [reviewed]
        self._features = features
        self.asked: list[DataFrame] = []

    def ask(self, labelled: DataFrame, size: int) -> DataFrame:
        """Refit on all pairs labelled with ``is_match`` so far and return a batch of previously unselected pairs."""
        training = ComparisonPatterns.count(labelled, self._features, "is_match")
        excluded_pairs = union_all(
            pairs.select(*PAIR_COLUMNS)
            for pairs in [labelled, *self._reviewed, *self.asked]
        )
        eligible_pairs = self._pool.join(
            excluded_pairs.hint("shuffle_hash"), PAIR_COLUMNS, "left_anti"
        )
        model = PairClassifier.fit(training, self._features)
        review_batch = select_for_review(model, training, eligible_pairs, 1, size)
        self.asked.append(
            materialize(review_batch.withColumn("batch", lit(len(self.asked) + 1)))
        )
        return self.asked[-1]


def select_for_review(
    model: PairClassifier,
    training: ComparisonPatterns,
    unreviewed: DataFrame,
    num_batches: int,
    batch_size: int,
) -> DataFrame:
    """Select ``num_batches`` review batches from unreviewed pairs that have the model's feature columns.

    Each pair is returned with its 1-based ``batch`` and ``place``, its current match ``probability`` and the
    ``variance_removed`` by its label. The input is read twice. Use ``ActiveLearningSession`` to refit between batches.
    """
    features = list(model.features)
    pool = unreviewed.select(*PAIR_COLUMNS, *features)
    patterns = ComparisonPatterns.count(pool, features)
    selections, draw_counts = [], Counter()
    for i, (pattern_idx, gain) in enumerate(
        islice(
            _select_informative_patterns(model, training, patterns),
            num_batches * batch_size,
        )
    ):
        draw_counts[pattern_idx] += 1
        batch, position = divmod(i, batch_size)
        selections.append(
            (
                batch + 1,
                position + 1,
                gain,
                draw_counts[pattern_idx],
                *patterns.levels[pattern_idx].tolist(),
            )
        )
    schema = "batch int, place int, variance_removed double, draw int, " + ", ".join(
        f"{f} int" for f in features
    )
    sampling_plan = broadcast(small_table(pool.sparkSession, selections, schema))
    candidates = pool.join(sampling_plan, features, "left_semi")
    sampled_pairs = top_per_group(
        candidates,
        features,
        [xxhash64(*PAIR_COLUMNS), *PAIR_COLUMNS],
        max(draw_counts.values(), default=1),
        "draw",
    )
    return sampled_pairs.join(sampling_plan, [*features, "draw"]).select(
        "batch",
        "place",
        *PAIR_COLUMNS,
        model.probability().alias("probability"),
        "variance_removed",
    )


def _select_informative_patterns(
    model: PairClassifier, training: ComparisonPatterns, pool: ComparisonPatterns
) -> Iterator[tuple[int, float]]:
    """Greedily yield the index of the next pattern to label and its expected variance reduction."""
    design = pool.design()
    probabilities = pool.chances(model.weights)
    remaining_counts = pool.pairs.copy()
    label_variance = probabilities * (1 - probabilities)
    sensitivity = design.T * (pool.pairs * label_variance**2) @ design
    covariance = np.linalg.inv(training.information(model.weights))
    while remaining_counts.any():
        update_vectors = design @ covariance
        update_scales = label_variance / (
            1 + label_variance * (update_vectors * design).sum(axis=1)
        )
        gains = update_scales * (update_vectors @ sensitivity * update_vectors).sum(
            axis=1
        )
        best = int(np.where(remaining_counts > 0, gains, -np.inf).argmax())
        yield best, float(gains[best])
        covariance -= update_scales[best] * np.outer(
            update_vectors[best], update_vectors[best]
        )
        remaining_counts[best] -= 1
