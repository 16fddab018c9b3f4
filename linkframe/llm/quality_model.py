"""Interpretable quality classifier: a generalized additive model with pairwise interactions (Lou et al., 2013).

A document's log-odds are a sum of table lookups: one main effect per binned feature, plus a few interactions between
pairs of features. The tables are trained by cyclic boosting, which fits a shallow tree to the residuals for each term
in turn. Interactions are selected by the gain of such a tree after the main effects have been fitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, expr, lit, pmod, xxhash64

from linkframe.runtime.scratch import materialize_counted

FEATURES = {
    "length": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "line_length": "try_divide(n_words, n_lines)",
    "symbols": "try_divide(n_symbols, n_words)",
    "letters": "try_divide(n_letters, word_chars)",
    "capitals": "try_divide(n_capitals, n_letters)",
    "digits": "try_divide(n_digits, word_chars)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "stops": "try_divide(n_stops, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "sentences": "try_divide(n_ended_lines, n_lines)",
    "vocabulary": "try_divide(log1p(n_distinct_words), log1p(n_words))",
    "real_words": "try_divide(n_letter_words, n_words)",
    "function_words": "try_divide(n_short_words, n_words)",
    "doubled_words": "try_divide(n_doubled_words, n_words)",
    "repeats": "try_divide(n_repeat_words, n_words)",
}

_MAIN_EFFECT_BINS = 64
_INTERACTION_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. Bin 0 holds missing values, and ``edges`` define the other bins."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.where(
                np.isnan(values[name]), 0, np.searchsorted(edges, values[name]) + 1
            )
            for name, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: each feature's SQL expression, and the intercept and terms that sum to a row's log-odds."""

    features: Mapping[str, str]
    intercept: float
    terms: Sequence[Term]

    def scores(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of feature values."""
        return _sigmoid(
            self.intercept
            + sum(term.table.ravel()[term.cells(values)] for term in self.terms)
        )


def fit_quality_model(
    signals: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str] = FEATURES,
    max_examples: int = 50_000,
    num_rounds: int = 60,
    pairs: int = 6,
) -> AdditiveModel:
    """Fit a model that predicts the 0/1 ``quality`` column of ``labels`` from ``signals``, joined on ``doc_id``.

    Training uses at most ``max_examples`` labelled rows, sampled by a hash of their ids. Null ids and labels are
    ignored, and multiple labels for one id are averaged. If there are no labels, every score is 0.5.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    examples = signals.select(
        "doc_id", _assemble_features(features).alias("vector")
    ).join(mean_labels, "doc_id")
    examples, count = materialize_counted(
        examples.withColumn("lot", pmod(xxhash64("doc_id"), lit(2**40)))
    )
    # Without this prefilter, every task would send its top ``max_examples`` rows to the task that applies the limit.
    prefiltered = examples.filter(
        col("lot") < 2**40 * (2 * max_examples + 100) / max(count, 1)
    )
    sample = (
        prefiltered.orderBy("lot", "doc_id", "vector").limit(max_examples).toArrow()
    )
    values = _unpack_features(features, sample["vector"].combine_chunks())
    targets = sample["label"].to_numpy()

    intercept = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    log_odds = np.full(len(targets), intercept)
    main_effects = [
        _init_term([name], {name: _edges(values[name], _MAIN_EFFECT_BINS)})
        for name in features
    ]
    _boost(main_effects, values, targets, log_odds, num_rounds)

    interaction_edges = {
        name: _edges(values[name], _INTERACTION_BINS) for name in features
    }
    candidates = [
        _init_term(pair, interaction_edges) for pair in combinations(features, 2)
    ]
    interactions = sorted(
        candidates,
        key=lambda term: -_fit_tree(term, term.cells(values), targets, log_odds)[1],
    )[:pairs]
    _boost(interactions, values, targets, log_odds, num_rounds // 3)
    return AdditiveModel(features, intercept, [*main_effects, *interactions])


def with_quality_score(signals: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null features (most of them, for an empty text) use the missing-value bin."""

    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(model.scores(_unpack_features(model.features, vectors)))

    return signals.withColumn(
        "score", arrow_udf(score, "double")(_assemble_features(model.features))
    )


def _boost(
    terms: Sequence[Term],
    values: Mapping[str, np.ndarray],
    targets: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_per_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_per_term):
            step = _LEARNING_RATE * _fit_tree(term, cells, targets, log_odds)[0]
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _fit_tree(
    term: Term, cells: np.ndarray, targets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a shallow tree over the term's bins and return its table of Newton steps and its gain."""
    predicted = _sigmoid(log_odds)
    gradient, hessian = (
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (targets - predicted, predicted * (1 - predicted))
    )
    steps = (
        _grow_main_effect_tree(gradient, hessian, _TREE_DEPTH)
        if gradient.ndim == 1
        else _grow_interaction_tree(gradient, hessian)
    )
    return steps, float((steps * gradient).sum())


def _grow_main_effect_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Grow a single-feature tree with greedy splits and return the Newton step for each bin."""
    if not depth or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (hessian.sum() + _RIDGE_PENALTY))
    left_sums = np.cumsum([gradient, hessian], axis=1)
    split = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1].argmax() + 1
    return np.concatenate(
        [
            _grow_main_effect_tree(gradient[side], hessian[side], depth - 1)
            for side in np.s_[:split, split:]
        ]
    )


def _grow_interaction_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the Newton steps of a two-feature tree. Splits are chosen jointly, as either alone may have no gain."""
    top_left = np.cumsum([gradient, hessian], axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )
    row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    steps = np.zeros(gradient.shape)
    for quadrant in product(
        np.s_[:row_split, row_split:], np.s_[:col_split, col_split:]
    ):
        steps[quadrant] = gradient[quadrant].sum() / (
            hessian[quadrant].sum() + _RIDGE_PENALTY
        )
    return steps


def _gain(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + _RIDGE_PENALTY)


def _init_term(features: Sequence[str], edges: Mapping[str, np.ndarray]) -> Term:
    axes = tuple(edges[name] for name in features)
    return Term(tuple(features), axes, np.zeros([len(axis) + 2 for axis in axes]))


def _edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: at quantiles, and in the widest gaps, which those may miss."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, counts.sum(), num_bins * 3 // 4)
    )
    splits = np.union1d(
        quantile_indices,
        np.argsort(np.diff(distinct), kind="stable")[-(num_bins // 4) :],
    )
    splits = splits[splits < len(distinct) - 1]
    return (distinct[splits] + distinct[splits + 1]) / 2


def _assemble_features(features: Mapping[str, str]) -> Column:
    return array(*(expr(sql).cast("double") for sql in features.values()))


def _unpack_features(
    features: Mapping[str, str], vectors: pa.ListArray
) -> dict[str, np.ndarray]:
    return dict(
        zip(
            features,
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(features))
            .T.copy(),
        )
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
