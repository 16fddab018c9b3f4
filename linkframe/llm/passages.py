"""Generate the candidate pairs of passages to compare for repeated text.

A *window* is ``width`` consecutive words of one document. Documents are split into overlapping *passages*, so that each
window belongs to exactly one, and passages are routed by fingerprint in two steps:

1. Identical windows have the same *anchor* (minimizer), the minimum hash of their half-width n-grams. Adjacent windows
   usually share an anchor, so anchors are sparse. Passages with no repeated anchor are pruned.
2. The remaining passages emit a hash for each window, and are routed to the earliest passage with the same hash.

Fingerprints are deduplicated map-side first, so even a window found in a third of all documents is not a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, xxhash64

from linkframe.llm.arrays import (
    changes,
    list_array,
    parent_indices,
    run_offsets,
    reduce_windows,
)
from linkframe.llm.bloom import build_bloom_filter
from linkframe.llm.tasks import Batches, slice_batches
from linkframe.llm.words import split_words
from linkframe.runtime.scratch import materialize, materialize_counted

WINDOWS_PER_PASSAGE = 128
FINGERPRINTS_PER_GROUP = 2**19

_MIN_BUCKETS = 256
_FINGERPRINT_COLUMNS = ("hash", "doc_id", "passage")
_ROUTE_COLUMNS = ("doc_id", "passage", "source_id", "source_passage")
_PACKED_COLUMNS = [
    *(f"print_{name}" for name in _FINGERPRINT_COLUMNS),
    *(f"route_{name}" for name in _ROUTE_COLUMNS),
]


class PassageRouting(NamedTuple):
    """Passages that may share a window, each with the sources (earlier passages or itself) covering all its repeats."""

    passages: DataFrame
    """One row per passage: ``doc_id``, ``text_hash`` of the whole document, ``passage`` (its index) and ``text``."""

    routes: DataFrame
    """``doc_id``, ``passage``, ``source_id`` and ``source_passage``."""


def route_passages(docs: DataFrame, width: int) -> PassageRouting:
    """Find candidate passages and route them to their sources. Document ids must not be null."""
    docs = docs.select("doc_id", "text")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Estimate the anchor count: a word takes at least two bytes, and there are about four anchors per ``width`` words.
    anchor_routes = _route_to_earlier_occurrences(
        docs, partial(_anchor_fingerprints, width=width), 2 * text_bytes // width
    )
    candidates, count = materialize_counted(
        anchor_routes.selectExpr(
            "stack(2, doc_id, passage, source_id, source_passage) AS (doc_id, served)"
        )
        .selectExpr(
            "doc_id", "explode(array(served DIV 2, (served + 1) DIV 2)) AS passage"
        )
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("passage").alias("wanted"))
    )

    candidate_docs = docs.where(
        build_bloom_filter(candidates.select(xxhash64("doc_id")), count)(
            xxhash64("doc_id")
        )
    )
    passages, count = materialize_counted(
        candidate_docs.withColumn("text_hash", xxhash64("text"))
        .join(candidates, "doc_id")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_split_into_passages, width=width),
            "doc_id bigint, text_hash bigint, passage bigint, text binary",
        )
    )
    routes = _route_to_earlier_occurrences(
        passages,
        partial(_window_fingerprints, width=width),
        count * WINDOWS_PER_PASSAGE,
    )
    return PassageRouting(passages, materialize(routes.distinct()))


def _route_to_earlier_occurrences(
    df: DataFrame, fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray], count: int
) -> DataFrame:
    """Route each repeated occurrence of a fingerprint to an earlier one.

    ``count`` is the estimated number of fingerprints. The result may contain duplicate routes.
    """
    num_buckets = max(_MIN_BUCKETS, count // FINGERPRINTS_PER_GROUP)

    def bucket_fingerprints(batches: Batches) -> Batches:
        for fingerprints in _buffer_arrays(
            map(fingerprint_fn, slice_batches(batches)), FINGERPRINTS_PER_GROUP
        ):
            earliest, routes = _deduplicate_fingerprints(fingerprints)
            # Bucket routes by their fingerprint, so each bucket is complete regardless of which task attempt wrote it.
            yield _pack_by_bucket(
                earliest, earliest[0] % num_buckets, routes[1:], routes[0] % num_buckets
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        columns = [pc.list_flatten(bucket[name]).to_numpy() for name in _PACKED_COLUMNS]
        _, routes = _deduplicate_fingerprints(
            np.stack(columns[: len(_FINGERPRINT_COLUMNS)])
        )
        routes = pa.table(
            dict(
                zip(
                    _ROUTE_COLUMNS,
                    np.concatenate(
                        [routes[1:], columns[len(_FINGERPRINT_COLUMNS) :]], axis=1
                    ),
                )
            )
        )
        return routes.group_by(_ROUTE_COLUMNS, use_threads=False).aggregate([])

    bucketed = df.mapInArrow(
        bucket_fingerprints,
        ", ".join(
            ["bucket bigint", *(f"{name} array<bigint>" for name in _PACKED_COLUMNS)]
        ),
    )
    return bucketed.groupBy("bucket").applyInArrow(
        reduce_bucket, ", ".join(f"{name} bigint" for name in _ROUTE_COLUMNS)
    )


def _deduplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's earliest occurrence, and for every other occurrence its hash and route to the earliest."""
    is_duplicate = pd.Index(fingerprints[0]).duplicated(keep=False)
    duplicates = fingerprints[:, is_duplicate]
    duplicates = duplicates[:, np.lexsort(duplicates[::-1])]
    is_first = changes(duplicates[0])
    routes = np.concatenate(
        [duplicates, duplicates[1:, is_first][:, np.cumsum(is_first) - 1]]
    )[:, ~is_first]
    return (
        np.concatenate(
            [fingerprints[:, ~is_duplicate], duplicates[:, is_first]], axis=1
        ),
        routes,
    )


def _pack_by_bucket(
    fingerprints: np.ndarray,
    fingerprint_buckets: np.ndarray,
    routes: np.ndarray,
    route_buckets: np.ndarray,
) -> pa.RecordBatch:
    """Pack each non-empty bucket into one row of lists, since a row per fingerprint would double the shuffle size."""
    used_buckets = np.flatnonzero(
        np.bincount(np.concatenate([fingerprint_buckets, route_buckets]))
    )
    columns = []
    for table, buckets in (
        (fingerprints, fingerprint_buckets),
        (routes, route_buckets),
    ):
        order = np.argsort(
            buckets.astype(np.min_scalar_type(used_buckets[-1])), kind="stable"
        )
        offsets = np.append(np.searchsorted(buckets[order], used_buckets), len(order))
        columns += [list_array(column[order], offsets) for column in table]
    return pa.record_batch([used_buckets, *columns], names=["bucket", *_PACKED_COLUMNS])


def _buffer_arrays(
    arrays: Iterator[np.ndarray], flush_size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += array.shape[1]
        if count >= flush_size:
            combined = np.concatenate(buffer, axis=1)
            buffer = []
            count = 0
            yield combined
    if count:
        yield np.concatenate(buffer, axis=1)


def _anchor_fingerprints(docs: pa.RecordBatch, width: int) -> np.ndarray:
    """Return one fingerprint per anchor occurrence.

    An occurrence spans one or two passages, encoded as the sum of its first and last passage indices.
    """
    words = split_words(docs["text"])
    starts, offsets = words.windows(width)
    ngrams_per_window = min(width // 2 + 1, WINDOWS_PER_PASSAGE)
    ngram_hashes = reduce_windows(words.hashes(), width - ngrams_per_window + 1).view(
        np.int64
    )
    anchor = reduce_windows(ngram_hashes, ngrams_per_window, np.minimum)[starts]
    row = parent_indices(offsets)
    passage = (starts - words.bounds[row]) // WINDOWS_PER_PASSAGE
    is_new_anchor = changes(anchor, row)
    # An anchor that leaves the window and is replaced by an equal hash also starts a new occurrence.
    is_new_anchor[1:] |= (ngram_hashes[starts] == anchor)[:-1]
    encoded_passages = (
        passage[is_new_anchor] + passage[run_offsets(is_new_anchor)[1:] - 1]
    )
    return np.stack(
        [
            anchor[is_new_anchor],
            docs["doc_id"].to_numpy()[row[is_new_anchor]],
            encoded_passages,
        ]
    )


def _window_fingerprints(passages: pa.RecordBatch, width: int) -> np.ndarray:
    words = split_words(passages["text"])
    starts, offsets = words.windows(width)
    passage_keys = (
        np.repeat(passages[name].to_numpy(), np.diff(offsets))
        for name in ("doc_id", "passage")
    )
    return np.stack(
        [reduce_windows(words.hashes(), width).view(np.int64)[starts], *passage_keys]
    )


def _split_into_passages(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        docs = batch.filter(
            changes(batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy())
        )
        words = split_words(docs["text"])
        row, passage = (
            pc.list_parent_indices(docs["wanted"]).to_numpy(),
            docs["wanted"].flatten().to_numpy(),
        )
        first_word = words.bounds[row] + passage * WINDOWS_PER_PASSAGE
        # Documents that share an id also share requested passage indices, so some may be out of range.
        in_range = first_word + width <= words.bounds[row + 1]
        row, passage, first_word = (
            row[in_range],
            passage[in_range],
            first_word[in_range],
        )
        last_word = (
            np.minimum(
                first_word + WINDOWS_PER_PASSAGE + width - 1, words.bounds[row + 1]
            )
            - 1
        )
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first_word], words.ends[last_word])
        ]
        key_columns = {
            name: docs[name].take(row).cast(pa.int64())
            for name in ("doc_id", "text_hash")
        }
        yield pa.record_batch(
            {**key_columns, "passage": passage, "text": pa.array(texts, pa.binary())}
        )
