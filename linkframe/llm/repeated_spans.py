"""Substring deduplication: remove every long word sequence that occurs earlier in the corpus.

*Reference* passages contain the first occurrence of a repeated sequence. They are partitioned into shards of bounded
size, and a suffix automaton is built for each shard. *Probe* passages are streamed through the automata to compute
matching statistics, and matches of at least ``width`` words are merged into maximal spans and removed.

Probing every shard with every passage would be quadratic, so ``passages`` first determines which shards each passage
must probe. The most frequently probed shards are broadcast to avoid shuffling their probes. The broadcast size is
capped; for the remaining shards, probes are shuffled to the task that builds the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from linkframe.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    changes,
    list_array,
    merge_spans,
    concat_ranges,
    run_offsets,
)
from linkframe.llm.bloom import bloom_left_join
from linkframe.llm.passages import WINDOWS_PER_PASSAGE, PassageRouting, route_passages
from linkframe.llm.suffix_automaton import SuffixAutomaton
from linkframe.llm.tasks import (
    Batches,
    PickledValue,
    slice_batches,
    iter_slices,
    struct_array,
    temp_column_name,
    with_struct_fields,
)
from linkframe.llm.words import split_words
from linkframe.runtime.scratch import materialize, materialize_counted
from linkframe.runtime.skew import salted_join

PASSAGES_PER_SHARD = 512
BROADCAST_SHARDS = 8

_COLOCATED_NEIGHBOURS = 16
_STREAM_BYTES = 4 * 2**20
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``width`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared by 64-bit hash. Occurrences are ordered by document id, then by
    starting word position in the original input. Whitespace following a removed word is also removed. Adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (maximal half-open ranges of word positions).

    Null texts stay null. Rows with a null id are excluded from matching: they are left unchanged and cause no removals.
    Duplicate rows do not count as earlier occurrences of each other, and get the same result.
    """
    if width < 1:
        raise ValueError("The width must be one word at least.")
    routing = route_passages(docs.filter("doc_id IS NOT NULL"), width)
    sharded = _assign_shards(routing)
    spans = _match_broadcast(sharded.filter("shard < 0"), width).union(
        _match_shuffled(sharded.filter("shard >= 0"), width)
    )
    spans_col = temp_column_name()
    spans_by_doc = spans.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        sort_array(collect_set(struct("start", "end"))).alias(spans_col)
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    docs_with_spans = bloom_left_join(
        docs, join_key, *materialize_counted(spans_by_doc)
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_in_slices, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    return with_struct_fields(
        docs_with_spans, remove_spans_udf("text", spans_col)
    ).drop(spans_col)


class Shard:
    """A suffix automaton over a set of reference passages, with a mapping from their words to corpus positions."""

    def __init__(self, reference: pa.Table):
        sorted_reference = reference.sort_by(
            [("doc_id", "ascending"), ("passage", "ascending")]
        ).combine_chunks()
        words = split_words(sorted_reference["text"].chunk(0))
        self._automaton = SuffixAutomaton(words.hashes(), words.bounds)
        self._bounds = words.bounds
        self._passages = sorted_reference.select(["doc_id", "passage"]).to_batches()[0]

    def earlier_spans(self, passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
        """Return the spans of ``passages`` covered by windows that have an earlier occurrence in this shard."""
        words = split_words(passages["text"])
        lengths, states = self._automaton.matching_statistics(
            words.hashes(), words.bounds
        )
        match_ends = np.flatnonzero(lengths >= width)
        starts = match_ends - (width - 1)
        _, doc_id, position = _locate_words(passages, words.bounds, starts)
        first_starts = self._automaton.first_starts(states[match_ends], width)
        _, first_id, first_position = _locate_words(
            self._passages, self._bounds, first_starts
        )
        starts = starts[
            (first_id < doc_id) | (first_id == doc_id) & (first_position < position)
        ]

        starts, ends = merge_spans(starts, starts + width)
        row, doc_id, position = _locate_words(passages, words.bounds, starts)
        spans = {"start": position, "end": position + ends - starts}
        return pa.record_batch(
            {"doc_id": doc_id, "text_hash": passages["text_hash"].take(row), **spans}
        )


def _assign_shards(routing: PassageRouting) -> DataFrame:
    """Return one row per passage, ``shard`` and role: ``visits`` is true for probes and false for reference passages.

    Broadcast shards have negative ids.
    """
    source_keys = ["source_id", "source_passage"]
    probe_counts, num_sources = materialize_counted(
        routing.routes.groupBy(*source_keys).count()
    )
    hot_sources = probe_counts.orderBy(desc("count"), *source_keys).limit(
        BROADCAST_SHARDS * PASSAGES_PER_SHARD
    )
    hash_expr = f"xxhash64(source_id, source_passage DIV {_COLOCATED_NEIGHBOURS})"
    shard_expr = f"IF(popular, -1 - pmod({hash_expr}, {BROADCAST_SHARDS}), pmod({hash_expr}, {num_sources // PASSAGES_PER_SHARD + 1}))"
    # Broadcast only unique keys: a duplicate id would pull in passages from all its documents and break the size cap.
    broadcastable = routing.passages.selectExpr(
        "doc_id AS source_id", "passage AS source_passage"
    )
    broadcastable = (
        broadcastable.join(broadcast(hot_sources), source_keys, "left_semi")
        .groupBy(*source_keys)
        .count()
        .filter("count = 1")
    )
    reference = materialize(
        probe_counts.join(
            broadcast(broadcastable.select(*source_keys, lit(True).alias("popular"))),
            source_keys,
            "left",
        ).select(*source_keys, expr(shard_expr).alias("shard"))
    )
    probes = salted_join(
        routing.routes,
        reference,
        source_keys,
        ["doc_id", "passage"],
        sizes=probe_counts,
    )
    assignments = probes.select(
        "doc_id", "passage", "shard", lit(True).alias("visits")
    ).distinct()
    assignments = assignments.union(reference.withColumn("visits", lit(False)))
    return materialize(assignments.join(routing.passages, ["doc_id", "passage"]))


def _match_broadcast(passages: DataFrame, width: int) -> DataFrame:
    def build_shard(reference: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "automaton": [cloudpickle.dumps(Shard(reference))],
            }
        )

    pickled_shards = (
        passages.filter("NOT visits")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, automaton binary")
        .collect()
    )
    shards = passages.sparkSession.sparkContext.broadcast(
        {shard_id: PickledValue(automaton) for shard_id, automaton in pickled_shards}
    )

    def probe_shards(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _STREAM_BYTES):
            for shard_id in pc.unique(batch["shard"]).to_pylist():
                yield shards.value[shard_id].earlier_spans(
                    batch.filter(pc.equal(batch["shard"], shard_id)), width
                )

    return passages.filter("visits").mapInArrow(probe_shards, _SPAN_SCHEMA)


def _match_shuffled(passages: DataFrame, width: int) -> DataFrame:
    sorted_passages = passages.repartition("shard").sortWithinPartitions(
        "shard", "visits"
    )
    return sorted_passages.mapInArrow(
        partial(_build_and_stream, width=width), _SPAN_SCHEMA
    )


def _build_and_stream(batches: Batches, width: int) -> Batches:
    """Build each shard from its reference rows, which must arrive first, then match its probes one slice at a time."""
    reference, shard = [], None
    for batch in batches:
        is_probe = batch["visits"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_offsets(changes(is_probe)).tolist()):
            if not is_probe[start]:
                reference.append(batch[start:end])
                continue
            if reference:
                reference, shard = [], Shard(pa.Table.from_batches(reference))
            yield from (
                shard.earlier_spans(chunk, width)
                for chunk in slice_batches([batch[start:end]], _STREAM_BYTES)
            )


def _locate_words(
    passages: pa.RecordBatch, offsets: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map flat word indices to their passage row, document id and word position within the document."""
    row = np.searchsorted(offsets, word_indices, "right") - 1
    position = (
        passages["passage"].to_numpy()[row] * WINDOWS_PER_PASSAGE
        + word_indices
        - offsets[row]
    )
    return row, passages["doc_id"].to_numpy()[row], position


def _remove_spans_in_slices(
    columns: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    return (
        _remove_spans(texts[chunk], spans[chunk])
        for texts, spans in columns
        for chunk in iter_slices(texts)
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    _, byte_offsets = to_byte_buffers(texts)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(spans).fill_null(0))
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    # Pad each text by one position so that adjacent spans merge within a text but never across texts.
    padded_offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = merge_spans(
        starts + padded_offsets[row], ends + padded_offsets[row] + 1
    )
    row = np.searchsorted(padded_offsets, starts, "right") - 1
    starts = starts - padded_offsets[row]
    ends = ends - padded_offsets[row] - 1
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))

    byte_starts = words.starts[words.bounds[row] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, byte_offsets[-1])[words.bounds[row] + ends],
        byte_offsets[row + 1],
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    cleaned = binary_array(
        remaining_bytes,
        byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).view(pa.large_string())
    return struct_array(
        text=pc.if_else(texts.is_valid(), cleaned, None),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=list_array(struct_array(start=starts, end=ends), span_offsets),
    )
