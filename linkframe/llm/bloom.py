"""Bloom filters that prefilter rows before a shuffle.

A filter is split into segments, which are built by separate tasks. A hash selects a segment, and its low 32 bits, the
*probe*, select one 64-bit word in that segment and five bits in the word. The finished filter is broadcast and never
exceeds ``max_bytes``. A saturated filter only passes more false positives to the exact step that follows it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from linkframe.llm.arrays import GOLDEN_GAMMA, changes, list_array, mix64, run_offsets
from linkframe.llm.tasks import Batches, temp_column_name

MAX_FILTER_BYTES = 256 * 2**20

_HASHES_PER_SEGMENT = 2**22
_HASHES_PER_WORD = 4
_PROBES_PER_STEP = 2**14

Test = Callable[[Column], Column]


def build_bloom_filter(
    hashes: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Return a membership predicate for a single-column DataFrame of ``count`` bigint hashes.

    The predicate may return false positives, but never false negatives.
    """
    return _build_filter(
        hashes,
        count,
        min(count // _HASHES_PER_WORD, max_bytes // 8),
        lambda probes: probes,
    )


def build_duplicate_filter(
    hashes: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Return a predicate that matches every duplicate among the ``count`` hashes, with few false positives."""
    return _build_filter(
        hashes,
        count,
        min(count // 2 // _HASHES_PER_WORD, max_bytes // 8),
        _find_repeated_probes,
    )


def bloom_left_join(
    left_df: DataFrame, join_key: Column, right_df: DataFrame, count: int
) -> DataFrame:
    """Left join two DataFrames, shuffling only the left rows that may have a match.

    ``right_df`` must be materialized and have ``count`` rows. Its first column holds unique join keys; the remaining
    columns are added to the result.
    """
    right_key = temp_column_name()
    right_df = right_df.withColumnRenamed(right_df.columns[0], right_key)
    may_match = build_bloom_filter(right_df.select(xxhash64(right_key)), count)(
        xxhash64(join_key)
    )
    joined_df = (
        left_df.filter(may_match)
        .join(right_df, join_key == col(right_key), "left")
        .drop(right_key)
    )
    return left_df.filter(~may_match).unionByName(joined_df, allowMissingColumns=True)


def _build_filter(
    hashes: DataFrame,
    count: int,
    num_words: int,
    select_probes: Callable[[np.ndarray], np.ndarray],
) -> Test:
    sc = hashes.sparkSession.sparkContext
    segments = max(sc.defaultParallelism, -(-count // _HASHES_PER_SEGMENT))
    width = max(1, num_words // segments)

    def build_segment(group: pa.Table) -> pa.Table:
        bits = np.zeros(width, np.uint64)
        np.bitwise_or.at(
            bits,
            *_locate_bits(
                select_probes(
                    pc.list_flatten(group["probes"]).to_numpy().view(np.uint32)
                ),
                width,
            ),
        )
        return pa.table({"segment": group["segment"][:1], "bits": [bits.tobytes()]})

    probes_df = hashes.mapInArrow(
        partial(_partition_probes, segments=segments),
        "segment bigint, probes array<int>",
    )
    segment_table = (
        probes_df.groupBy("segment")
        .applyInArrow(build_segment, "segment bigint, bits binary")
        .toArrow()
    )
    bitset = np.zeros((segments, width), np.uint64)
    for segment, bits in zip(
        segment_table["segment"].to_pylist(), segment_table["bits"]
    ):
        bitset[segment] = np.frombuffer(bits.as_buffer(), np.uint64)
    broadcast = sc.broadcast(bitset)

    def may_contain(column: pa.Array) -> pa.Array:
        values = column.to_numpy().view(np.uint64)
        word_idx, mask = _locate_bits(values.astype(np.uint32), width)
        return pa.array(
            broadcast.value[(values >> 32) % segments, word_idx] & mask == mask
        )

    return arrow_udf(may_contain, "boolean")


def _partition_probes(batches: Batches, segments: int) -> Batches:
    for batch in batches:
        hashes = batch[0].to_numpy().view(np.uint64)
        packed = np.sort((hashes >> 32) % segments << 32 | hashes & 0xFFFFFFFF)
        # Two occurrences are enough to detect a duplicate, so even a hot key is emitted at most twice per batch.
        packed = np.delete(packed, np.flatnonzero(packed[2:] == packed[:-2]))
        segment_ids = (packed >> 32).view(np.int64)
        offsets = run_offsets(changes(segment_ids))
        yield pa.record_batch(
            {
                "segment": segment_ids[offsets[:-1]],
                "probes": list_array(packed.astype(np.int32), offsets),
            }
        )


def _find_repeated_probes(probes: np.ndarray) -> np.ndarray:
    """Insert the probes into a Bloom filter in chunks and return those that may have been seen before."""
    seen = np.zeros(len(probes) // _HASHES_PER_WORD + 1, np.uint64)
    duplicates = []
    for start in range(0, len(probes), _PROBES_PER_STEP):
        chunk = np.sort(probes[start : start + _PROBES_PER_STEP])
        word_idx, mask = _locate_bits(chunk, len(seen))
        duplicates.append(chunk[(seen[word_idx] & mask == mask) | ~changes(chunk)])
        np.bitwise_or.at(seen, word_idx, mask)
    return np.concatenate(duplicates)


def _locate_bits(probes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix64(probes + GOLDEN_GAMMA)
    mask = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in range(0, 30, 6)]
    )
    return ((mixed >> 32) % width).view(np.int64), mask
