"""Near-duplicate detection with HyperMinHash.

Documents with identical shingle sets are collapsed into one *node*, and nodes whose sketches match on an LSH band share
a *bucket*. Every pair in a bucket is then compared, unless it is already known to be connected:

1. Each member is compared with the bucket's *pivot*, its minimum node id (the ``first`` column). This connects most
   duplicate groups in linear time.
2. Buckets with the same pivot tend to overlap, so their other members are merged into a candidate pool. A pool that
   still spans multiple components is split into blocks, and each pair of blocks is a *tile* processed by one task.
   Blocks of the largest component are not compared with each other.

Similarity is first estimated from the sketches. Only pairs that may reach the threshold have their texts fetched, once
per tile, and their full shingle sets intersected. Bucket size is not capped, and a bucket need not fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from linkframe.graph.components import connected_components, find_min_connected_nodes
from linkframe.llm import hyperminhash
from linkframe.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    changes,
    count_per_list,
    distinct_per_list,
    hash_pairs,
    list_array,
    concat_ranges,
    run_offsets,
    reduce_windows,
)
from linkframe.llm.bloom import build_bloom_filter, bloom_left_join
from linkframe.llm.hyperminhash import NUM_REGISTERS
from linkframe.llm.tasks import (
    Batches,
    document_key,
    iter_slices,
    struct_array,
    make_text_udf,
    temp_column_name,
    rebatch_by_key,
)
from linkframe.llm.words import Words, split_words
from linkframe.runtime.scratch import materialize, materialize_counted
from linkframe.runtime.skew import salted_join

# Approximate block size limits. Whichever is reached first applies.
NODES_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 2**18

_MEMBERS_PER_PIVOT = 16
_PAIRS_PER_STEP = 2**14

# Within a tile, every left-side node is compared with every right-side node.
_LEFT, _BOTH, _RIGHT = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity (in percent) for two documents to be linked.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be 1 to 100 percent."
            )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum connected id) and ``kept`` for every row.

    Texts without words are never linked. Null ids sort last. Rows that share an id are grouped independently by their
    texts, and each is ``kept`` if that id is the minimum of its group.
    """
    return _assign_canonical_keys(docs, likeness).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. Texts without words are always kept.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text count as one
    document, and are kept or dropped together.
    """
    duplicate_col = temp_column_name()
    duplicates = (
        _assign_canonical_keys(docs, likeness)
        .filter("key != keeper")
        .select("key", lit(True).alias(duplicate_col))
        .distinct()
    )
    return (
        bloom_left_join(docs, document_key(), *materialize_counted(duplicates))
        .filter(isnull(duplicate_col))
        .drop(duplicate_col)
    )


def _assign_canonical_keys(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's canonical (minimum) key as ``keeper``."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    sketch_udf = make_text_udf(
        partial(_sketch_texts, likeness=likeness),
        "n_shingles bigint, digest binary, registers binary",
    )
    sketches = materialize(
        keyed_docs.select("key", sketch_udf("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("registers").alias("registers"),
            F.count("*").alias("size"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    linked_nodes = materialize(
        nodes.select("node", "key").join(
            _find_components(keyed_docs, nodes, likeness), "node"
        )
    )
    component_min_keys = linked_nodes.groupBy("component").agg(
        F.min("key").alias("least")
    )
    node_min_keys = salted_join(
        linked_nodes.drop("key"), component_min_keys, ["component"], ["node"]
    )
    canonical_keys = nodes.join(node_min_keys, "node", "left").select(
        "digest", coalesce("least", "key").alias("keeper")
    )
    joined = salted_join(
        sketches,
        canonical_keys,
        ["digest"],
        ["key"],
        "left",
        sizes=nodes.select("digest", "size"),
    )
    return joined.select("key", "n_shingles", coalesce("keeper", "key").alias("keeper"))


def _find_components(
    keyed_docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return every linked ``node`` with its connected ``component``."""
    members = _build_candidate_pools(_shared_buckets(nodes, likeness))
    candidate_ids = members.selectExpr("explode(array(first, node)) AS node").distinct()
    candidates, num_candidates = materialize_counted(
        nodes.join(candidate_ids, "node", "left_semi")
    )
    maybe_candidate = build_bloom_filter(
        candidates.select(xxhash64("key")), num_candidates
    )(xxhash64("key"))
    texts = materialize(
        keyed_docs.filter(maybe_candidate)
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .select("node", "text")
    )

    pivot_links, _ = _find_verified_links(
        _build_pivot_tiles(members), candidates, texts, likeness
    )
    components = connected_components(pivot_links).toDF("node", "component")
    if (
        tiles := _build_remaining_tiles(
            members, candidates.join(components, "node", "left")
        )
    ) is None:
        return components
    new_links, num_new_links = _find_verified_links(tiles, candidates, texts, likeness)
    return (
        connected_components(pivot_links.union(new_links)).toDF("node", "component")
        if num_new_links
        else components
    )


def _shared_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``node`` of every multi-node LSH ``bucket``, with the bucket's ``size`` and pivot (``first``)."""

    def compute_band_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = hyperminhash.band_keys(
                _read_registers(batch),
                hyperminhash.choose_band_width(likeness.percent / 100),
            )
            yield pa.record_batch(
                {
                    "bucket": keys.ravel(),
                    "node": np.repeat(batch["node"], keys.shape[1]),
                }
            )

    # The closest distinct set has one extra shingle, so Jaccard similarity is at most n / (n + 1).
    eligible_nodes = nodes.filter(
        f"100 * n_shingles >= {likeness.percent} * (n_shingles + 1)"
    )
    bands = eligible_nodes.select("node", "registers").mapInArrow(
        compute_band_keys, "bucket bigint, node bigint"
    )
    bucket_stats = bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    buckets = materialize(bucket_stats.filter("size > 1"))
    return salted_join(
        bands, buckets, ["bucket"], ["node"], sizes=buckets.select("bucket", "size")
    )


def _build_candidate_pools(buckets: DataFrame) -> DataFrame:
    """Return a row per pivot (``first``) and member ``node``, with their ``bands`` and largest bucket ``size``."""
    bands = expr(f"collect_list(int(pmod(bucket, {NUM_REGISTERS}))) AS bands")
    return materialize(
        buckets.filter("node != first")
        .groupBy("first", "node")
        .agg(bands, F.max("size").alias("size"))
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a pivot with a few members of its pool, covering every member once."""
    tile_expr = f"xxhash64(first, pmod(xxhash64(node), ceil(size / {_MEMBERS_PER_PIVOT}))) AS tile"
    endpoints = members.selectExpr(
        tile_expr, f"stack(2, first, {_LEFT}, node, {_RIGHT}) AS (node, side)"
    )
    return materialize(
        endpoints.distinct().selectExpr("*", "node AS component", "array(0) AS bands")
    )


def _build_remaining_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame | None:
    """Build tiles covering all cross-component pairs within each bucket, or return None if there are none."""
    weight_expr = f"least(greatest(n_shingles, {SHINGLES_PER_BLOCK // NODES_PER_BLOCK}), {SHINGLES_PER_BLOCK}) AS weight"
    weighted_nodes = nodes.selectExpr(
        "node", "coalesce(component, node) AS component", weight_expr
    )
    remaining_members = materialize(
        members.filter("size > 2").drop("size").join(weighted_nodes, "node")
    )
    total_aggs = [F.sum("count").alias("size"), F.sum("weight").alias("total")]
    multi_component_pools, num_pools = materialize_counted(
        remaining_members.groupBy("first", "component")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
        .groupBy("first")
        .agg(*total_aggs, F.max(struct("weight", "component")).alias("largest"))
        .filter("total > largest.weight")
    )
    if not num_pools:
        return None
    # Blocks of the smaller components are numbered first and paired with every block. Blocks of the largest component
    # are not paired with each other.
    return materialize(
        salted_join(
            remaining_members,
            multi_component_pools,
            ["first"],
            ["node"],
            sizes=multi_component_pools.select("first", "size"),
        )
        .selectExpr(
            "*",
            "component = largest.component AS in_largest",
            f"ceil((total - largest.weight) / {SHINGLES_PER_BLOCK}) AS minor",
            f"ceil(largest.weight / {SHINGLES_PER_BLOCK}) AS major",
        )
        .withColumn(
            "block",
            expr(
                "IF(in_largest, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, IF(in_largest, minor, minor + major) - 1))"),
        )
        .selectExpr(
            "xxhash64(first, least(block, other), greatest(block, other)) AS tile",
            "node",
            f"CASE WHEN block < other THEN {_LEFT} WHEN block = other THEN {_BOTH} ELSE {_RIGHT} END AS side",
            "component",
            "bands",
        )
    )


def _find_verified_links(
    tiles: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> tuple[DataFrame, int]:
    """Return verified links connecting all similar pairs in the tiles, and the link count."""

    def join_and_partition_by_tile(
        tile_rows: DataFrame, node_data: DataFrame, *sort_cols: str
    ) -> DataFrame:
        return (
            salted_join(tile_rows, node_data, ["node"], ["tile"])
            .repartition("tile")
            .sortWithinPartitions("tile", *sort_cols)
        )

    tile_sketches = join_and_partition_by_tile(
        tiles, candidates.select("node", "n_shingles", "registers"), "side"
    )
    screened = tile_sketches.mapInArrow(
        partial(_screen_candidates, likeness=likeness),
        "tile bigint, node bigint, others array<bigint>",
    )
    verify = partial(_verify_candidates, likeness=likeness)
    return materialize_counted(
        join_and_partition_by_tile(materialize(screened), texts).mapInArrow(
            verify, "pk bigint, other_pk bigint"
        )
    )


def _screen_candidates(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Yield the nodes of each tile's pairs that pass the sketch filter. Left nodes list right nodes in ``others``."""
    threshold = likeness.percent / 100
    for batch in rebatch_by_key(batches, "tile"):
        column_names = ("tile", "node", "side", "component", "n_shingles")
        tile, node, side, component, size = (
            batch[name].to_numpy() for name in column_names
        )
        registers = _read_registers(batch)
        keys = hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(threshold)
        )
        in_pool = _band_flags(batch["bands"], keys.shape[1])
        pool_bits = np.packbits(in_pool, axis=1)
        candidate_pairs = []
        for pairs in _pairs_in_tiles(tile, side):
            passes_size_filter = 100 * size[pairs].min(
                axis=0
            ) >= likeness.percent * size[pairs].max(axis=0)
            pairs = pairs[:, passes_size_filter & np.not_equal(*component[pairs])]
            pairs = pairs[:, np.bitwise_and(*pool_bits[pairs]).any(axis=1)]
            # Skip pairs that also match on an earlier band, since that band's pool handles them.
            pairs = pairs[
                :,
                np.equal(*keys[pairs]).argmax(axis=1)
                >= np.logical_and(*in_pool[pairs]).argmax(axis=1),
            ]
            candidate_pairs.append(
                pairs[
                    :,
                    hyperminhash.may_reach_threshold(
                        threshold, *registers[pairs], *size[pairs]
                    ),
                ]
            )
        left, right = np.concatenate(candidate_pairs, axis=1)
        neighbors = list_array(
            node[right], np.searchsorted(left, np.arange(len(node) + 1))
        )
        yield pa.record_batch({"tile": tile, "node": node, "others": neighbors}).take(
            np.union1d(left, right)
        )


def _band_flags(bands: pa.Array, count: int) -> np.ndarray:
    """Convert each list of band indices to a boolean mask of length ``count``."""
    flags = np.zeros((len(bands), count), bool)
    flags[
        np.repeat(np.arange(len(bands)), bands.value_lengths()),
        bands.flatten().to_numpy(),
    ] = True
    return flags


def _pairs_in_tiles(tile: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare, in chunks. Rows must be sorted by tile and side."""
    tile_rank = np.cumsum(changes(tile))
    sort_key = 3 * tile_rank + side
    rows = np.arange(len(tile))
    right_starts = np.maximum(
        rows + 1, np.searchsorted(sort_key, 3 * tile_rank + _BOTH)
    )
    counts = np.where(
        side == _RIGHT, 0, np.searchsorted(sort_key, 3 * tile_rank + 3) - right_starts
    )
    for start, end in pairwise(
        run_offsets(changes(np.cumsum(counts) // _PAIRS_PER_STEP))
    ):
        yield np.stack(
            [
                np.repeat(rows[start:end], counts[start:end]),
                concat_ranges(right_starts[start:end], counts[start:end]),
            ]
        )


def _verify_candidates(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Verify pairs a few tiles at a time, and link each node to the minimum node of its local component."""
    for batch in rebatch_by_key(batches, "tile"):
        for chunk in iter_slices(
            batch["text"], groups=run_offsets(changes(batch["tile"].to_numpy()))
        ):
            nodes, min_nodes = find_min_connected_nodes(
                *np.concatenate(
                    list(_find_similar_pairs(batch[chunk], likeness)), axis=1
                )
            )
            yield pa.record_batch({"pk": nodes, "other_pk": min_nodes}).filter(
                nodes != min_nodes
            )


def _find_similar_pairs(
    tiles: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Compare each node with its ``others`` by exact Jaccard similarity (no hashing), and yield the matching pairs."""
    nodes, first_rows, node_indices = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    words = split_words(tiles["text"].take(first_rows), lower=True)
    shingles, offsets = _shingle_sets(
        words, words.numbers(), likeness.shingle_words, _dictionary_encode_pairs
    )
    shingles = shingles.view(np.int64)
    sizes = np.diff(offsets)
    last_seen_in = np.full(shingles.max() + 1, -1)
    for node_idx, neighbor_ids in zip(node_indices, tiles["others"]):
        if len(neighbor_ids):
            neighbors = np.searchsorted(nodes, neighbor_ids.values)
            last_seen_in[shingles[offsets[node_idx] : offsets[node_idx + 1]]] = node_idx
            is_shared = (
                last_seen_in[
                    shingles[concat_ranges(offsets[neighbors], sizes[neighbors])]
                ]
                == node_idx
            )
            intersection_sizes = count_per_list(
                is_shared, lengths_to_offsets(sizes[neighbors])
            )
            matches = neighbors[
                100 * intersection_sizes
                >= likeness.percent
                * (sizes[node_idx] + sizes[neighbors] - intersection_sizes)
            ]
            yield nodes[np.stack([np.full_like(matches, node_idx), matches])]


def _sketch_texts(texts: pa.Array, likeness: SimilarityConfig) -> pa.StructArray:
    words = split_words(texts, lower=True)
    hashes, offsets = _shingle_sets(
        words, words.hashes(), likeness.shingle_words, hash_pairs
    )
    digests = [
        blake2b(doc_hashes, digest_size=16).digest() if len(doc_hashes) else None
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    registers = binary_array(
        hyperminhash.build_sketches(hashes, offsets).ravel(),
        np.arange(len(offsets)) * NUM_REGISTERS,
    )
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        registers=registers,
    )


def _shingle_sets(
    words: Words, symbols: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, with offsets. Texts are zero-padded so short ones still form a shingle."""
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = symbols
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = reduce_windows(padded, width, combine)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    distinct, _, offsets = distinct_per_list(shingles, lengths_to_offsets(counts))
    return distinct, offsets


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )


def _read_registers(batch: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffers(batch["registers"])[0].view("<u2").reshape(-1, NUM_REGISTERS)
