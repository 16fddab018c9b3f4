"""Pack topically related documents together into training sequences.

One pass computes corpus-wide term statistics. Documents are then partitioned into fixed-size shards, ordered by the
MinHash of their terms and then by a second MinHash, so documents with more vocabulary in common are more likely to
share a shard. Each shard builds an inverted index with BM25 weights (Robertson and Zaragoza, 2009). A seed document
starts a sequence and acts as the query, and the highest-scoring unused documents in the shard fill the rest. A document
that overflows the sequence is split, and seeds the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    sort_array,
    struct,
    xxhash64,
)

from linkframe.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    changes,
    distinct_per_list,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from linkframe.llm.byte_pairs import Vocabulary
from linkframe.llm.tasks import shared, iter_slices, aggregate_counters, weights
from linkframe.llm.tokenization import ENCODE_BATCH_BYTES, Encoder
from linkframe.llm.words import split_terms

SHARD_BYTES = 8 * 2**20

# Standard values for the BM25 parameters k1 and b.
_BM25_K1 = 1.2
_BM25_B = 0.75

_TERM_SLOTS = 2**20
_NUM_TOPICS = 2**16
_NUM_SUBTOPICS = 2**4
_ENTRY_BITS = 28
_COMMON_TERM_FRACTION = 1 / 8
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    relevance double, token_bytes binary"""


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``separator_id`` to each, and pack them into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, its BM25 ``relevance`` to the seed (null for the seed), and
    ``token_bytes``, its token ids as little-endian 32-bit integers. Each shard holds about ``shard_bytes`` of text,
    and only its last sequence may be partially filled.

    Every input row is a document, even if its id is null or duplicated. An empty text yields only the separator.
    Relevance ties are broken by the smaller id.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("Sequences and shards must have room for something.")
    spark = docs.sparkSession
    statistics = shared(spark, _compute_corpus_statistics(docs.select("text")))
    encoder = shared(spark, Encoder(vocabulary))

    def assign_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, salts in batches:
            for chunk in iter_slices(texts):
                yield pa.array(
                    statistics.value.places(texts[chunk], salts[chunk].to_numpy())
                    // shard_bytes
                )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        texts = shard["text"].chunk(0)
        token_ids, doc_offsets = _encode_with_separator(
            texts, encoder.value, separator_id
        )
        pieces = list(
            _pack_shard(
                InvertedIndex(texts, statistics.value),
                np.diff(doc_offsets).tolist(),
                window,
            )
        )
        row, start, length, relevance = (np.array(column) for column in zip(*pieces))
        packed_ids = np.concatenate(
            [
                token_ids[first : first + count]
                for first, count in zip(doc_offsets[row] + start, length)
            ]
        )
        sequence, offset = np.divmod(lengths_to_offsets(length)[:-1], window)
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": np.diff(doc_offsets)[row],
                "sequence_id": shard["shard"][0].as_py() << 32 | sequence,
                "offset": offset,
                "relevance": pa.array(relevance, mask=offset == 0),
                "token_bytes": binary_array(
                    packed_ids, lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    shard_id = arrow_udf(assign_shards, "bigint")("text", xxhash64("doc_id", "text"))
    sharded_docs = docs.select(
        col("doc_id").cast("bigint"), "text", shard_id.alias("shard")
    )
    return sharded_docs.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_bytes`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_bytes"))
    ).alias("pieces")
    concat_expr = "aggregate(pieces.token_bytes, X'', (so_far, piece) -> concat(so_far, piece)) AS token_bytes"
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics shared by all shards, in fixed-size tables. Terms that collide on a slot share a count."""

    idf: np.ndarray
    mean_terms: float
    topic_bounds: np.ndarray

    def places(self, texts: pa.Array, salts: np.ndarray) -> np.ndarray:
        """Return each text's byte offset in the corpus ordered by topic. Salting spreads topics of any size evenly."""
        terms = split_terms(texts)
        topic = _assign_topics(terms.hashes(), terms.bounds)
        start = self.topic_bounds[topic]
        end = self.topic_bounds[topic + 1]
        return start + salts % np.maximum(end - start, 1)


class InvertedIndex:
    """Posting lists for one shard. An *entry* is a distinct (document, term) pair.

    Terms found in more than ``_COMMON_TERM_FRACTION`` of the documents also get a dense row of per-document weights.
    They account for most of a query's postings, and summing dense rows is much faster than traversing posting lists.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        chunk_results = [
            _compute_term_weights(texts[chunk], statistics)
            for chunk in iter_slices(texts)
        ]
        hashes, entry_weights, counts = (
            np.concatenate(column) for column in zip(*chunk_results)
        )
        self._bounds = lengths_to_offsets(counts)
        # Pack each entry's index into the low bits of its hash, so a single plain sort orders the entries by term.
        postings = np.sort(
            hashes >> _ENTRY_BITS << _ENTRY_BITS
            | np.arange(len(hashes), dtype=np.uint64)
        )
        entry_indices = (postings & (2**_ENTRY_BITS - 1)).view(np.int64)
        self._lists = run_offsets(changes(postings >> _ENTRY_BITS))
        self._posted_docs = parent_indices(self._bounds).astype(np.int32)[entry_indices]
        self._posted_weights = entry_weights[entry_indices]
        self._terms = np.empty(len(entry_indices), np.int32)
        self._terms[entry_indices] = parent_indices(self._lists)
        self._list_lengths = np.diff(self._lists)
        common_terms = np.flatnonzero(
            self._list_lengths > _COMMON_TERM_FRACTION * len(texts)
        )
        self._row_of = np.full(len(self._list_lengths), -1, np.int32)
        self._row_of[common_terms] = np.arange(len(common_terms))
        self._rows = np.zeros((len(common_terms), len(texts)), np.float32)
        posting_indices = self._postings(common_terms)
        dense_rows = np.repeat(
            self._row_of[common_terms], self._list_lengths[common_terms]
        )
        np.add.at(
            self._rows,
            (dense_rows, self._posted_docs[posting_indices]),
            self._posted_weights[posting_indices],
        )

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's distinct terms as the query."""
        terms = self._terms[self._bounds[seed_doc] : self._bounds[seed_doc + 1]]
        dense_rows = self._row_of[terms]
        dense_scores = self._rows[dense_rows[dense_rows >= 0]].sum(
            axis=0, dtype=np.float64
        )
        posting_indices = self._postings(terms[dense_rows < 0])
        return dense_scores + np.bincount(
            self._posted_docs[posting_indices],
            self._posted_weights[posting_indices],
            len(dense_scores),
        )

    def _postings(self, terms: np.ndarray) -> np.ndarray:
        return concat_ranges(self._lists[terms], self._list_lengths[terms])


def _encode_with_separator(
    texts: pa.Array, encoder: Encoder, separator_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, appending the separator to each, and return the token ids and per-text offsets."""
    encoded_chunks, lengths = [], []
    for chunk in iter_slices(texts, ENCODE_BATCH_BYTES):
        token_ids, offsets = encoder.encode(texts[chunk])
        encoded_chunks.append(np.insert(token_ids, offsets[1:], separator_id))
        lengths.append(np.diff(offsets) + 1)
        # Arrow's memory pool retains freed memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
    return np.concatenate(encoded_chunks), lengths_to_offsets(np.concatenate(lengths))


def _pack_shard(
    index: InvertedIndex, doc_lengths: list[int], window: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (document index, start, length, relevance) for each piece of a shard, in sequence order."""
    penalty = np.zeros(len(doc_lengths))
    capacity, seed_doc, scores = window, 0, None
    for _ in doc_lengths:
        if capacity == window:
            scores = penalty
        elif scores is None:
            scores = index.scores(seed_doc) + penalty
        doc = int(scores.argmax())
        relevance = scores.item(doc)
        scores[doc] = penalty[doc] = -np.inf
        start = 0
        while start < doc_lengths[doc]:
            if capacity == window:
                seed_doc, scores = doc, None
            length = min(capacity, doc_lengths[doc] - start)
            yield doc, start, length, relevance
            start = start + length
            capacity = capacity - length or window


def _compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    split_points = [_TERM_SLOTS, _TERM_SLOTS + _NUM_TOPICS * _NUM_SUBTOPICS]

    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        doc_freqs, topic_bytes, totals = np.split(counters, split_points)
        terms = split_terms(batch["text"])
        hashes = terms.hashes()
        np.add.at(
            doc_freqs, distinct_per_list(_hashes_to_slots(hashes), terms.bounds)[0], 1
        )
        np.add.at(
            topic_bytes, _assign_topics(hashes, terms.bounds), weights(batch["text"])
        )
        totals += [len(batch), len(hashes)]

    doc_freqs, topic_bytes, (n_docs, n_terms) = np.split(
        aggregate_counters(texts, split_points[-1] + 2, update_counters), split_points
    )
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return CorpusStatistics(
        idf, max(n_terms, 1) / max(n_docs, 1), lengths_to_offsets(topic_bytes)
    )


def _compute_term_weights(
    texts: pa.Array, statistics: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes and BM25 weights of each text's distinct terms, and the distinct term count per text."""
    terms = split_terms(texts)
    hashes, term_freqs, offsets = distinct_per_list(terms.hashes(), terms.bounds)
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * terms.counts / statistics.mean_terms
    )
    saturated_tf = (
        term_freqs
        * (_BM25_K1 + 1)
        / (term_freqs + np.repeat(length_norm, np.diff(offsets)))
    )
    return (
        hashes,
        statistics.idf[_hashes_to_slots(hashes)] * saturated_tf.astype(np.float32),
        np.diff(offsets),
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) & (_TERM_SLOTS - 1)


def _assign_topics(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a combined topic and subtopic id for each text, derived from two MinHashes of its terms."""
    topic = _min_hash_per_text(hashes, offsets) % _NUM_TOPICS
    subtopic = _min_hash_per_text(hashes * GOLDEN_GAMMA, offsets) % _NUM_SUBTOPICS
    return (topic * _NUM_SUBTOPICS + subtopic).view(np.int64)


def _min_hash_per_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    min_hashes = np.zeros(len(offsets) - 1, np.uint64)
    has_terms = np.diff(offsets) > 0
    min_hashes[has_terms] = np.minimum.reduceat(hashes, offsets[:-1][has_terms])
    return min_hashes
