"""Test that packing emits each token exactly once, fills sequences and groups related documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkframe.llm import packing, queries
from linkframe.llm.byte_pairs import read_tokenizer
from linkframe.llm.packing import assemble_sequences, pack_documents
from linkframe.llm.words import split_terms
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, with_conflicting_columns

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(TOKENIZER_FILE)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def pack(docs_df, **kwargs):
    return pack_documents(
        docs_df, read_tokenizer(queries.get_tokenizer_path(TOKENIZER_FILE)), 1, **kwargs
    )


def validate_and_group_sequences(pieces: list, window: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous and fit in the context window."""
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset
            == sum(
                previous.length for previous in pieces_by_sequence[piece.sequence_id]
            )
            <= window - piece.length
        )
        pieces_by_sequence[piece.sequence_id].append(piece)
    return list(pieces_by_sequence.values())


def test_packs_each_token_once_for_edge_case_rows(table, encode):
    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id, "a third of all rows are copies") for doc_id in range(200)),
    ]
    sequences = validate_and_group_sequences(
        pack(
            with_conflicting_columns(table(rows, DOCS_SCHEMA)),
            window=64,
            shard_bytes=20_000,
        ).collect(),
        64,
    )
    unpacked = []
    for piece in (piece for sequence in sequences for piece in sequence):
        if piece.start == 0:
            unpacked.append([piece.doc_id, b""])
        assert len(unpacked[-1][1]) == 4 * piece.start
        unpacked[-1][1] += piece.token_bytes
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, encode(text).tobytes()) for doc_id, text in rows
    )
    assert (
        len(
            {
                sequence[0].sequence_id >> 32
                for sequence in sequences
                if sequence[0].doc_id in range(200)
            }
        )
        > 2
    )


def test_each_seed_gets_its_best_unused_neighbours(table):
    rng = random.Random(3)
    docs = {
        doc_id: rng.choices([f"t{doc_id % 7}x{n}" for n in range(30)], k=8 + doc_id % 9)
        for doc_id in range(140)
    }
    doc_freqs = Counter(term for terms in docs.values() for term in set(terms))
    assert_best_unused_neighbours(table, docs, doc_freqs, 200)


def test_ranking_uses_all_terms_of_long_seed_documents(table):
    rng = random.Random(4)
    words, frequencies = zip(*((f"w{rank}", 1 / (rank + 20)) for rank in range(5_000)))
    docs = {
        doc_id: rng.choices(words, frequencies, k=600 if doc_id % 5 == 0 else 30)
        for doc_id in range(100)
    }
    assert len(set(docs[0])) > 300
    # With thousands of terms, a few hash to the same slot in the corpus statistics and share a document frequency.
    slot_by_term = dict(
        zip(words, packing._hashes_to_slots(split_terms(pa.array(words)).hashes()))
    )
    slot_doc_freqs = Counter(
        slot
        for terms in docs.values()
        for slot in {slot_by_term[term] for term in terms}
    )
    assert_best_unused_neighbours(
        table, docs, {word: slot_doc_freqs[slot_by_term[word]] for word in words}, 8_192
    )


def test_neighbour_sharing_only_lowest_weight_term_outranks_unrelated_document(table):
    rare_terms = " ".join(f"w{n}" for n in range(300))
    rows = [
        (1, f"{rare_terms} rose"),
        (2, rare_terms),
        (3, "snow"),
        (4, "rose"),
        (5, "rose"),
    ]
    (sequence,) = validate_and_group_sequences(
        pack(table(rows, DOCS_SCHEMA), window=8_192).collect(), 8_192
    )
    assert [piece.doc_id for piece in sequence] == [1, 2, 4, 5, 3]


def assert_best_unused_neighbours(
    table, docs: dict[int, list[str]], doc_freqs: dict[str, int], window: int
) -> None:
    """Assert that each selected neighbour has the highest brute-force BM25 score among unused documents."""
    avg_doc_length = np.mean(list(map(len, docs.values())))

    def bm25(seed_id: int, candidate_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[candidate_id]) / avg_doc_length)
        return sum(
            math.log1p((len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(docs[candidate_id]).items()
            if term in docs[seed_id]
        )

    pieces = pack(
        table(
            [(doc_id, " ".join(terms)) for doc_id, terms in docs.items()], DOCS_SCHEMA
        ),
        window=window,
    ).collect()
    unused_ids = set(docs)
    for seed, *neighbours in validate_and_group_sequences(pieces, window):
        unused_ids.discard(seed.doc_id)
        for piece in neighbours:
            best_score = pytest.approx(
                max(bm25(seed.doc_id, candidate_id) for candidate_id in unused_ids),
                rel=1e-5,
            )
            assert (
                piece.relevance == best_score
                and bm25(seed.doc_id, piece.doc_id) == best_score
            )
            unused_ids.remove(piece.doc_id)
    assert not unused_ids


def test_related_documents_are_colocated_when_all_share_the_min_hash_term(table):
    words = [f"w{n}" for n in range(1_201)]
    min_hash_term = words.pop(split_terms(pa.array(words)).hashes().argmin())
    rows = [
        (doc_id, " ".join([min_hash_term, *words[doc_id // 2 :: 60]]))
        for doc_id in range(120)
    ]
    shard_by_doc = {
        piece.doc_id: piece.sequence_id >> 32
        for piece in pack(table(rows, DOCS_SCHEMA), shard_bytes=11_000).collect()
    }
    assert len(set(shard_by_doc.values())) >= 4
    assert (
        sum(
            shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
            for doc_id in range(0, 120, 2)
        )
        >= 45
    )


def test_sequences_are_assembled_in_order(table, encode):
    (sequence,) = assemble_sequences(
        pack(table([(1, "red wine"), (2, "snow"), (3, "red rose")], DOCS_SCHEMA))
    ).collect()
    assert sequence.doc_ids == [1, 3, 2]
    assert sequence.token_bytes == b"".join(
        encode(text).tobytes() for text in ("red wine", "red rose", "snow")
    )


def test_empty_table_and_empty_documents(table):
    assert pack(table([], DOCS_SCHEMA)).collect() == []
    assert [
        piece.length
        for piece in pack(table([(1, None), (2, "")], DOCS_SCHEMA)).collect()
    ] == [1, 1]


def test_query_packs_all_sample_tokens_into_fewest_sequences(
    spark, sample, ask, encode
):
    token_ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in ask("SELECT doc_id, text FROM documents")
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len(validate_and_group_sequences(pieces, 2048)) == math.ceil(
        packed_counts.total() / 2048
    )
