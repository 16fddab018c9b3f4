"""Keyed record encodings for privacy-preserving record linkage.

Each value is padded with a space at both ends and split into character bigrams, namespaced by attribute type. For each
bit of the encoding, every bigram is hashed with a secret key, and the bit is the parity of the minimum hash (one-bit
minwise hashing; Li and König, 2010). Two records agree on a bit if the same bigram has the minimum hash in both, and
with probability 1/2 otherwise, so the number of matching bits estimates their similarity.

Unlike a Bloom filter, this encoding does not saturate: it is equally accurate for any number of bigrams, and does not
leak that number. Equal values still have equal blocking keys, so anyone with the encodings can see value frequencies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b, pbkdf2_hmac, shake_256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower
from pyspark.sql.types import BinaryType, StructField, StructType

from linkframe.errors import JobError
from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    with_other_prefix,
    bucket_sizes,
    filter_keys_by_bucket_size,
)
from linkframe.operators.index import RecordIndex
from linkframe.runtime.frames import estimate_source_bytes
from linkframe.runtime.layout import estimate_task_count, scale_up_partitions
from linkframe.runtime.scratch import materialize_counted
from linkframe.runtime.skew import salted_join

# With this many bits, an estimated similarity of 0.7 has a standard error of 0.011.
ENCODING_BITS = 4_096
EXCHANGE_COLUMNS = ["opaque_id", "block_keys", "encoding"]

_ENCODING_WORDS = ENCODING_BITS // 64
_ENCODED_SCHEMA = (
    "pk bigint, opaque_id string, block_keys array<string>, encoding array<bigint>"
)
_KDF_ITERATIONS = 200_000

# Approximate in-memory size of an encoding, including its id and blocking keys.
_RECORD_BYTES = ENCODING_BITS // 4

# The hashes of one bigram take 16 kB, so the cache uses at most 128 MB per task.
_NGRAM_CACHE_SIZE = 8_192


def derive_key(secret: str, purpose: str) -> bytes:
    """Derive a purpose-specific key with PBKDF2, which is deliberately slow to resist brute-force attacks."""
    if not secret:
        raise JobError("Encoding needs a secret.")
    return pbkdf2_hmac(
        "sha256", secret.encode(), f"linkframe {purpose}".encode(), _KDF_ITERATIONS
    )


def compute_opaque_ids(index: RecordIndex, id_key: bytes) -> DataFrame:
    """Map each record's ``pk`` to the ``opaque_id`` that ``encode_records`` assigns it."""
    return _with_id_digest(index.values.select("pk"), id_key).selectExpr(
        "pk", "lower(hex(_digest)) AS opaque_id"
    )


def estimate_encoding_tasks(index: RecordIndex) -> int:
    """Estimate how many tasks are needed for each task's encodings to fit in memory."""
    return estimate_task_count(
        index.values.sparkSession, index.values.count() * _RECORD_BYTES
    )


def encode_records(
    index: RecordIndex,
    value_key: bytes,
    id_key: bytes,
    num_partitions: int | None = None,
) -> DataFrame:
    """Encode records, returning ``EXCHANGE_COLUMNS`` and ``pk``, which must not be shared with other parties.

    Records are comparable if they were encoded with the same ``value_key``. A record without values gets no blocking
    keys. The secret keys are passed in task closures, so they never appear in query plans or event logs. Records are
    repartitioned by opaque id into ``num_partitions`` before encoding, while the rows are still small.
    """
    encode = partial(
        _encode_batches,
        types=[rule.attr_type for rule in index.rules],
        value_key=value_key,
        id_key=id_key,
    )
    records = _with_id_digest(index.values.select("pk", *index.value_columns), id_key)
    repartitioned = records.repartition(
        num_partitions or estimate_encoding_tasks(index), lower(F.hex("_digest"))
    )
    return repartitioned.drop("_digest").mapInArrow(encode, _ENCODED_SCHEMA)


def link_encoded(
    probes: DataFrame, register: DataFrame, cap: int, min_similarity: float
) -> DataFrame:
    """Return the (``probe_id``, ``register_id``) pairs whose ``similarity`` is at least ``min_similarity``.

    Similarity is the estimated Dice coefficient of the records' bigrams. Both inputs must have ``EXCHANGE_COLUMNS``.
    A pair is compared if it shares a blocking key that occurs in at most ``cap`` register records. Pairs are scored in
    the stage that generates them, so only the resulting links are shuffled.
    """
    if cap < 1 or not 0 <= min_similarity <= 1:
        raise JobError(
            "The cap must be 1 or more, and the least similarity from 0 to 1."
        )
    probe_keys = _keys(probes)
    # Encodings are much larger than blocking keys, so join them only to the keys present on both sides.
    register_keys = filter_keys_by_bucket_size(_keys(register), cap).drop("bucket_size")
    matched_register_keys, register_key_count = materialize_counted(
        register_keys.join(
            probe_keys.select(*BUCKET_COLUMNS).distinct(), BUCKET_COLUMNS, "left_semi"
        )
    )
    matched_probe_keys, probe_key_count = materialize_counted(
        salted_join(
            probe_keys,
            matched_register_keys.select(*BUCKET_COLUMNS).distinct(),
            BUCKET_COLUMNS,
            ["pk"],
            "left_semi",
        )
    )
    candidate_pairs = salted_join(
        _with_encodings(matched_probe_keys, probes),
        with_other_prefix(
            _with_encodings(matched_register_keys, register), keep=BUCKET_COLUMNS
        ),
        BUCKET_COLUMNS,
        ["pk"],
        sizes=bucket_sizes(matched_probe_keys),
        tasks=estimate_task_count(
            probes.sparkSession, (register_key_count + probe_key_count) * _RECORD_BYTES
        ),
    )
    hamming_sql = " + ".join(
        f"bit_count(encoding[{word}] ^ other_encoding[{word}])"
        for word in range(_ENCODING_WORDS)
    )
    # For Jaccard similarity J, the fraction of matching bits is (1 + J) / 2, and Dice is 2J / (1 + J).
    similarity = expr(
        f"2 - {ENCODING_BITS} / greatest({ENCODING_BITS} - ({hamming_sql}), {ENCODING_BITS // 2}) AS similarity"
    )
    scored = candidate_pairs.select(
        col("pk").alias("probe_id"), col("other_pk").alias("register_id"), similarity
    )
    return scored.filter(col("similarity") >= min_similarity).distinct()


def _keys(encoded_records: DataFrame) -> DataFrame:
    """Explode blocking keys into the schema ``blocking`` expects. The real attribute type is part of each hash."""
    keys = encoded_records.selectExpr(
        "opaque_id AS pk", "explode(block_keys) AS block_key"
    )
    return keys.selectExpr(
        "pk", "0 AS attr_type", "unhex(block_key) AS std_value"
    ).filter("std_value IS NOT NULL")


def _with_encodings(keys: DataFrame, encoded_records: DataFrame) -> DataFrame:
    """Hash join encodings with ``keys`` as the build side, so bucketed encodings need no shuffle or sort."""
    partitioned_keys = scale_up_partitions(
        keys,
        ["pk"],
        estimate_task_count(keys.sparkSession, estimate_source_bytes(encoded_records)),
    )
    return encoded_records.selectExpr("opaque_id AS pk", "encoding").join(
        partitioned_keys.hint("shuffle_hash"), "pk"
    )


def _with_id_digest(records: DataFrame, id_key: bytes) -> DataFrame:
    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                bytes.fromhex(_keyed_hash(id_key, str(pk)))
                for pk in batch["pk"].to_pylist()
            ]
            yield batch.append_column("_digest", pa.array(digests, pa.binary()))

    return records.mapInArrow(
        add_digests, StructType([*records.schema, StructField("_digest", BinaryType())])
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], types: list[int], value_key: bytes, id_key: bytes
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_NGRAM_CACHE_SIZE)
    def hash_ngram(ngram: str) -> np.ndarray:
        return np.frombuffer(
            shake_256(value_key + ngram.encode()).digest(4 * ENCODING_BITS), "<u4"
        )

    for batch in batches:
        value_sets = zip(*(values.to_pylist() for values in batch.columns[1:]))
        records = [
            [
                (attr_type, value)
                for attr_type, values in zip(types, record)
                for value in values
            ]
            for record in value_sets
        ]
        block_keys = [
            sorted(
                _keyed_hash(value_key, f"{attr_type}:{value}")
                for attr_type, value in record
            )
            for record in records
        ]
        yield pa.record_batch(
            {
                "pk": batch["pk"],
                "opaque_id": pa.array(
                    [_keyed_hash(id_key, str(pk)) for pk in batch["pk"].to_pylist()],
                    pa.string(),
                ),
                "block_keys": pa.array(block_keys, pa.list_(pa.string())),
                "encoding": pa.array(
                    [_compute_minhash_bits(record, hash_ngram) for record in records],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _compute_minhash_bits(
    record: list[tuple[int, str]], hash_ngram: Callable[[str], np.ndarray]
) -> np.ndarray:
    min_hashes = np.full(ENCODING_BITS, 2**32 - 1, np.uint32)
    for ngram in {
        f"{attr_type}:{first}{second}"
        for attr_type, value in record
        for first, second in pairwise(f" {value} ")
    }:
        np.minimum(min_hashes, hash_ngram(ngram), out=min_hashes)
    return np.packbits(min_hashes.astype(np.uint8) & 1).view("<i8")


def _keyed_hash(key: bytes, text: str) -> str:
    return blake2b(text.encode(), key=key, digest_size=16).hexdigest()
