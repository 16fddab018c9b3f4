"""Tests for privacy-preserving record linkage with keyed encodings. All names and secrets are synthetic."""

from __future__ import annotations

import pytest

from linkframe import Job, Rule, run_blocking
from linkframe.errors import JobError
from linkframe.operators.encodings import (
    ENCODING_BITS,
    EXCHANGE_COLUMNS,
    derive_key,
    encode_records,
    link_encoded,
)
from linkframe.operators.index import RecordIndex
from linkframe.plans import private_job
from linkframe.plans.private_job import write_exchange
from linkframe.runtime import skew
from linkframe.runtime.scratch import materialize
from tests.support import model
from tests.support.plans import get_shuffle_partition_counts, without_broadcasts
from tests.support.rows import collect_sorted_rows

RULES = [Rule(0, "code"), Rule(1, "names")]


@pytest.fixture
def encoded(table):
    """Return an encoder for rows of an ID and two value sets. IDs stay in plaintext so tests can identify links."""

    def encode(rows, key=b"shared"):
        index = RecordIndex(
            table(rows, "pk bigint, std_0 array<string>, std_1 array<string>"),
            RULES,
            100,
            0,
        )
        return materialize(
            encode_records(index, key, b"own").selectExpr(
                "pk AS opaque_id", *EXCHANGE_COLUMNS[1:]
            )
        )

    return encode


def test_similarity_is_estimated_for_records_of_any_size(encoded):
    def generate_names(start, count):
        return [chr(0x4E00 + offset) for offset in range(start, start + count)]

    sizes = [4, 40, 4_000]
    probes = [(size, [str(size)], generate_names(0, size)) for size in sizes] + [
        (1, ["same"], ["😀 x"]),
        (2, [], []),
    ]
    register = [
        (size, [str(size)], generate_names(size // 4, size)) for size in sizes
    ] + probes[-2:]
    similarities = {
        (a, b): similarity
        for a, b, similarity in collect_sorted_rows(
            link_encoded(encoded(probes), encoded(register), 1, 0)
        )
    }
    for probe, record in zip(probes[:3], register):
        assert similarities[probe[0], record[0]] == pytest.approx(
            model.dice_coefficient(probe[1:], record[1:]), abs=0.04
        )
    assert similarities[1, 1] == 1 and (2, 2) not in similarities


def test_cap_counts_only_register_records_and_blocking_is_per_attribute_type(
    encoded, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    probes_df = encoded(
        [
            *((pk, ["rare"], []) for pk in range(30)),
            (30, ["common"], []),
            (31, [], ["rare"]),
        ]
    )
    register_df = encoded(
        [(0, ["rare"], []), *((pk, ["common"], []) for pk in range(1, 4))]
    )
    assert collect_sorted_rows(link_encoded(probes_df, register_df, 2, 0)) == [
        (pk, 0, 1) for pk in range(30)
    ]


def test_records_encoded_with_different_secrets_do_not_match(encoded):
    rows = [(1, ["a"], ["ANNA"])]
    assert link_encoded(encoded(rows), encoded(rows, b"another"), 100, 0).isEmpty()


def test_exchange_table_contains_no_plaintext(spark, table, tmp_path):
    source_df = table(
        [("K-1", "ZQ77", ["ROSALIND"]), ("K-2", None, None)],
        "id string, code string, names array<string>",
    )
    output_paths = str(tmp_path / "exchange"), str(tmp_path / "ids")
    write_exchange(
        run_blocking(spark, Job(source_df, RULES, ["id"])),
        "probe",
        "open sesame",
        *output_paths,
    )
    exchange_df, ids_df = map(spark.read.parquet, output_paths)
    assert exchange_df.columns == EXCHANGE_COLUMNS
    assert not any(
        value in str(collect_sorted_rows(exchange_df))
        for value in ("K-1", "ZQ77", "ROSALIND", "sesame")
    )
    sizes_df = exchange_df.join(ids_df, "opaque_id").selectExpr(
        "id", "size(block_keys)", "64 * size(encoding)"
    )
    assert collect_sorted_rows(sizes_df) == [
        ("K-1", 2, ENCODING_BITS),
        ("K-2", 0, ENCODING_BITS),
    ]


@pytest.mark.parametrize(
    ("key", "role", "message"),
    [([], "probe", "needs a key"), (["id"], "owner", "role")],
)
def test_write_exchange_rejects_missing_key_or_invalid_role(
    spark, tmp_path, key, role, message
):
    run = run_blocking(
        spark, Job(spark.range(1), [Rule(0, "id")], key), check_ids=False
    )
    with pytest.raises(JobError, match=message):
        write_exchange(
            run, role, "open sesame", str(tmp_path / "exchange"), str(tmp_path / "ids")
        )


def test_derived_keys_require_secret_and_differ_by_purpose():
    assert (
        derive_key("s", "values")
        == derive_key("s", "values")
        != derive_key("s", "ids of the probe")
    )
    with pytest.raises(JobError, match="secret"):
        derive_key("", "values")


def test_encodings_are_shuffled_only_for_comparison(spark, tmp_path, monkeypatch):
    session, shuffles = without_broadcasts(spark), []

    def link_and_record_shuffles(*args):
        links_df = link_encoded(*args)
        shuffles.extend(
            get_shuffle_partition_counts(links_df, "encoding")
            + get_shuffle_partition_counts(links_df, "other_encoding")
        )
        return links_df

    monkeypatch.setattr(private_job, "link_encoded", link_and_record_shuffles)
    for role, ids_df in {
        "probe": session.range(20, 40),
        "register": session.range(30),
    }.items():
        run = run_blocking(
            session, Job(ids_df, [Rule(0, "id")], ["id"]), check_ids=False
        )
        write_exchange(
            run,
            role,
            "open sesame",
            str(tmp_path / role),
            str(tmp_path / f"{role}_ids"),
        )
        assert (
            len(list((tmp_path / role).glob("*.parquet")))
            <= spark.sparkContext.defaultParallelism
        )
    private_job.write_links(
        session,
        *(str(tmp_path / name) for name in ("probe", "register", "links")),
        100,
        1,
    )
    assert session.read.parquet(str(tmp_path / "links")).count() == 10
    assert len(shuffles) == 2
