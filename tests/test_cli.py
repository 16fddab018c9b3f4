"""End-to-end CLI tests, from a job config file to exported tables."""

from __future__ import annotations

import pytest

from linkframe.cli import main
from tests.support.rows import collect_sorted_rows

JOB_TOML = """
source = "SELECT * FROM things"
key = ["id"]
threshold = 1

[[rules]]
attr_type = 0
column = "code"
standardizer = "identifier"
"""
SOURCE_SCHEMA = "id bigint, code string, updated_at int"


@pytest.fixture
def job(table, tmp_path):
    table([(1, "a-1", 0), (2, "A1", 0), (3, "b", 0)], SOURCE_SCHEMA).write.parquet(
        str(tmp_path / "things.parquet")
    )
    (tmp_path / "job.toml").write_text(JOB_TOML)
    return [str(tmp_path / "job.toml"), "--tables", str(tmp_path)]


def test_block_writes_requested_stage(spark, job, tmp_path):
    main(["block", *job, "--stage", "buckets", "--output", str(tmp_path / "out")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (0, "A1", 2, False, [1, 2]),
        (0, "B", 1, False, [3]),
    ]


def test_link_update_follow_and_export(spark, table, job, tmp_path):
    store_args = ["--store", str(tmp_path / "store")]
    main(["link", *job, *store_args, "--keep", "records"])
    delete_event_sql = (
        "SELECT *, 1L AS change_id, true AS deleted FROM things WHERE id = 1"
    )
    main(["update", *job, *store_args, "--changes", delete_event_sql])
    table(
        [(4, "c", 1, 2, False)], f"{SOURCE_SCHEMA}, change_id bigint, deleted boolean"
    ).write.parquet(str(tmp_path / "inbox"))
    main(["follow", *job, *store_args, "--inbox", str(tmp_path / "inbox")])
    main(["export", *store_args, "records", "--output", str(tmp_path / "out")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, 2, "A1", 0),
        (3, 3, "b", 0),
        (4, 4, "c", 1),
    ]


def test_index_resolves_entities_across_configured_sources(spark, job, tmp_path):
    sources_toml = '[sources.keyed]\nsource = "TABLE things"\nkey = ["id"]\n[sources.keyless]\nsource = "TABLE things"'
    (tmp_path / "job.toml").write_text(
        JOB_TOML[JOB_TOML.index("threshold") :] + sources_toml
    )
    store_args = ["--store", str(tmp_path / "store")]
    main(["index", *job, *store_args])
    main(["export", *store_args, "index", "--output", str(tmp_path / "out")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
        .groupBy("entity_id")
        .count()[["count"]]
    ) == [(2,), (4,)]


def test_encode_link_and_identify(spark, job, tmp_path):
    # Dummy secret, used only in this test.
    (tmp_path / "secret").write_text("open sesame\n")
    for role in ("probe", "register"):
        party_args = ["--role", role, "--ids", f"{tmp_path}/{role}_ids"]
        main(
            [
                "encode",
                *job,
                *party_args,
                "--secret-file",
                f"{tmp_path}/secret",
                "--exchange",
                f"{tmp_path}/{role}",
            ]
        )
    main(
        [
            "link-encoded",
            f"{tmp_path}/probe",
            f"{tmp_path}/register",
            "--links",
            f"{tmp_path}/links",
        ]
    )
    main(["identify", f"{tmp_path}/links", *party_args, "--output", f"{tmp_path}/out"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").groupBy("id").count()
    ) == [(1, 2), (2, 2), (3, 1)]


@pytest.mark.usefixtures("spark")
def test_feed_and_query_print_results(data_folder, tmp_path, capsys):
    lines_sql = (
        """SELECT 1L AS line_id, 'f' AS file_name, '{"id": "quoted"}' AS raw_line"""
    )
    main(
        [
            "feed",
            "--store",
            str(tmp_path),
            "--lines",
            lines_sql,
            "--schema",
            "id bigint",
            "--id-field",
            "id",
        ]
    )
    assert "bad_id" in capsys.readouterr().out
    main(["query", "std_identifier", str(data_folder / "sf0.001")])
    assert "std_ids" in capsys.readouterr().out


def test_missing_job_config_exits_with_clear_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["block", str(tmp_path / "missing.toml")])
    assert "Cannot read the job description" in capsys.readouterr().err
