"""Tests for job configuration, reruns and crash recovery."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, upper

from linkframe import (
    Job,
    Rule,
    Store,
    apply_changes,
    load_job,
    run_blocking,
    run_linkage,
)
from linkframe.errors import JobError, StoreError
from linkframe.functions.comparisons import WithinEdits
from linkframe.jobs import load_bundled_job
from linkframe.plans.feed_job import read_line_statuses, load_feed
from linkframe.plans.linkage_job import TABLES
from linkframe.sources.feed import parse_lines
from linkframe.stores import store as store_module
from tests.support import seven_people
from tests.support.rows import collect_sorted_rows

RULE_TOML = '[[rules]]\nattr_type = 0\ncolumn = "name"\n'
JOB = replace(load_bundled_job("register"), cap=3)


class SimulatedCrash(Exception):
    pass


class FaultInjectingStore(Store):
    """Store that tracks written tables and raises ``SimulatedCrash`` right after writing the ``dies_at`` table's files."""

    def __init__(self, spark, folder, dies_at=None):
        super().__init__(spark, str(folder), buckets=2)
        self.written, self.dies_at = [], dies_at

    def write(self, name, df, key, **options):
        super().write(name, df.limit(1) if name == self.dies_at else df, key, **options)
        self._note(name)

    def upsert(self, name, df, removed="false"):
        written = super().upsert(name, df, removed)
        self._note(name)
        return written

    def _note(self, name):
        if name == self.dies_at:
            raise SimulatedCrash
        self.written.append(name)


@pytest.fixture
def job_file(tmp_path):
    def write_job_file(settings):
        (tmp_path / "job.toml").write_text(
            f"source = \"SELECT 'x' AS name\"\n{settings}"
        )
        return tmp_path / "job.toml"

    return write_job_file


def test_load_job_applies_defaults_and_resolves_custom_standardizer(job_file):
    job = load_job(
        job_file(
            f'{RULE_TOML}standardizer = "pyspark.sql.functions:upper"\nmax_edits = 2'
        )
    )
    assert job == Job(
        "SELECT 'x' AS name",
        [Rule(0, "name", upper, comparison=WithinEdits(2))],
        cap=1_000_000,
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ("", "at least one rule"),
        (RULE_TOML + RULE_TOML, "type tag 0 is repeated"),
        (RULE_TOML.replace("0", "-1"), "type tag -1"),
        (RULE_TOML + 'standardizer = "magic"', "Unknown standardizer 'magic'"),
        (RULE_TOML + 'standardizer = "no.such:function"', "Unknown standardizer"),
        (
            RULE_TOML + 'standardizer = "phonetic"\nargument = "morse"',
            "Unknown phonetic encoder",
        ),
        (RULE_TOML + "weight = 0.5", "whole numbers"),
        (RULE_TOML + "wieght = 1", "wieght"),
        ("cap = 0\n" + RULE_TOML, "cap"),
        ('key = "name"\n' + RULE_TOML, "list of different column names"),
        ('null_keys = "ignore"\n' + RULE_TOML, "null_keys"),
        ('key = ["id"]\n' + RULE_TOML, "column 'id'"),
        (RULE_TOML.replace("name", "Name"), "column 'Name'"),
        ("= broken", "Cannot read"),
    ],
)
def test_invalid_job_config_is_rejected(spark, job_file, settings, message):
    with pytest.raises(JobError, match=message):
        run_blocking(spark, load_job(job_file(settings)))


def test_fingerprint_changes_with_each_setting(spark):
    def make_prefix_job(length):
        return replace(
            JOB, rules=[Rule(0, "address", lambda col: left(col, lit(length)))]
        )

    reweighted_job = replace(JOB, rules=[replace(rule, weight=9) for rule in JOB.rules])
    jobs = [
        JOB,
        replace(JOB, cap=4),
        replace(JOB, threshold=5),
        reweighted_job,
        make_prefix_job(1),
        make_prefix_job(2),
    ]
    assert len({job.fingerprint() for job in jobs}) == len(jobs)
    assert (
        load_bundled_job("organizations").fingerprint()
        == load_bundled_job("organizations").fingerprint()
    )
    dataframe_job = replace(JOB, source=spark.range(1))
    assert dataframe_job.fingerprint() != dataframe_job.fingerprint()


def test_interrupted_run_resumes_and_rerun_overwrites_output(spark, tmp_path):
    seven_people.register_views(spark)
    with pytest.raises(SimulatedCrash):
        run_linkage(JOB, FaultInjectingStore(spark, tmp_path, dies_at="linkage"))
    with pytest.raises(StoreError):
        FaultInjectingStore(spark, tmp_path).read("linkage")
    run_linkage(JOB, resumed_store := FaultInjectingStore(spark, tmp_path))
    assert resumed_store.written == ["linkage", "entities", "members"]
    assert (
        collect_sorted_rows(resumed_store.read("linkage"))
        == seven_people.EXPECTED_LINKAGE
    )

    seven_people.register_views(spark, seven_people.ROWS[:2])
    run_linkage(
        replace(JOB, cap=1), FaultInjectingStore(spark, tmp_path), stop_after="records"
    )
    assert (
        collect_sorted_rows(FaultInjectingStore(spark, tmp_path).read("entities"))
        == seven_people.EXPECTED_ENTITIES
    )
    run_linkage(JOB, rerun_store := FaultInjectingStore(spark, tmp_path))
    assert rerun_store.written == list(TABLES)
    assert collect_sorted_rows(
        FaultInjectingStore(spark, tmp_path).read("entities")
    ) == [(1, 1), (2, 1)]


def test_pooled_rows_are_linked_and_null_keys_are_quarantined(spark, table, tmp_path):
    rows = [
        (1, "a", None),
        (1, None, "x"),
        (2, "a", "x"),
        (3, None, None),
        (None, "a", "x"),
    ]
    source_df = table(rows, "k bigint, a string, b string")
    job = Job(
        source_df,
        [Rule(0, "a"), Rule(1, "b")],
        ["k"],
        threshold=2,
        null_keys="quarantine",
        repeated_keys="pool",
    )
    run_linkage(
        job, store := FaultInjectingStore(spark, tmp_path), ["records", "entities"]
    )
    assert collect_sorted_rows(store.read("entities")) == [(1, 1), (2, 1), (3, 3)]
    assert collect_sorted_rows(store.read("quarantine").drop("quarantine_id")) == [
        (None, "a", "x", "k")
    ]


def test_apply_changes_handles_crash_replay_and_late_change(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_PRUNED_BYTES", 0)

    def read_tables(*names):
        return [
            collect_sorted_rows(FaultInjectingStore(spark, tmp_path).read(name))
            for name in names
        ]

    def make_changes(*rows):
        return table(rows, f"{seven_people.SCHEMA}, change_id bigint, deleted boolean")

    seven_people.register_views(spark)
    run_linkage(JOB, FaultInjectingStore(spark, tmp_path))
    delete = (3, None, None, None, None, 9, 100, True)
    insert = (0, ["Maria"], ["Garcia"], ["AB1001"], None, 1, 101, False)
    update = (6, ["Maria"], None, ["ab 1001"], None, 5, 102, False)
    with pytest.raises(SimulatedCrash):
        apply_changes(
            JOB,
            FaultInjectingStore(spark, tmp_path, dies_at="values"),
            make_changes(delete, insert, update),
        )
    assert [row[0] for row in read_tables("records")[0]] == [1, 2, 3, 4, 5, 6, 7]

    apply_changes(
        JOB, FaultInjectingStore(spark, tmp_path), make_changes(delete, insert, update)
    )
    snapshot = read_tables(*TABLES)
    *_, entities, members = snapshot
    assert (
        entities == members == [(0, 0), (1, 1), (2, 1), (4, 4), (5, 5), (6, 0), (7, 7)]
    )
    stale_upsert = (*seven_people.ROWS[2][:5], 8, 103, False)
    apply_changes(
        JOB,
        FaultInjectingStore(spark, tmp_path),
        make_changes(delete, insert, update, stale_upsert),
    )
    assert read_tables(*TABLES) == snapshot
    with pytest.raises(Exception, match="null in its key"):
        apply_changes(
            JOB, FaultInjectingStore(spark, tmp_path), make_changes((None, *delete[1:]))
        )
    with pytest.raises(JobError, match="'address'"):
        apply_changes(
            JOB,
            FaultInjectingStore(spark, tmp_path),
            make_changes(delete).drop("address"),
        )
    with pytest.raises(StoreError, match="another job"):
        apply_changes(
            replace(JOB, cap=4),
            FaultInjectingStore(spark, tmp_path),
            make_changes(delete),
        )


def test_load_feed_handles_duplicate_and_out_of_order_lines(spark, table, tmp_path):
    # The third line is intentionally truncated.
    lines = [
        (1, "a", '{"id": 1, "name": "old"}'),
        (2, "a", '{"id": 1, "name": "x"}'),
        (3, "b", '{"id": 2, "na'),
    ]
    lines += [(4, "b", '{"id": 2, "name": "x"}')]
    for batch in (lines[1:3], lines[:1] + lines[2:]):
        batch_df = table(batch, "line_id bigint, file_name string, raw_line string")
        load_feed(
            store := FaultInjectingStore(spark, tmp_path),
            batch_df,
            "id bigint, name string",
            "id",
        )
    assert [row[1] for row in collect_sorted_rows(read_line_statuses(store))] == [
        "superseded",
        "loaded",
        "malformed",
        "loaded",
    ]
    assert collect_sorted_rows(store.read("quarantine")) == [(*lines[2], "malformed")]
    run = run_blocking(spark, Job(store.read("loaded"), [Rule(0, "name")], ["id"]))
    assert collect_sorted_rows(run.buckets) == [(0, "x", 2, False, [1, 2])]


def test_job_digests_include_function_defaults_globals_and_helpers():
    def compute_digests(default=1, constant=1, case="upper"):
        source = f"""
def helper(cell): return F.{case}(cell)
def prefix(cell, *, length={default}): return F.substring(helper(cell), START, length)"""
        exec(source, namespace := {"__name__": "own_rules", "F": F, "START": constant})
        job = replace(JOB, rules=[Rule(0, "address", namespace["prefix"])])
        return job.fingerprint(), job.outline()

    assert compute_digests() == compute_digests()
    assert (
        len(
            {
                *compute_digests(),
                *compute_digests(default=2),
                *compute_digests(constant=2),
                *compute_digests(case="lower"),
            }
        )
        == 8
    )


def test_parse_lines_handles_input_exceeding_json_parser_limits(table):
    long_number = "1" * 5_000
    nested_array = "[" * 20_000 + "]" * 20_000
    # The last three lines are intentionally malformed.
    expected_faults = {
        f'{{"id": 1, "x": {long_number}, "y": {nested_array}, "{"n" * 60_000}": true, "name": "{long_number}]"}}': None,
        f'{{"id": {long_number}}}': "bad_id",
        f'{{"id": 1, "name": {nested_array}}}': "bad_type",
        f'{{"id": 1, "x": 0{long_number}}}': "malformed",
        f'{{"id": 1, "x": {nested_array.replace("[]", "[NaN]")}}}': "malformed",
        f'{{"id": 1, "x": [{nested_array}}}': "malformed",
    }
    lines_df = table([(line,) for line in expected_faults], "raw_line string")
    parsed = parse_lines(lines_df, "id bigint, name string", "id").collect()
    assert [row.fault for row in parsed] == list(expected_faults.values())
    assert parsed[0].name == f"{long_number}]"
