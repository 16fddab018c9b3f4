"""Test the temporal URL list join against a replay of the list history for each capture."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

from linkframe.llm.url_lists import ACTIONS, validity_intervals, with_list_verdict
from linkframe.runtime import skew
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows

CAPTURE_SCHEMA = "url string, fetched_at timestamp"
LIST_ENTRY_SCHEMA = (
    "pattern string, action string, effective_at timestamp, expires_at timestamp"
)
HOSTS = [
    "example.org",
    "a.example.org",
    "b.a.example.org",
    "ba.example.org",
    "example.net",
]
PATHS = ["", "/x", "/x/y", "/xy"]


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def replay_list_entries(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    matching_scopes = [
        (h, p)
        for h in HOSTS
        for p in PATHS
        if f".{host}".endswith(f".{h}") and f"{path}/".startswith(f"{p}/")
    ]
    for scope in map(
        "".join,
        sorted(matching_scopes, key=lambda parts: list(map(len, parts)), reverse=True),
    ):
        history = [
            entry for entry in entries if entry[0] == scope and entry[2] <= fetched_at
        ]
        latest = max(
            history,
            key=lambda entry: (
                entry[2],
                ACTIONS.index(entry[1]),
                entry[3] or timestamp_at_hour(10**6),
            ),
            default=None,
        )
        if (
            latest
            and latest[1] != "remove"
            and (latest[3] is None or fetched_at < latest[3])
        ):
            return latest[1] == "block", scope, latest[1], latest[2]
    return False, None, None, None


def test_verdicts_match_list_replay(table, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    rng = random.Random(4)

    def random_timestamp() -> datetime:
        return timestamp_at_hour(6 * rng.randrange(-20, 20))

    scopes = [host + path for host in HOSTS for path in PATHS]
    sampled_scopes = rng.choices(scopes, k=150)
    entries = [
        (
            scope,
            rng.choice(ACTIONS),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for scope in sampled_scopes
    ]
    fetches = [
        (rng.choice(HOSTS), rng.choice(PATHS) + "/page", random_timestamp())
        for _ in range(600)
    ]
    fetches += fetches[:1] * 300
    captures = [
        (f"https://{host}{path}", fetched_at) for host, path, fetched_at in fetches
    ]
    verdicts_df = with_list_verdict(
        table(captures, CAPTURE_SCHEMA), table(entries * 2, LIST_ENTRY_SCHEMA)
    )
    expected = [
        (*capture, *replay_list_entries(entries, *fetch))
        for capture, fetch in zip(captures, fetches)
    ]
    assert_same_rows(collect_sorted_rows(verdicts_df.drop("valid_to")), expected)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_long_history_avoids_join_explosion(spark):
    """Joining every day to every interval of the scope would produce ten billion rows here."""
    days_df = spark.range(100_000).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS midnight"
    )
    entries_df = days_df.selectExpr(
        "'example.org' AS pattern",
        "IF(id % 3 = 0, 'block', 'allow') AS action",
        "midnight + INTERVAL 12 HOURS AS effective_at",
        "timestamp(NULL) AS expires_at",
    )
    verdicts_df = with_list_verdict(
        days_df.selectExpr("id", "'example.org/a' AS url", "midnight AS fetched_at"),
        entries_df,
    )
    assert collect_sorted_rows(
        verdicts_df.selectExpr("count(*)", "count_if(blocked = (id % 3 = 1))")
    ) == [(100_000, 100_000)]


def test_intervals_end_at_next_entry_or_expiry(table):
    entries = [
        ("HTTP://Example.org:80/x/", "block", timestamp_at_hour(0), None),
        ("example.org/x", "allow", timestamp_at_hour(5), timestamp_at_hour(100)),
        ("example.org/x", "remove", timestamp_at_hour(50), None),
        ("example.org/x", "block", timestamp_at_hour(60), timestamp_at_hour(61)),
        ("example.org/x", "block", timestamp_at_hour(200), None),
    ]
    expected = [
        ("block", timestamp_at_hour(0), timestamp_at_hour(5)),
        ("allow", timestamp_at_hour(5), timestamp_at_hour(50)),
        ("block", timestamp_at_hour(60), timestamp_at_hour(61)),
    ]
    expected.append(("block", timestamp_at_hour(200), None))
    intervals_df = validity_intervals(table(entries, LIST_ENTRY_SCHEMA)).where(
        "scope = 'example.org/x'"
    )
    assert_same_rows(
        collect_sorted_rows(intervals_df.select("action", "valid_from", "valid_to")),
        expected,
    )


def test_edge_case_urls_and_entries(table):
    entries = [
        (host, "block", timestamp_at_hour(0), None)
        for host in ("example.org", "192.0.2.1", "0.2.7", "[::1]", None, "")
    ]
    entries += [
        ("example.net", None, timestamp_at_hour(0), None),
        ("example.net", "block", None, None),
    ]
    blocked_urls = [
        "HTTPS://user@WWW.Example.ORG.:8080?q",
        " example.org/a",
        "//192.0.2.1/",
        "http://[::1]:80/",
    ]
    blocked_urls.append("http://" + "a." * 5_000 + "example.org" + "/b" * 5_000)
    allowed_urls = [
        "http://example.org@example.net/",
        "http://example.net/?example.org",
        "//192.0.2.7",
        "",
        ":/?#",
        None,
    ]
    captures_df = table(
        [
            *((url, timestamp_at_hour(1)) for url in blocked_urls + allowed_urls),
            ("example.org", None),
        ],
        CAPTURE_SCHEMA,
    )
    captures_df = with_conflicting_columns(captures_df).selectExpr(
        "*", "'stale' AS action"
    )
    rows = with_list_verdict(captures_df, table(entries, LIST_ENTRY_SCHEMA)).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(blocked_urls + allowed_urls) + 1
    assert {(row.url, row.action) for row in rows if row.blocked} == {
        (url, "block") for url in blocked_urls
    }


def test_empty_tables(table):
    entries_df = table(
        [("example.org", "block", timestamp_at_hour(0), None)], LIST_ENTRY_SCHEMA
    )
    assert with_list_verdict(table([], CAPTURE_SCHEMA), entries_df).count() == 0
    assert (
        not with_list_verdict(
            table([("example.org", timestamp_at_hour(0))], CAPTURE_SCHEMA),
            table([], LIST_ENTRY_SCHEMA),
        )
        .first()
        .blocked
    )
