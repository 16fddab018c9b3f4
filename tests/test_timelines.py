"""Tests for the validity intervals of an entity's values."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from linkframe.operators.timelines import build_validity_intervals
from linkframe.runtime import skew
from tests.support import model
from tests.support.rows import assert_same_rows, collect_sorted_rows

OBSERVATION_SCHEMA = "entity_id bigint, seen_at timestamp, std_value string"


def timestamp_at_day(day):
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=day)


def test_reverted_value_starts_new_interval_and_ties_resolve_to_min_value(table):
    valid_rows = [
        (1, timestamp_at_day(0), "A"),
        (1, timestamp_at_day(1), "B"),
        (1, timestamp_at_day(1), "A"),
        (1, timestamp_at_day(2), "B"),
        (1, timestamp_at_day(3), "A"),
        (1, timestamp_at_day(3), "A"),
    ]
    rows_with_nulls = [
        (1, None, "C"),
        (1, timestamp_at_day(4), None),
        (2, None, "A"),
        (None, timestamp_at_day(0), "A"),
    ]
    expected = [
        (1, 1, "A", timestamp_at_day(0), timestamp_at_day(2), 2),
        (1, 2, "B", timestamp_at_day(2), timestamp_at_day(3), 1),
        (1, 3, "A", timestamp_at_day(3), None, 1),
    ]
    assert_same_rows(
        collect_sorted_rows(
            build_validity_intervals(
                table(valid_rows + rows_with_nulls, OBSERVATION_SCHEMA)
            )
        ),
        expected,
    )


def test_intervals_span_range_partitions_of_hot_entity(table, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    choose = random.Random(1).choice
    fast_changing_rows = [
        (1, timestamp_at_day(day), choose("AAB")) for day in range(1_500)
    ]
    slow_changing_rows = [
        (2, timestamp_at_day(day), "AB"[day // 400 % 2]) for day in range(1_000)
    ]
    fewer_rows_than_ranges = [
        (3, timestamp_at_day(day), choose("AB")) for day in range(60)
    ]
    non_hot_rows = [(4, timestamp_at_day(day), choose("AB")) for day in range(9)]
    observations = (
        fast_changing_rows + slow_changing_rows + fewer_rows_than_ranges + non_hot_rows
    )
    assert_same_rows(
        collect_sorted_rows(
            build_validity_intervals(table(observations, OBSERVATION_SCHEMA))
        ),
        model.build_value_intervals(observations),
    )
