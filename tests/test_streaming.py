"""Tests for streams that fail after a batch is committed to the store but before Spark checkpoints it."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from linkframe import Rule, Store
from linkframe.streaming import counts
from linkframe.streaming.latest_state import update_latest_state
from linkframe.streaming.runner import stream_into_store
from tests.support.rows import collect_sorted_rows

CHANGE_SCHEMA = (
    "change_id bigint, pk bigint, name string, deleted boolean, updated_at timestamp"
)
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def test_batch_replay_is_idempotent(spark, table, tmp_path):
    input_path = str(tmp_path / "inbox")
    store_path = str(tmp_path / "store")
    aqe_settings = []
    rows = [
        (1, 7, "a", False),
        (2, 7, "b", False),
        (3, 8, "b", False),
        (4, 9, "b", True),
    ]
    table([(*row, BASE_TIMESTAMP) for row in rows], CHANGE_SCHEMA).write.parquet(
        input_path
    )

    def process_batch(store, batch_df):
        update_latest_state(store, batch_df, "pk", ["name"])
        counts.update_bucket_sizes(store, batch_df, [Rule(0, "name")])
        counts.update_weekly_counts(store, batch_df, [Rule(0, "name")])
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        assert len(aqe_settings) > 1, "the first attempt dies here"

    stream_df = spark.readStream.schema(CHANGE_SCHEMA).parquet(input_path)
    with pytest.raises(StreamingQueryException, match="dies here"):
        stream_into_store(stream_df, store_path, process_batch).awaitTermination()
    for _ in range(2):
        stream_into_store(stream_df, store_path, process_batch).awaitTermination()

    store = Store(spark, store_path)
    assert aqe_settings == ["true", "true"]
    state_df = store.read("latest_state").select("pk", "name", "change_count")
    assert collect_sorted_rows(state_df) == [(7, "b", 2), (8, "b", 1), (9, None, 1)]
    assert collect_sorted_rows(counts.read_live_bucket_sizes(store, cap=1)) == [
        (0, "b", 2, True)
    ]
    hot_values_df = counts.find_weekly_hot_values(store, min_records=1, min_percent=50)
    assert collect_sorted_rows(
        hot_values_df.select("std_value", "records", "week_records")
    ) == [("a", 1, 2), ("b", 2, 2)]


def test_weeks_start_on_monday_in_utc(table):
    one_microsecond = timedelta(microseconds=1)
    timestamps = [
        BASE_TIMESTAMP,
        BASE_TIMESTAMP - one_microsecond,
        datetime(1969, 12, 29, tzinfo=UTC) - one_microsecond,
    ]
    weeks_df = table([(ts,) for ts in timestamps], "moment timestamp").select(
        counts.week_start(col("moment"))
    )
    assert [row[0] for row in weeks_df.collect()] == [
        date(2024, 1, 1),
        date(2023, 12, 25),
        date(1969, 12, 22),
    ]
