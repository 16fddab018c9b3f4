"""Judge crawled pages by block and allow lists as they stood when each page was fetched, with built-in functions alone.

A list is a log of dated entries with these columns:

- ``pattern``: a host, which includes its subdomains, or a host and the first segments of a path. It is read like a
  URL, so a scheme, a port, a query and the case of the host make no difference. Its plain form is its *scope*.
- ``action``: ``block``, ``allow``, or ``remove``, which takes the scope off the list.
- ``effective_at``, and ``expires_at``, which may be null.

Time is cut into days, and captures meet only the entries of their own scope and day. So neither a host with a third
of all captures nor a scope with a long history ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    xxhash64,
)

from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import salted_join

# Of entries for one scope at one moment, the one latest in this order counts.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#\\]*@)?(\[[^\]/]*+\]|[^/?#:\\\s]*+)[^/?#]*+([^?#\s]*+)"
_DAY_MICROSECONDS = 86_400_000_000


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each entry was in force: ``scope``, ``action``, ``valid_from`` and ``valid_to`` (excluded, null if open).

    An entry holds until it expires or its scope's next entry takes effect. Entries without a host, a date or a known
    action are ignored. Of simultaneous entries the strictest counts, and of those the one that lasts longest.
    ``labels`` and ``depth`` are the numbers of the scope's host labels and path segments.
    """
    labels, segments = _parse_url(col("pattern"))
    strength = struct(
        array_position(lit(list(ACTIONS)), col("action")),
        isnull("expires_at"),
        "expires_at",
    )
    events = (
        entries.filter(
            col("action").isin(*ACTIONS)
            & isnotnull("effective_at")
            & (size(labels) > 0)
        )
        .groupBy(
            _build_scope(labels, segments).alias("scope"),
            size(labels).alias("labels"),
            size(segments).alias("depth"),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(
            max_by(
                struct("action", col("expires_at").cast("timestamp").alias("end")),
                strength,
            ).alias("entry")
        )
        .withColumn("day", _epoch_day("valid_from"))
    )
    days = events.groupBy("scope", "day").agg(F.min("valid_from").alias("first"))
    on_a_later_day = lead("first").over(Window.partitionBy("scope").orderBy("day"))
    later_days = days.select("scope", "day", on_a_later_day.alias("next"))
    same_day = lead("valid_from").over(
        Window.partitionBy("scope", "day").orderBy("valid_from")
    )
    return (
        events.join(later_days, ["scope", "day"])
        .withColumn("valid_to", least(coalesce(same_day, "next"), "entry.end"))
        .filter(
            "entry.action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
        )
        .select("scope", "labels", "depth", "entry.action", "valid_from", "valid_to")
    )


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture, a row with ``url`` and ``fetched_at``, by the entries in force at that moment.

    Adds ``blocked`` and the deciding entry's ``scope``, ``action``, ``valid_from`` and ``valid_to``. The entry with the
    longest host decides, and of those the one with the longest path. A capture that no entry covers, or that has no
    host or no time, is not blocked and gets nulls. Every row comes back once, repeated rows too.
    """
    intervals, most = materialize_measured(
        validity_intervals(entries), labels=F.max("labels"), depth=F.max("depth")
    )
    # Labels and segments beyond those of the longest scope cannot matter.
    labels, segments = _parse_url(col("url"))
    last_labels = reverse(F.slice(reverse(labels), 1, most["labels"] or 0))
    lookup = struct(
        last_labels.alias("host"),
        F.slice(segments, 1, most["depth"] or 0).alias("path"),
        col("fetched_at").cast("timestamp").alias("at"),
    )
    rows = captures.select(
        struct("*").alias("capture"),
        lookup.alias("lookup"),
        xxhash64("url").alias("spread"),
    )
    lookups = materialize(rows.groupBy("lookup").count())
    deciding = max_by(
        struct("scope", "action", "valid_from", "valid_to"), struct("labels", "depth")
    )
    verdicts = (
        _as_of_join(_with_scopes(lookups), intervals)
        .groupBy("lookup")
        .agg(deciding.alias("entry"))
    )

    judged = salted_join(rows, verdicts, ["lookup"], ["spread"], "left", sizes=lookups)
    added = {"blocked": col("entry.action").eqNullSafe("block")}
    added |= {
        name: col("entry")[name] for name in judged.schema["entry"].dataType.names
    }
    passed_on = {
        name: col("capture")[name]
        for name in captures.columns
        if name.lower() not in added
    }
    return judged.select(
        *(column.alias(name) for name, column in (passed_on | added).items())
    )


def _with_scopes(lookups: DataFrame) -> DataFrame:
    """Each lookup with its ``day`` and every ``scope`` that covers it."""
    host = col("lookup.host")
    path = col("lookup.path")
    return (
        lookups.filter((size(host) > 0) & isnotnull("lookup.at"))
        .withColumn("labels", explode(sequence(lit(1), size(host))))
        .withColumn("depth", explode(sequence(lit(0), size(path))))
        .withColumn(
            "scope",
            _build_scope(
                F.slice(host, -col("labels"), col("labels")),
                F.slice(path, 1, col("depth")),
            ),
        )
        .select("lookup", "scope", _epoch_day("lookup.at").alias("day"))
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each lookup with the interval of its scope that holds its moment, if there is one."""
    dated = intervals.withColumn("day", _epoch_day("valid_from"))
    calendar = dated.unionByName(
        _carry_forward_intervals(lookups.select("scope", "day").distinct(), dated)
    )
    met = salted_join(lookups, calendar, ["scope", "day"], ["lookup"])
    return met.filter(
        "lookup.at >= valid_from AND (valid_to IS NULL OR lookup.at < valid_to)"
    )


def _carry_forward_intervals(asked: DataFrame, dated: DataFrame) -> DataFrame:
    """For each asked ``scope`` and ``day``, the interval that began earlier and lasts into that day, if any.

    Days and intervals are merged in the order of time. A scope's intervals are disjoint, so at most one lasts beyond
    any midnight, and the window holds at most two rows per day.
    """
    lasts_into_day = isnull("valid_to") | (_epoch_day("valid_to") >= col("day"))
    entry = struct("valid_from", "valid_to", "action", "labels", "depth").alias("entry")
    overnight = (
        dated.withColumn("day", col("day") + 1)
        .filter(lasts_into_day)
        .select("scope", "day", entry)
    )
    latest = F.max("entry").over(Window.partitionBy("scope").orderBy("day"))
    merged = overnight.unionByName(asked, allowMissingColumns=True).withColumn(
        "latest", latest
    )
    return (
        merged.filter("entry IS NULL AND latest IS NOT NULL")
        .select("scope", "day", "latest.*")
        .filter(lasts_into_day)
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """The labels of the host and the segments of the path. An IP address is a single label."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    label = r"^\[.*|^[0-9]+(?:\.[0-9]+){3}(?=\.?$)|[^.]+"
    path = regexp_extract(url, _URL_PATTERN, 2)
    return regexp_extract_all(host, lit(label), 0), regexp_extract_all(
        path, lit("[^/]+"), 0
    )


def _build_scope(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_day(moment: str) -> Column:
    return expr(f"unix_micros({moment}) DIV {_DAY_MICROSECONDS}")
