"""Replace the words in an array column using a dictionary lookup table."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    crc32,
    flatten,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_CHARACTERS = 1_000_000
_ENTRIES_PER_SLOT = 8


def replace_words(df: DataFrame, name: str, dictionary: DataFrame) -> DataFrame:
    """Replace each word in the array column ``name`` with all its replacements, non-recursively, preserving order.

    ``dictionary`` has the non-null columns ``word`` and ``replacement``. Unmatched words are unchanged. A dictionary
    within the size limits is inlined into the expression to avoid a shuffle; a larger one is joined.
    """
    entries = (
        dictionary.select("word", "replacement").limit(MAX_INLINE_ENTRIES + 1).collect()
    )
    num_characters = sum(len(word) + len(replacement) for word, replacement in entries)
    if len(entries) > MAX_INLINE_ENTRIES or num_characters > MAX_INLINE_CHARACTERS:
        return _replace_by_join(df, name, dictionary)
    return df.withColumn(
        name, flatten(transform(name, lambda word: _lookup_replacements(word, entries)))
    )


def _lookup_replacements(word: Column, entries: Sequence[Row]) -> Column:
    # Spark map lookups are linear scans, so hash-partition the dictionary into many small maps by CRC32.
    slots: list[dict[str, list[str]]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_SLOT + 1)
    ]
    for key, replacement in sorted(set(entries)):
        slots[zlib.crc32(key.encode()) % len(slots)].setdefault(key, []).append(
            replacement
        )
    maps = from_json(lit(json.dumps(slots)), "array<map<string, array<string>>>")
    slot = get(maps, (crc32(word.cast("binary")) % len(slots)).cast("int"))
    return coalesce(try_element_at(slot, word), array(word))


def _replace_by_join(df: DataFrame, name: str, dictionary: DataFrame) -> DataFrame:
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    words = indexed.select("_row", posexplode(name).alias("position", "word"))
    lookup = dictionary.groupBy("word").agg(
        sort_array(collect_set("replacement")).alias("replacements")
    )
    positioned_words = struct(
        "position", coalesce("replacements", array("word")).alias("words")
    )
    replaced = (
        salted_join(words, lookup, ["word"], ["_row"], "left")
        .groupBy("_row")
        .agg(
            flatten(sort_array(collect_list(positioned_words))["words"]).alias(
                "_replaced"
            )
        )
    )
    joined = indexed.join(replaced, "_row", "left")
    return joined.withColumn(name, coalesce("_replaced", name)).drop(
        "_row", "_replaced"
    )
