"""Feed job: ingest JSON lines into a table that other jobs can use as a source.

The store has three tables: ``accepted`` (all valid lines with their parsed fields), ``loaded`` (the latest valid line
per id) and ``quarantine`` (invalid lines with their file name, raw text and rejection reason in ``fault``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkframe.operators.changes import latest_changes
from linkframe.runtime.frames import repartition_if_small
from linkframe.runtime.scratch import materialize
from linkframe.sources.feed import parse_lines
from linkframe.stores.store import Store


def load_feed(store: Store, lines: DataFrame, schema: str, id_field: str) -> None:
    """Parse and upsert lines in one commit. Each needs a unique ``line_id``, a ``file_name`` and a ``raw_line``.

    Invalid lines never fail the job. Loading is idempotent, and lines may arrive out of order.
    """
    parsed_df = materialize(
        parse_lines(repartition_if_small(lines, "line_id"), schema, id_field)
    )
    valid_df = parsed_df.filter("fault IS NULL").drop("file_name", "raw_line", "fault")
    combined_df = (
        valid_df.unionByName(store.fetch("loaded", valid_df))
        if "loaded" in store
        else valid_df
    )
    store.put("accepted", valid_df, ["line_id"])
    store.put("loaded", latest_changes(combined_df, id_field, ["line_id"]), [id_field])
    store.put(
        "quarantine",
        parsed_df.filter("fault IS NOT NULL").select(*lines.columns, "fault"),
        ["line_id"],
    )
    store.commit()


def read_line_statuses(store: Store) -> DataFrame:
    """Return each line's fields and ``status``: ``loaded``, ``superseded`` by a later line, or its rejection reason."""
    loaded_df = store.read("loaded").selectExpr("line_id", "'loaded' AS status")
    valid_df = loaded_df.join(store.read("accepted"), "line_id", "right").fillna(
        {"status": "superseded"}
    )
    invalid_df = store.read("quarantine").selectExpr("line_id", "fault AS status")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
