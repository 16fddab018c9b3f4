"""Connected components by iterative graph contraction.

Each pass partitions the links by one of their endpoints, chosen by hash. Each task finds its local components and
labels them with their minimum id. A node that appears in several local components connects their labels, and those
connections are the links of the next pass. The link count never grows, and the random choice eliminates a constant
fraction of the nodes regardless of topology, so long chains need no more passes than other graphs.

A pass is correct for any partitioning of the links. The links of a high-degree node can therefore be split across
tasks, and no component ever has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, least

from linkframe.errors import ConvergenceError
from linkframe.runtime.scratch import materialize, materialize_measured, scratch_scope
from linkframe.runtime.skew import rebalanced

MAX_PASSES = 200
LINKS_PER_CHUNK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``pk`` with the minimum id in its component as ``component``. The links are read once.

    The first pass is always partitioned. Once the remaining links fit in one chunk, a single task resolves them.
    """
    levels = []
    with scratch_scope(links.sparkSession) as retain:
        for seed in range(MAX_PASSES):
            level, metrics = materialize_measured(
                _contract(links, seed), ties=expr("sum(size(names) - 1)")
            )
            levels.append(level.selectExpr("pk", "names[0] AS component"))
            if not metrics["ties"]:
                break
            links = level.selectExpr(
                "explode(slice(names, 2, size(names))) AS pk", "names[0] AS other_pk"
            )
            if metrics["ties"] <= LINKS_PER_CHUNK:
                levels.append(
                    _label_local_components(
                        links.selectExpr("pk AS home", "other_pk AS away").coalesce(1)
                    )
                )
                break
        else:
            raise ConvergenceError(
                f"The components were not final after {MAX_PASSES} passes."
            )
        return retain(reduce(_propagate_component_labels, reversed(levels)))


def relabel_endpoints(links: DataFrame, names: DataFrame) -> DataFrame:
    """Replace endpoints with group labels. ``names`` has two columns, node and label; unmapped nodes keep their id.

    The larger label becomes ``pk``, and links within a group are dropped.
    """
    relabeled = links
    for endpoint in ("pk", "other_pk"):
        relabeled = relabeled.join(names.toDF(endpoint, "_name"), endpoint, "left")
        relabeled = relabeled.withColumn(endpoint, coalesce("_name", endpoint)).drop(
            "_name"
        )
    ordered_endpoints = {
        "pk": greatest("pk", "other_pk"),
        "other_pk": least("pk", "other_pk"),
    }
    return (
        relabeled.filter("pk != other_pk")
        .withColumns(ordered_endpoints)
        .select(*links.columns)
    )


def _contract(links: DataFrame, seed: int) -> DataFrame:
    """Return each node with the labels of its local components as ``names``, in ascending order."""
    pk_has_lower_hash = f"xxhash64({seed}, pk) < xxhash64({seed}, other_pk)"
    directed = links.selectExpr(
        f"IF({pk_has_lower_hash}, pk, other_pk) AS home",
        f"IF({pk_has_lower_hash}, other_pk, pk) AS away",
    )
    local_components = _label_local_components(
        rebalanced(directed, ["home"]).sortWithinPartitions("home", "away")
    )
    return local_components.groupBy("pk").agg(
        expr("sort_array(collect_set(component)) AS names")
    )


def _propagate_component_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate final labels to the previous level. Both sides are materialized, so AQE can split skewed join keys."""
    joined = earlier.join(
        materialize(later).toDF("component", "final"), "component", "left"
    )
    return joined.selectExpr("pk", "coalesce(final, component) AS component")


def _label_local_components(directed: DataFrame) -> DataFrame:
    return directed.mapInArrow(
        partial(_label_components_by_chunk, chunk_size=LINKS_PER_CHUNK),
        "pk bigint, component bigint",
    )


def _label_components_by_chunk(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, chunk_size):
        nodes, labels = find_min_connected_nodes(
            chunk["home"].to_numpy(), chunk["away"].to_numpy()
        )
        yield pa.record_batch({"pk": nodes, "component": labels})


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    num_rows = 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        while num_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
            num_rows = num_rows - size
    if num_rows:
        yield pa.Table.from_batches(buffer)


def find_min_connected_nodes(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node id in each node's connected component."""
    nodes, indices = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    src, dst = np.split(indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return nodes, nodes[root]
