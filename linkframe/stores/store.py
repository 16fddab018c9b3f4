"""A folder of keyed Parquet tables with atomic multi-table commits.

Data is append-only: it is written to new subfolders and becomes visible once a versioned manifest references it.
Readers therefore see the state either before or after a commit, and a failed job leaves no visible changes. A table
consists of a bucketed base and a few small change tables, so an update writes roughly as much as it changes and a key
lookup never shuffles the base. A lookup of a few keys reads only their buckets and pages. A store supports only one
writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import batched
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit, struct, when
from pyspark.sql.types import StructType

from linkframe.errors import StoreError
from linkframe.runtime.folders import Folder
from linkframe.runtime.frames import quoted, estimate_source_bytes, union_all
from linkframe.runtime.layout import catalog_entry, hint_hash_join_if_small
from linkframe.runtime.scratch import PLAIN_ENCODING
from linkframe.runtime.skew import rebalanced, top_per_group

# Above this count, change tables are compacted into one, or into the base if they exceed this fraction of its size.
MAX_CHANGE_TABLES = 8
MAX_CHANGE_SHARE = 0.2

# A single task sorts or scans each bucket, and its rows take several times their on-disk size in memory.
BUCKET_BYTES = 64 * 2**20

# Up to MAX_LISTED_KEYS keys are pushed down as a scan filter on tables larger than MIN_PRUNED_BYTES.
MAX_LISTED_KEYS = 1_000
MIN_PRUNED_BYTES = 2**18

# Spark's default limits on the bucket count, and on the length of IN lists pushed down to Parquet value by value.
_MAX_BUCKETS = 100_000
_KEYS_PER_LIST = 10
_ROWS_PER_PAGE = 256
_LISTED_TYPES = ({"bigint"}, {"string"}, {"date"})

_EMPTY_MANIFEST: dict[str, dict] = {"notes": {}, "tables": {}}


@dataclass(frozen=True)
class _Table:
    key: Sequence[str]
    schema: str
    buckets: int
    base: str
    changes: Sequence[str] = ()
    upserts: int = 0
    base_bytes: int = 0

    @property
    def change_schema(self) -> str:
        return f"{self.schema}, _removed boolean, _upsert bigint"

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets. If it had more partitions, joining it would shuffle the base."""
        return df.repartition(self.buckets, *self.key)

    def beside(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` as the smaller side of a co-partitioned join with the base."""
        return hint_hash_join_if_small(self.aligned(df), self.buckets)


class Store:
    """The last committed snapshot of the tables in ``folder``, plus any writes made through this instance since.

    ``notes`` holds metadata that is committed with the tables. A table gets one bucket per ``BUCKET_BYTES`` of source
    data, but never fewer than it already had, or than ``buckets``, which defaults to one per core.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder).absolute()
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._manifests = Folder(spark, f"{folder}/manifests")
        latest = self._manifests.last_name(".json")
        self._version = int(latest.removesuffix(".json")) if latest else 0
        self._manifest = (
            json.loads(self._manifests.read_text(latest)) if latest else _EMPTY_MANIFEST
        )
        self.notes: dict[str, Any] = dict(self._manifest["notes"])
        self._tables = _parse_tables(self._manifest["tables"])
        self._bases: dict[str, DataFrame] = {}
        self._small_batch = True

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table's current rows. Later writes do not affect the DataFrame."""
        return union_all(self._pieces(self._table(name)))

    def read_near(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows matching ``lookup_keys`` on the first key column, or a superset if the scan is not pruned."""
        return union_all(self._pieces(self._table(name), lookup_keys))

    def fetch(
        self, name: str, lookup_keys: DataFrame, unique: bool = False
    ) -> DataFrame:
        """Fetch the rows whose keys are in ``lookup_keys``. Set ``unique`` to skip deduplicating already distinct keys."""
        table = self._table(name)
        keys = lookup_keys.select(*table.key)
        keys = table.beside(keys if unique else keys.distinct())
        return union_all(
            segment.join(keys, list(table.key), "left_semi")
            for segment in self._pieces(table, lookup_keys)
        )

    def beside(self, name: str, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table, so that joining it to a lookup result by key does not shuffle that result."""
        return self._table(name).beside(df)

    def with_stored(self, name: str, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``_stored`` struct with ``columns`` from the matching stored row, or null if there is none.

        ``df`` must not have hot keys. If the table does not exist yet, ``df`` must also contain ``columns`` to supply
        their types.
        """
        if name not in self:
            return df.withColumn("_stored", when(lit(False), struct(*columns)))
        table = self._table(name)
        key, (unchanged, *change_segments) = list(table.key), self._pieces(table, df)
        df = table.beside(df).join(
            unchanged.select(*key, struct(*columns).alias("_stored")), key, "left"
        )
        for changed in change_segments:
            df = df.join(
                table.beside(changed.select(*key, struct(*columns).alias("_changed"))),
                key,
                "left",
            )
            df = df.withColumn("_stored", coalesce("_stored", "_changed")).drop(
                "_changed"
            )
        return df

    def unknown(self, name: str, df: DataFrame) -> DataFrame:
        """Anti-join ``df``, whose keys must be unique, against the table. Return all rows if the table does not exist."""
        if name in self:
            table = self._table(name)
            segments = self._pieces(table, df)
            df = table.aligned(df)
            for segment in segments:
                df = df.join(segment, list(table.key), "left_anti")
        return df

    def write(
        self, name: str, df: DataFrame, key: Sequence[str], split_buckets: bool = False
    ) -> None:
        """Create or overwrite a table, bucketed and sorted by ``key``. ``upsert`` requires a unique, non-null key.

        ``split_buckets`` lets several tasks write one bucket, which is needed for hot keys. Without it, input that is
        already partitioned to match the buckets is not shuffled again.
        """
        min_buckets = self._tables[name].buckets if name in self else self._buckets
        buckets = max(
            min_buckets,
            min(estimate_source_bytes(df) // BUCKET_BYTES + 1, _MAX_BUCKETS),
        )
        table = _Table(
            list(key), df.schema.toNullable().toDDL(), buckets, _new_part_name(name)
        )
        partitioned = (
            rebalanced(df, key, table.buckets) if split_buckets else table.aligned(df)
        )
        writer = partitioned.write.bucketBy(table.buckets, *key).sortBy(*key)
        writer = writer.options(**PLAIN_ENCODING).option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )
        with catalog_entry(self.spark) as entry:
            writer.saveAsTable(entry, format="parquet", path=self._path(table.base))
            self._bases[table.base] = self.spark.table(entry)
        self._tables[name] = replace(
            table, base_bytes=Folder(self.spark, self._path(table.base)).size()
        )

    def upsert(self, name: str, df: DataFrame, removed: str = "false") -> DataFrame:
        """Insert or update rows by key, deleting those that match the SQL predicate ``removed``.

        Returns the inserted and updated rows as written, so that the next step does not recompute them.
        """
        table = self._table(name)
        part = _new_part_name(name)
        changes = df.selectExpr(
            "*", f"{removed} AS _removed", f"{table.upserts} AS _upsert"
        )
        changes.to(StructType.fromDDL(table.change_schema)).write.options(
            **PLAIN_ENCODING
        ).parquet(self._path(part))
        self._tables[name] = replace(
            table, changes=[*table.changes, part], upserts=table.upserts + 1
        )
        if len(table.changes) >= MAX_CHANGE_TABLES:
            self._compact(name)
        return _drop_tombstones(self._read_changes(table, part))

    def put(
        self, name: str, df: DataFrame, key: Sequence[str], removed: str = "false"
    ) -> DataFrame:
        """Like ``upsert``, but create the table if it does not exist."""
        if name in self:
            return self.upsert(name, df, removed)
        self.write(name, df.filter(f"NOT ({removed})"), key)
        return self.read(name)

    def commit(self) -> None:
        """Atomically publish all writes made through this instance."""
        self._publish(self._state())

    def begin_rebuild(self, label: str) -> None:
        """Start a full rebuild of the store, resuming an unfinished rebuild with the same label if there is one."""
        unfinished = self._manifest.get("unfinished", {})
        checkpoint = unfinished if unfinished.get("label") == label else _EMPTY_MANIFEST
        self.notes, self._tables = dict(checkpoint["notes"]), _parse_tables(
            checkpoint["tables"]
        )

    def save_progress(self, label: str) -> None:
        """Checkpoint the tables rebuilt so far. Readers still see the last commit."""
        self._publish(
            {**self._manifest, "unfinished": {"label": label, **self._state()}}
        )

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest manifest. Deleting them is left to the store's owner."""
        snapshots = [
            self._manifest["tables"],
            self._manifest.get("unfinished", {}).get("tables", {}),
        ]
        referenced = {
            part
            for tables in snapshots
            for table in tables.values()
            for part in (table["base"], *table["changes"])
        }
        return [
            self._path(part)
            for part in Folder(self.spark, self._path("")).names()
            if part not in referenced
        ]

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise StoreError(f"The store {self.folder} has no finished table {name!r}.")
        return self._tables[name]

    def _path(self, part: str) -> str:
        return f"{self.folder}/data/{part}"

    def _pieces(
        self, table: _Table, lookup_keys: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return the table's segments: the unchanged base rows, which stay bucketed, and any rows upserted since."""
        predicate = (
            "true" if lookup_keys is None else self._condition_for(table, lookup_keys)
        )
        base = self._read_base(table).filter(predicate)
        if not table.changes:
            return [base]
        changed_keys = (
            self._read_changes(table, *table.changes)
            .filter(predicate)
            .select(*table.key)
        )
        unchanged = base.join(table.beside(changed_keys), list(table.key), "left_anti")
        changed = _drop_tombstones(self._latest_changes(table).filter(predicate))
        return [unchanged.selectExpr(*map(quoted, base.columns)), changed]

    def _condition_for(self, table: _Table, lookup_keys: DataFrame) -> str:
        """Build a pushdown predicate covering ``lookup_keys``. One oversized lookup disables pruning for this instance."""
        key_column = table.key[0]
        key_types = {
            df.schema[key_column].dataType.simpleString()
            for df in (self._read_base(table), lookup_keys)
        }
        if (
            not self._small_batch
            or table.base_bytes <= MIN_PRUNED_BYTES
            or key_types not in _LISTED_TYPES
        ):
            return "true"
        keys = [
            _to_sql_literal(key)
            for (key,) in lookup_keys.select(key_column)
            .dropna()
            .distinct()
            .take(MAX_LISTED_KEYS + 1)
        ]
        self._small_batch = len(keys) <= MAX_LISTED_KEYS
        in_clauses = [
            f"{key_column} IN ({', '.join(chunk)})"
            for chunk in batched(keys, _KEYS_PER_LIST)
        ]
        return (" OR ".join(in_clauses) or "false") if self._small_batch else "true"

    def _read_base(self, table: _Table) -> DataFrame:
        if table.base not in self._bases:
            key = ", ".join(table.key)
            location = self._path(table.base).replace("\\", "\\\\").replace("'", "\\'")
            with catalog_entry(self.spark) as entry:
                self.spark.sql(
                    f"""CREATE TABLE {entry} ({table.schema}) USING parquet
                        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.buckets} BUCKETS LOCATION '{location}'"""
                )
                self._bases[table.base] = self.spark.table(entry)
        return self._bases[table.base]

    def _read_changes(self, table: _Table, *parts: str) -> DataFrame:
        return self.spark.read.schema(table.change_schema).parquet(
            *map(self._path, parts)
        )

    def _latest_changes(self, table: _Table) -> DataFrame:
        changes = self._read_changes(table, *table.changes)
        if len(table.changes) == 1:
            return changes
        return top_per_group(
            table.aligned(changes), table.key, [desc("_upsert")], 1, "_place"
        ).drop("_place")

    def _compact(self, name: str) -> None:
        table = self._tables[name]
        base_size, *change_sizes = (
            Folder(self.spark, self._path(part)).size()
            for part in (table.base, *table.changes)
        )
        if sum(change_sizes) > MAX_CHANGE_SHARE * base_size:
            self.write(name, self.read(name), table.key)
        else:
            part = _new_part_name(name)
            self._latest_changes(table).write.parquet(self._path(part))
            self._tables[name] = replace(table, changes=[part])

    def _state(self) -> dict[str, dict]:
        return {
            "notes": dict(self.notes),
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }

    def _publish(self, manifest: dict) -> None:
        if not self._manifests.publish_text(
            f"{self._version + 1:012d}.json", json.dumps(manifest, indent=2)
        ):
            raise StoreError(
                f"Another job has changed the store {self.folder} in the meantime."
            )
        self._version += 1
        self._manifest = manifest


def _to_sql_literal(key: int | str | date) -> str:
    if isinstance(key, date):
        return f"DATE '{key.isoformat()}'"
    return f"{key}L" if isinstance(key, int) else f"string(X'{key.encode().hex()}')"


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _removed").drop("_removed", "_upsert")


def _new_part_name(name: str) -> str:
    return f"{name}-{uuid4().hex}"


def _parse_tables(tables: dict[str, dict]) -> dict[str, _Table]:
    return {name: _Table(**fields) for name, fields in tables.items()}
