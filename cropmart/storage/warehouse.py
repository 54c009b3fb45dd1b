"""Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE, DELETE or multi-table transactions. A load therefore writes new folders alongside the
existing ones, then commits a small JSON manifest listing the current folders of every table. Readers use the
latest manifest, so they never see the output of a failed or killed load. Files are never modified or deleted.
Loads of different tables can run concurrently; if two modify the same table, the second to commit fails.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, lit, pmod, xxhash64

from cropmart.operators import merge
from cropmart.session import fixed_partitions
from cropmart.storage import files, scratch
from cropmart.tables import Table

MANIFESTS_DIR = "_manifests"
SUPERSEDED = "_superseded"
MAX_DEFAULT_BUCKETS = 4_096

# Maps each partition of a table to its folders. Folders under UNPARTITIONED may contain rows of any partition.
Layout = dict[str, list[str]]
UNPARTITIONED = "*"


class WriteConflict(RuntimeError):
    """Raised when a load conflicts with a concurrent commit. None of its changes are committed."""


def _fingerprint_layouts(
    get_layout: Callable[[Table], Layout], tables: Sequence[Table]
) -> str:
    layouts = [
        get_layout(t) for table in tables for t in (table, table.revised_by) if t
    ]
    return hashlib.sha256(json.dumps(layouts, sort_keys=True).encode()).hexdigest()


class Warehouse:
    """A snapshot of the tables under one folder, as of the latest manifest when it was opened or last written.

    If ``root`` is omitted, a new warehouse is created in the shared checkpoint folder. ``buckets`` is the bucket count
    for hash-partitioned tables; it is fixed by the first commit and defaults to the number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.make_output_folder(spark, "warehouse")
        )
        self._publishing = threading.Lock()
        manifests = [
            name
            for name in files.list_names(spark, f"{self.root}/{MANIFESTS_DIR}")
            if name.endswith(".json")
        ]
        if manifests:
            self._manifest = json.loads(
                files.read_text(spark, f"{self.root}/{MANIFESTS_DIR}/{manifests[-1]}")
            )
        else:
            buckets = buckets or min(fixed_partitions(spark), MAX_DEFAULT_BUCKETS)
            self._manifest = {
                "version": 0,
                "buckets": buckets,
                "tables": {},
                "notes": {},
            }

    def has(self, table: Table) -> bool:
        return any(
            t.name in self._manifest["tables"] for t in (table, table.revised_by) if t
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's current snapshot, unaffected by later commits. A table that was never written is empty."""
        base_df = self.scan(table, self.layout(table))
        if not (table.revised_by and self.layout(table.revised_by)):
            return base_df
        slices, revisions = merge.get_latest_revisions(
            self.read(table.revised_by), table.split_by
        )
        return merge.replace_slices(base_df, revisions, slices.select(table.split_by))

    def read_parts(self, table: Table, affected_df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``affected_df`` belong to."""
        # Collects only one row per year or hash bucket, regardless of how many rows are affected.
        selected = {
            UNPARTITIONED,
            *(
                part
                for (part,) in affected_df.select(self.part_of(table))
                .distinct()
                .collect()
            ),
        }
        return self.scan(
            table,
            {
                part: folders
                for part, folders in self.layout(table).items()
                if part in selected
            },
        )

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint that changes whenever any of these tables is written."""
        return _fingerprint_layouts(self.layout, tables)

    def note(self, name: str) -> Any:
        """Return the commit metadata value stored under ``name``, or None."""
        return self._manifest["notes"].get(name)

    def folders(self, table: Table) -> list[str]:
        """Return the locations of a table's current files, for tools that read them directly."""
        return self._locations(self.layout(table))

    def superseded_folders(self) -> list[str]:
        """List the folders no table references. They are safe to delete once no load or older reader is running."""
        tables = self._manifest["tables"]
        in_use = {
            folder.split("/part=")[0]
            for table in tables.values()
            for folder in self._locations(table["parts"])
        }
        roots = [f"{self.root}/{name}" for name in (*tables, SUPERSEDED)]
        return sorted(
            {
                f"{root}/{child}"
                for root in roots
                for child in files.list_names(self.spark, root)
            }
            - in_use
        )

    def layout(self, table: Table) -> Layout:
        return self._manifest["tables"].get(table.name, {}).get("parts", {})

    def scan(self, table: Table, layout: Layout) -> DataFrame:
        if not layout:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(*self._locations(layout))

    def part_of(self, table: Table) -> Column:
        """Return the expression that computes each row's partition value in a partitioned table."""
        value = expr(table.split_by)
        if table.hashed:
            value = pmod(xxhash64(value), lit(self._manifest["buckets"]))
        return coalesce(value.cast("string"), lit("none"))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes to multiple tables and commit them atomically if the context exits without an error."""
        base_tables = self._manifest["tables"]
        buckets = self._manifest["buckets"]
        with ThreadPoolExecutor() as pool:
            txn = Transaction(self, pool)
            yield txn
            written = {
                table.name: {"schema": table.schema, "parts": layout}
                for table, layout in txn.wait()
            }
        with self._publishing:
            self._catch_up()
            if conflicts := [
                name
                for name in written
                if self._manifest["tables"].get(name) != base_tables.get(name)
            ]:
                raise WriteConflict(
                    f"another load changed {', '.join(conflicts)} meanwhile; run this one again"
                )
            if self._manifest["buckets"] != buckets:
                raise WriteConflict(
                    "another load created the warehouse with other buckets; run this one again"
                )
            self._publish(written, txn.notes)

    def _publish(self, tables: dict[str, Any], metadata: dict[str, Any]) -> None:
        manifest = {
            **self._manifest,
            "version": self._manifest["version"] + 1,
            "tables": self._manifest["tables"] | tables,
            "notes": self._manifest["notes"] | metadata,
        }
        files.write_text_atomically(
            self.spark,
            self._manifest_file(manifest["version"]),
            json.dumps(manifest, indent=1),
        )
        self._manifest = manifest

    def _manifest_file(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS_DIR}/{version:010d}.json"

    def _catch_up(self) -> None:
        while files.exists(
            self.spark, next_path := self._manifest_file(self._manifest["version"] + 1)
        ):
            self._manifest = json.loads(files.read_text(self.spark, next_path))

    def _locations(self, layout: Layout) -> list[str]:
        # External (attached) paths are absolute. Managed paths are relative so the warehouse can be copied elsewhere.
        paths = [folder for folders in layout.values() for folder in folders]
        return [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in paths
        ]


class Transaction:
    """Uncommitted changes, at most one per table. Writes start immediately and run concurrently."""

    def __init__(self, warehouse: Warehouse, pool: Executor) -> None:
        self.notes: dict[str, Any] = {}
        self._warehouse = warehouse
        self._pool = pool
        self._staged: dict[Table, Future[Layout]] = {}

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema."""
        self._stage(table, lambda _: {})

    def attach(self, table: Table, locations: Sequence[str]) -> None:
        """Register existing files as a table's contents without copying them. They are treated as read-only."""
        folders = [
            files.qualify_path(self._warehouse.spark, location)
            for location in locations
        ]
        self._stage(table, lambda _: {UNPARTITIONED: folders} if folders else {})

    def copy(self, table: Table, source: Table) -> None:
        """Make ``table`` a shallow clone of ``source`` as it was before this transaction. Data files are shared."""
        layout = self._warehouse.layout(source)
        self._stage(table, lambda _: layout)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._stage(table, lambda _: self._write(table, df))

    def append(self, table: Table, df: DataFrame, merge_every: int = 32) -> None:
        """Append rows, with tiered compaction.

        Every ``merge_every`` folders at one level are compacted into a single folder at the next, which keeps the
        folder count low even after years of streaming appends.
        """

        def append_and_compact(layout: Layout) -> Layout:
            folders, to_compact, level = layout.get(UNPARTITIONED, []), [], 0
            while len(
                at_level := [path for path in folders if path.endswith(f"-{level}")]
            ) + 1 >= max(2, merge_every):
                to_compact, level = to_compact + at_level, level + 1
            existing_df = self._warehouse.scan(
                table, {UNPARTITIONED: to_compact} if to_compact else {}
            )
            added = self._write(table, existing_df.union(table.conform(df)), level)
            retained = {
                part: [path for path in paths if path not in to_compact]
                for part, paths in layout.items()
            }
            return {
                part: retained.get(part, []) + added.get(part, [])
                for part in retained | added
            }

        self._stage(table, append_and_compact)

    def upsert(self, table: Table, df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Insert new keys and update existing ones, preserving their ``keep`` columns. No rows are deleted."""
        df = table.conform(df)
        affected_df = df.withColumn("cleared", lit(False))
        self._rewrite(
            table,
            affected_df,
            lambda existing_df: merge.upsert(existing_df, df, table.key, keep),
        )

    def add_to(self, table: Table, df: DataFrame) -> None:
        """Increment each key's stored totals by the values in ``df``, which may contain duplicate keys."""
        df = table.conform(df)
        sums = [
            F.sum(column).alias(column)
            for column in table.columns
            if column not in table.key
        ]
        affected_df = df.withColumn("cleared", lit(False))
        self._rewrite(
            table,
            affected_df,
            lambda existing_df: existing_df.union(df).groupBy(*table.key).agg(*sums),
        )

    def replace_slices(self, table: Table, df: DataFrame, slices: DataFrame) -> None:
        """Delete the rows whose ``split_by`` value is in ``slices``, and insert ``df``."""
        df, slices = table.conform(df), slices.select(table.split_by)
        # Unless the table is hash-partitioned, a slice is a whole partition, so its existing rows need not be read.
        affected_df = slices.withColumn("cleared", lit(not table.hashed)).union(
            df.select(table.split_by, lit(False))
        )
        self._rewrite(
            table,
            affected_df,
            lambda existing_df: merge.replace_slices(existing_df, df, slices),
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        if table not in self._staged:
            return self._warehouse.read(table)
        return self._warehouse.scan(table, self._layout(table))

    def stamp(self, *tables: Table) -> str:
        """Return the fingerprint that ``Warehouse.stamp`` will produce after this transaction commits."""
        return _fingerprint_layouts(self._layout, tables)

    def wait(self) -> list[tuple[Table, Layout]]:
        """Wait for all staged writes and return their layouts, re-raising any write failure."""
        return [(table, future.result()) for table, future in self._staged.items()]

    def _layout(self, table: Table) -> Layout:
        return (
            self._staged[table].result()
            if table in self._staged
            else self._warehouse.layout(table)
        )

    def _stage(self, table: Table, update_fn: Callable[[Layout], Layout]) -> None:
        if table in self._staged:
            raise ValueError(f"{table.name} is already changed in this transaction")
        run_in_job_group = inheritable_thread_target(self._warehouse.spark)(update_fn)
        self._staged[table] = self._pool.submit(
            run_in_job_group, self._warehouse.layout(table)
        )

    def _rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn`` to the partitions that the rows of ``affected_df`` belong to, without reading the others.

        A partition is treated as empty if any row of ``affected_df`` marks it as ``cleared``.
        """

        def rewrite_partitions(layout: Layout) -> Layout:
            retained, to_merge = {}, layout
            if layout and UNPARTITIONED not in layout:
                # Collects only one row per year or hash bucket, regardless of how many rows are affected.
                cleared = dict(
                    affected_df.groupBy(self._warehouse.part_of(table))
                    .agg(bool_or("cleared"))
                    .collect()
                )
                if not cleared:
                    return layout
                retained = {
                    part: folders
                    for part, folders in layout.items()
                    if part not in cleared
                }
                to_merge = {
                    part: folders
                    for part, folders in layout.items()
                    if part in cleared and not cleared[part]
                }
            return retained | self._write(
                table, merge_fn(self._warehouse.scan(table, to_merge))
            )

        self._stage(table, rewrite_partitions)

    def _write(self, table: Table, df: DataFrame, compaction_level: int = 0) -> Layout:
        folder = f"{table.name}/{uuid.uuid4().hex}-{compaction_level}"
        location = f"{self._warehouse.root}/{folder}"
        df = table.conform(df)
        if table.split_by is None:
            df.write.parquet(location)
            return {UNPARTITIONED: [folder]}
        # Rebalancing coalesces small partitions into few files and splits skewed partitions across tasks.
        partitioned_df = df.withColumn("part", self._warehouse.part_of(table)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(location, partitionBy="part")
        names = [
            name
            for name in files.list_names(self._warehouse.spark, location)
            if name.startswith("part=")
        ]
        return {name.removeprefix("part="): [f"{folder}/{name}"] for name in names}
