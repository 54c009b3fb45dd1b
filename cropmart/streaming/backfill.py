"""Backfill a streaming job from a stored table, processing only new rows on subsequent runs."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, unix_micros, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cropmart.operators.joins import repartition_small_scan
from cropmart.storage import files
from cropmart.storage.inputs import InputFolder, TableSource
from cropmart.storage.warehouse import Warehouse
from cropmart.streaming.runtime import read_landing
from cropmart.tables import Table

DELIVERIES = 3
DELIVERY_BYTES = 64 << 30

_RECEIPT = "_receipt.json"


class InputChanged(RuntimeError):
    """Raised when changes to previously ingested input are not append-only. None of the changes are loaded."""


class Backlog:
    """The rows of a stored table that ``job`` has not ingested, in at least ``deliveries`` batches of bounded size.

    An input folder is streamed in place if it has enough files and needs no ordering. Any other table is split into
    batches that are staged in the warehouse and moved to the landing folder one at a time. Batches are
    range-partitioned on the timestamp column ``order_col`` if given, and hash-partitioned otherwise.

    Each run records its ingested files in a manifest, so the next run reads only new files. If ingested files were
    rewritten, new rows are found by diffing. ``InputChanged`` is raised if a diff is not possible, if ingested rows
    are missing, or if new rows precede ingested ones in ``order_col``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        source: TableSource,
        table: Table,
        deliveries: int = DELIVERIES,
        order_col: str | None = None,
    ) -> None:
        self._spark = warehouse.spark
        self._table = table
        self._ordered_by = order_col
        self._home = f"{warehouse.root}/_backfill/{job}/{table.name}"
        self._takes, self._landed = f"{self._home}/takes", f"{self._home}/landed"
        revisions = (
            source.folders(table.revised_by)
            if table.revised_by and source.has(table.revised_by)
            else []
        )
        locations = source.folders(table) + revisions
        df = source.read(table)
        current_files = files.list_data_files(self._spark, locations)

        skip_staging = (
            isinstance(source, InputFolder)
            and not order_col
            and len(current_files) >= max(deliveries, 2)
        )
        seen_files, in_place_dir = self._last_receipt() or (
            {},
            files.qualify_path(self._spark, *locations) if skip_staging else None,
        )
        append_only = (
            seen_files is not None and seen_files.items() <= current_files.items()
        )
        new_files = {
            path: size
            for path, (size, _) in current_files.items()
            if not append_only or path not in seen_files
        }
        deliveries = max(
            deliveries, math.ceil(sum(new_files.values()) / DELIVERY_BYTES)
        )

        if in_place_dir and not append_only:
            raise InputChanged(
                f"files of {in_place_dir} that {job} has read were changed or are not given"
            )
        if current_files != seen_files or not current_files:
            with self._new_take(
                {"files": current_files, "in_place": in_place_dir}
            ) as temp_dir:
                if append_only and new_files and not (in_place_dir or revisions):
                    self._cut(
                        self._spark.read.schema(table.schema).parquet(*new_files),
                        temp_dir,
                        deliveries,
                    )
                elif not in_place_dir:
                    self._cut(self._not_taken(df), temp_dir, deliveries)

        batch_bytes = math.ceil(sum(new_files.values()) / deliveries) or DELIVERY_BYTES
        self.stream = read_landing(
            self._spark,
            in_place_dir or self._landed,
            table,
            batch_bytes if in_place_dir else None,
        )

    def _last_receipt(self) -> tuple[dict | None, str | None] | None:
        """Return the ingested files (None if rows landed without a manifest) and any folder streamed in place."""
        if runs := files.list_names(self._spark, self._takes):
            manifest = json.loads(
                files.read_text(self._spark, f"{self._takes}/{runs[-1]}/{_RECEIPT}")
            )
            return manifest["files"], manifest["in_place"]
        return (None, None) if files.list_names(self._spark, self._landed) else None

    @contextmanager
    def _new_take(self, manifest: dict) -> Iterator[str]:
        """Yield a temporary folder for this run's batches, then stage them atomically with their manifest."""
        temp_dir = f"{files.make_unique_folder(self._spark, self._home, 'draft')}/rows"
        yield temp_dir
        files.write_text_atomically(
            self._spark, f"{temp_dir}/{_RECEIPT}", json.dumps(manifest)
        )
        for folder in (self._takes, self._landed):
            files.make_folder(self._spark, folder)
        files.move(
            self._spark,
            temp_dir,
            f"{self._takes}/{len(files.list_names(self._spark, self._takes)):06d}",
        )

    def taken(self) -> DataFrame:
        """Return all rows staged so far, including those already moved to the landing folder."""
        folders = [
            folder
            for folder in (self._takes, self._landed)
            if files.exists(self._spark, folder)
        ]
        return self._spark.read.schema(self._table.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def land_next(self) -> bool:
        """Move the next staged batch, if any, to the landing folder and return whether more are pending."""
        pending = sorted(
            (run, int(name.removeprefix("delivery=")))
            for run in files.list_names(self._spark, self._takes)
            for name in files.list_names(self._spark, f"{self._takes}/{run}")
            if name.startswith("delivery=")
        )
        for run, batch_id in pending[:1]:
            files.move(
                self._spark,
                f"{self._takes}/{run}/delivery={batch_id}",
                f"{self._landed}/{run}-{batch_id}",
            )
        return len(pending) > 1

    def _not_taken(self, df: DataFrame) -> DataFrame:
        if not self.taken().exceptAll(df).isEmpty():
            raise InputChanged(
                f"rows of {self._table.name} that the stream has taken were changed or removed"
            )
        return df.exceptAll(self.taken())

    def _cut(self, df: DataFrame, folder: str, deliveries: int) -> None:
        if not self._ordered_by:
            batch_id = pmod(xxhash64(*df.columns), lit(deliveries))
        else:
            ts_micros = unix_micros(self._ordered_by)
            ingested = self.taken()
            if (
                ingested.inputFiles()
                and not df.filter(
                    ts_micros < ingested.agg(F.max(ts_micros)).first()[0]
                ).isEmpty()
            ):
                raise InputChanged(
                    f"added rows of {self._table.name} come before taken ones in {self._ordered_by}"
                )
            batch_id = _assign_delivery_by_time(df, ts_micros, deliveries)
        repartition_small_scan(df).withColumn("delivery", batch_id).write.parquet(
            folder, partitionBy="delivery"
        )


def _assign_delivery_by_time(
    df: DataFrame, ts_micros: Column, deliveries: int
) -> Column:
    quantiles = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        df.select(ts_micros.alias("instant")).approxQuantile(
            "instant", quantiles, 0.03 / deliveries
        )
        if quantiles
        else []
    )
    cases = [
        when(ts_micros > int(bound), batch_id)
        for batch_id, bound in enumerate(bounds, start=1)
    ]
    return coalesce(*reversed(cases), lit(0))


def backfill(start_query: Callable[..., StreamingQuery], *backlogs: Backlog) -> None:
    """Call ``start_query`` with the backlogs' streams after each batch lands, and wait for the query to terminate.

    The job therefore stops after every batch and resumes from its checkpoint.
    """
    pending = backlogs
    while pending:
        pending = [backlog for backlog in pending if backlog.land_next()]
        start_query(*(backlog.stream for backlog in backlogs)).awaitTermination()
