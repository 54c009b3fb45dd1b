"""Shared streaming utilities: a file source, an exactly-once sink and reversible finalisation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropmart.session import fixed_partitions, overridden
from cropmart.storage import files
from cropmart.storage.scratch import materialize, scratch_scope
from cropmart.storage.warehouse import Transaction, Warehouse
from cropmart.tables import Table

BatchStep = Callable[[Transaction, DataFrame], None]


class CheckpointMismatch(RuntimeError):
    """A stream's checkpoint does not match its committed results, so replayed batches cannot be detected."""


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, oldest first. Files are not skipped because of age."""
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing_dir)


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: BatchStep,
    output_mode: str = "append",
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` in one transaction per micro-batch, recording progress in the warehouse.

    Spark replays a batch if the query stopped before checkpointing it. The query ID and batch ID are committed
    atomically with the batch's changes, so replays are idempotent, and a lost or rolled-back checkpoint raises
    ``CheckpointMismatch``. With a trigger interval in ``every`` (such as ``"1 minute"``) the query keeps running;
    without one, it processes the available data and stops.

    The batch is transformed by ``prepare``, if given, then materialised so ``process_batch`` can read it repeatedly.
    """
    spark = warehouse.spark
    checkpoint = f"{warehouse.root}/_streams/{name}"
    batch_id_key = f"{name}_batch"
    query_id_key = f"{name}_query"

    def read_query_id() -> str | None:
        metadata_path = f"{checkpoint}/metadata"
        return (
            json.loads(files.read_text(spark, metadata_path))["id"]
            if files.exists(spark, metadata_path)
            else None
        )

    if (last_batch_id := warehouse.note(batch_id_key)) is not None:
        is_same_query = warehouse.note(query_id_key) in (None, read_query_id())
        if not (
            is_same_query
            and files.exists(spark, f"{checkpoint}/offsets/{last_batch_id}")
        ):
            raise CheckpointMismatch(
                f"{name} has committed batch {last_batch_id}, which the checkpoint at {checkpoint} does not know"
            )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialising runs the stateful operators once, which is required even for a replayed batch.
            materialized_df = materialize(
                prepare(batch_df) if prepare else batch_df, name, spark
            )
            last_committed_id = warehouse.note(batch_id_key)
            if last_committed_id is None or batch_id > last_committed_id:
                with warehouse.transaction() as txn:
                    process_batch(txn, materialized_df)
                    txn.notes |= {batch_id_key: batch_id, query_id_key: read_query_id()}

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query's configuration is fixed at start, and every batch commits every state partition.
    with overridden(spark, {"spark.sql.shuffle.partitions": fixed_partitions(spark)}):
        return writer.start(checkpointLocation=checkpoint)


@dataclass(frozen=True)
class ProvisionalFinalizer:
    """Finalises a stream's ``tables`` as if its input had ended, with snapshots to restore if more data arrives."""

    warehouse: Warehouse
    name: str
    tables: Sequence[Table]

    @property
    def _note(self) -> str:
        return f"{self.name}_ended"

    def _pairs(self) -> list[tuple[Table, Table]]:
        return [
            (table, replace(table, name=f"{table.name}_before_ending"))
            for table in self.tables
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        self.withdraw()
        with scratch_scope(self.warehouse.spark), self.warehouse.transaction() as txn:
            for table, snapshot in self._pairs():
                txn.copy(snapshot, table)
            txn.notes[self._note] = True
            yield txn

    def withdraw(self) -> None:
        if self.warehouse.note(self._note):
            with self.warehouse.transaction() as txn:
                for table, snapshot in self._pairs():
                    txn.copy(table, snapshot)
                    txn.create(snapshot)
                txn.notes[self._note] = False
