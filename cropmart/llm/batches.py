"""Arrow batching utilities that keep per-task memory usage bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

Batches = Iterable[pa.RecordBatch]
PARTIAL_SUMS_SCHEMA = "sums array<double>"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 8 << 20) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already has a limit configured.

    Spark's default is eight times as large, and several copies of each batch are held off-heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which ``column`` holds at most ``max_bytes``, plus the row that exceeds the limit."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the integer column ``key``."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_partial_sums_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Wrap one task's partial sums in a single-row batch for ``reduce_partial_sums``."""
    return pa.record_batch(
        {
            "sums": pa.ListArray.from_arrays(
                [0, vector.size], vector.ravel().astype(np.float64)
            )
        }
    )


def reduce_partial_sums(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``PARTIAL_SUMS_SCHEMA`` rows element-wise in Spark and collect the result as an array of fixed ``shape``."""
    position_sums = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[position_sums["pos"].to_numpy()] = position_sums["total"].to_numpy()
    return total
