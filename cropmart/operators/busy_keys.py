"""Skew handling: isolate a table's hot keys so that each remaining key can safely be sorted in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cropmart.operators.merge import union_all

BUCKETS = 16_384
TASK_ROWS = 2_000_000
HOT_KEY_SHARE = 0.01

Step = Callable[[DataFrame], DataFrame]


def transform_by_key_size(
    df: DataFrame, keys: Sequence[str], id_col: str, normal_fn: Step, hot_fn: Step
) -> DataFrame:
    """Apply one of two equivalent transforms to each key, depending on whether it is hot, and union the results.

    A key is hot if its hash bucket exceeds ``HOT_KEY_SHARE`` of the rows or half of ``TASK_ROWS``. ``hot_fn`` receives
    the hot keys' rows partitioned by ``id_col``, and ``normal_fn`` receives the rest partitioned by key. The partition
    count scales with the table size to avoid spills when sorting or grouping. ``df`` is read up to three times.
    """
    bucket = pmod(xxhash64(*keys), lit(BUCKETS))
    # Collects only one row per bucket, regardless of key cardinality.
    sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    cores = df.sparkSession.sparkContext.defaultParallelism
    hot_buckets = {
        index: size
        for index, size in sizes.items()
        if size > min(total * HOT_KEY_SHARE, TASK_ROWS / 2)
    }
    is_hot = bucket.isin(list(hot_buckets))
    hot_row_count = sum(hot_buckets.values())

    def get_num_partitions(row_count: int) -> int:
        return cores * max(1, math.ceil(row_count / (cores * TASK_ROWS)))

    results = []
    if hot_row_count < total or not total:
        results.append(
            normal_fn(
                df.filter(~is_hot).repartition(
                    get_num_partitions(total - hot_row_count), *keys
                )
            )
        )
    if hot_row_count:
        results.append(
            hot_fn(
                df.filter(is_hot).repartition(get_num_partitions(hot_row_count), id_col)
            )
        )
    return union_all(results)
