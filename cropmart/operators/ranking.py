"""Top-k, consecutive row numbering and medians that avoid a window over an unbounded group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from cropmart.storage.scratch import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only each partition's local top rows are merged."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so a skewed group receives at most ``limit`` rows from each task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1, in parallel. ``order_by`` should have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of the preceding
    partitions. The sorted rows are materialized first, so both steps see the same partitions even after a retry.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted",
    )
    # One row per shuffle partition, which keeps both the global window and the broadcast small.
    stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_size"), F.max("_id").alias("_last")
    )
    offsets = stats.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - col("_last")).alias("_shift"),
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        (col("_id") + col("_shift")).alias(output_col), *df.columns
    )


def get_median_rows(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each group's ``size`` and two middle rows, as the structs ``lower`` and ``upper``, for an exact median.

    For odd-sized groups, both are the same row. A skewed group can span multiple range partitions, whereas
    ``percentile`` would hold all its values in a single task's memory.
    """
    numbered = number_rows(df, [*keys, *order_by], "_place")
    stats = numbered.groupBy(*keys).agg(
        count("*").alias("size"), F.min("_place").alias("_first")
    )
    midpoints = stats.selectExpr(
        "size",
        "explode(array(_first + (size - 1) div 2, _first + size div 2)) AS _place",
    )
    median_rows = numbered.join(midpoints, "_place")
    row_struct = struct(*df.columns)
    return median_rows.groupBy(*keys, "size").agg(
        min_by(row_struct, "_place").alias("lower"),
        max_by(row_struct, "_place").alias("upper"),
    )
