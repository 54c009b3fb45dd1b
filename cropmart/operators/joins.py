"""Join helpers for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from cropmart.session import fixed_partitions


def with_runtime_stats(df: DataFrame) -> DataFrame:
    """Give adaptive query execution (AQE) runtime statistics for a join side that is usually, but not always, small.

    Spark has no size statistics for an aggregate that feeds a join directly, and cannot split skewed partitions
    against it. The rebalance adds a stage that AQE can measure: it broadcasts the side if it is under the broadcast
    threshold, and otherwise runs a shuffle join whose skewed partitions it can split.
    """
    return df.hint("rebalance")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``, letting AQE pick the strategy (see ``with_runtime_stats``)."""
    return df.join(with_runtime_stats(lookup), list(keys), how)


def join_low_cardinality(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_lookup`` on low-cardinality integer keys, such as crops or years, where every value is hot.

    In a shuffle join, Spark would keep each key in one task to reuse the partitioning for a downstream aggregation on
    that key. A redundant hash join key prevents that reuse, which lets Spark split the skewed partitions.
    """
    df, lookup = (
        side.withColumn("_hash", F.hash(*(col(key).cast("bigint") for key in keys)))
        for side in (df, lookup)
    )
    return join_lookup(df, lookup, [*keys, "_hash"], how).drop("_hash")


def join_salted(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    id_col: str,
    rows_per_salt: int = 1_000,
) -> DataFrame:
    """Run a salted inner join, for hot keys whose rows each have a high fan-out or processing cost.

    AQE detects skew from a join's input size in bytes, so it misses such keys. Each hot key gets one salt value per
    ``rows_per_salt`` rows of ``df``, and rows of ``other`` are replicated only for hot keys.
    """
    hot_keys = (
        df.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
    )
    salts = expr("coalesce(_salts, 1)")
    salted = join_lookup(df, hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(id_col), salts)
    )
    replicas = join_lookup(other, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salts - 1))
    )
    salted_keys = [*keys, "_salt"]
    # An explicit partition count stops AQE from coalescing a small input that produces a large output.
    num_partitions = fixed_partitions(df.sparkSession)
    left, right = (
        side.drop("_salts").repartition(num_partitions, *salted_keys)
        for side in (salted, replicas)
    )
    return left.join(right, salted_keys).drop("_salt")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than cores to parallelize expensive per-row work. Leave others unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(df.inputFiles()) < cores else df
