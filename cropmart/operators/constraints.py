"""Not-null, unique and foreign key checks. Parquet enforces no constraints, so each check returns the violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, when


def find_rows_with_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, listing those columns in ``missing_columns``."""
    missing = array_compact(
        array(*(when(col(column).isNull(), column) for column in required))
    )
    return df.filter(
        " OR ".join(f"{column} IS NULL" for column in required)
    ).withColumn("missing_columns", missing)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return key_counts.filter(col("occurrences") > 1)


def find_orphan_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values with no match in ``dimension``, including null, each with its ``row_count``."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.join(dimension, key, "left_anti")
