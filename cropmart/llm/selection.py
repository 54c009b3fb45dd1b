"""Filter documents by key without shuffling their text.

The keys are joined to a narrow table of each row's document key and position in its Parquet file. The selected
positions are aggregated into bitmaps with one bit per document, which then filter the full rows map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    count,
    floor,
    struct,
)

from cropmart.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns
from cropmart.storage.scratch import materialize

# The fixed size of Spark's bitmaps.
BITMAP_BYTES = 4_096
BITMAP_ROWS = 8 * BITMAP_BYTES
# Covers up to two billion documents. Above this limit, the bitmap join falls back to a shuffle.
MAX_BROADCAST_BYTES = 256 << 20

_BLOCK_KEY = ["file", "block"]


def exclude_documents(docs: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``rejected_keys``, keeping all columns."""
    return _filter_rows(
        docs,
        lambda positions: positions.join(
            _materialize_distinct_keys(rejected_keys), "key", "left_anti"
        ),
    )


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the first row of ``docs`` in storage order for each key in ``selected_keys``, keeping all columns."""

    def select_first_positions(positions: DataFrame) -> DataFrame:
        first_positions = positions.groupBy("key").agg(
            F.min(struct(*_BLOCK_KEY, "bit")).alias("first")
        )
        return first_positions.join(
            _materialize_distinct_keys(selected_keys), "key", "left_semi"
        ).select("first.*")

    return _filter_rows(docs, select_first_positions)


def _materialize_distinct_keys(df: DataFrame) -> DataFrame:
    return materialize(
        df.select(struct(*DOC_KEY_COLUMNS).alias("key")).distinct(), "keys"
    )


def _with_row_positions(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and file position, nesting the original columns in a struct to avoid name clashes."""
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        struct(*doc_key_columns()).alias("key"),
        metadata["file_path"].alias("file"),
        floor(metadata["row_index"] / BITMAP_ROWS).alias("block"),
        (metadata["row_index"] % BITMAP_ROWS).alias("bit"),
        struct("*").alias("row"),
    )


def _filter_rows(
    docs: DataFrame, select_positions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` by position, materializing it first if it is not read from Parquet or rows share a position."""
    try:
        rows = _with_row_positions(docs)
    except AnalysisException:
        rows = _with_row_positions(materialize(docs, "documents"))
    positions = materialize(rows.drop("row"), "places")
    bitmap = bitmap_construct_agg("bit")
    if (
        positions.groupBy(*_BLOCK_KEY)
        .agg((bitmap_count(bitmap) < count("*")).alias("shared"))
        .filter("shared")
        .head()
    ):
        return _filter_rows(materialize(docs, "documents"), select_positions)

    bitmaps = materialize(
        select_positions(positions).groupBy(*_BLOCK_KEY).agg(bitmap.alias("bitmap")),
        "bitmaps",
    )
    join_strategy = (
        "broadcast"
        if bitmaps.count() * BITMAP_BYTES <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    bitmap_byte_sql = "int(conv(hex(substring(bitmap, bit div 8 + 1, 1)), 16, 10))"
    return (
        rows.join(bitmaps.hint(join_strategy), _BLOCK_KEY)
        .filter(f"bit_get({bitmap_byte_sql}, bit % 8) = 1")
        .select("row.*")
    )
