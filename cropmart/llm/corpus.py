"""Corpus table definitions, the word tokenization pattern and the document key.

Operator results identify a document by the composite key of ``doc_id`` and ``text_hash``. This key distinguishes rows
even when an id is null or duplicated, so results do not need to include the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from cropmart.operators.joins import join_lookup
from cropmart.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
FILES = Table(
    "files",
    {"doc_id": "bigint", "repo": "string", "path": "string", "text": "string"},
    key=("doc_id",),
)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def doc_key_columns() -> list[Column]:
    """Return the expressions that derive ``DOC_KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def with_quality_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality``: 1 for clean, 0 for low quality, and null where labels are missing, null or conflicting."""
    consensus_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
    )
    return join_lookup(df, consensus_labels, ["doc_id"], "left")
