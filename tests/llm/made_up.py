"""Synthetic documents for the corpus tests: random-syllable prose, junk text and edge cases typical of web crawls."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropmart.llm.corpus import DOCUMENTS
from tests.support import frame

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vão".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row tie copy text_hash words lines hashes start fingerprint root kept quality score features stratum n_words "
    "item item_id digest payload size host rule verdict part match directory found others n_tokens token_ids a.b"
).split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(
        "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)
    )


def junk(draw: random.Random, words: int) -> str:
    return " ".join(
        word + draw.choice(["###", "$$$", " |"]) for word in prose(draw, words).split()
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long text, duplicate rows, and null or reused IDs."""
    rng = random.Random(0)
    duplicate_row = (905, prose(rng, 40), "en", "web", 1)
    return [
        (900, None, None, None, None),
        (901, "", "", "", 0),
        (902, " \t\n\x0b\x0c\r", "en", None, -5),
        (903, prose(rng, 70_000), None, "web", 2**40),
        (904, "x" * 300_000, "en", "web", 1),
        duplicate_row,
        duplicate_row,
        (906, prose(rng, 30), "en", "web", 1),
        (906, "Two Words", "en", "web", 1),
        (None, prose(rng, 30), "en", "web", 1),
        (None, None, None, None, None),
        (907, "ÉCOLE İstanbul 🌧\u00a0雨\u2028\x00 a\x1cb \u2581 </s>", "en", "web", 1),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(frame(spark, DOCUMENTS, rows))
