"""Match many LIKE patterns against many names using an n-gram index instead of a cross join.

A name can only match a pattern if it contains all of the pattern's literal n-grams. Each pattern is anchored on its
rarest n-gram among the names, an equi-join on that n-gram finds all candidates, and LIKE filters them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cropmart.functions.names import matches_pattern, fold_case
from cropmart.operators.joins import join_lookup, repartition_small_scan
from cropmart.session import fixed_partitions
from cropmart.storage.scratch import materialize

# N-gram lengths used to index names. The empty n-gram handles wildcard-only patterns.
NGRAM_LENGTHS = (0, 1, 2, 4, 8)
# Indexing is not worth the overhead for this many names or fewer, such as a list of crops.
FEW_NAMES_THRESHOLD = 64


def _extract_ngrams(text: Column, length: Column) -> Column:
    last_start = F.length(text) - length + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start)).otherwise(array())
    return array_distinct(transform(starts, lambda start: text.substr(start, length)))


def _explode_name_ngrams(names: DataFrame, name_col: str) -> DataFrame:
    exploded = names.withColumn("_folded", fold_case(col(name_col))).withColumn(
        "_length", explode(lit(list(NGRAM_LENGTHS)))
    )
    return exploded.select(
        *names.columns,
        explode(_extract_ngrams(col("_folded"), col("_length"))).alias("_piece"),
    )


def _explode_pattern_ngrams(patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Explode each pattern into n-grams of the longest indexed length that its literal text allows."""
    literals = split(pattern_col, r"[%_\\]")
    max_literal_length = array_max(
        transform(literals, lambda literal: F.length(literal))
    )
    ngram_length = array_max(
        F.filter(lit(list(NGRAM_LENGTHS)), lambda length: length <= max_literal_length)
    )
    exploded = patterns.select(
        pattern_col, ngram_length.alias("_length"), explode(literals).alias("_literal")
    )
    return exploded.select(
        pattern_col,
        explode(_extract_ngrams(col("_literal"), col("_length"))).alias("_piece"),
    )


def match_patterns(
    patterns: DataFrame,
    pattern_col: str,
    names: DataFrame,
    name_col: str,
    few_names_threshold: int = FEW_NAMES_THRESHOLD,
    names_per_salt: int = 1_000,
) -> DataFrame:
    """Join each distinct pattern (see ``search_pattern``) to every row of ``names`` whose ``name_col`` matches it."""
    patterns = patterns.select(pattern_col).distinct()
    if names.limit(few_names_threshold + 1).count() <= few_names_threshold:
        all_names = names.select(collect_list(struct(*names.columns))).scalar()
        matches = F.filter(
            "_names", lambda row: matches_pattern(row[name_col], col(pattern_col))
        )
        return patterns.withColumn("_names", all_names).select(
            pattern_col, inline(matches)
        )

    # Spark estimates the n-grams' size from the much smaller names table. The merge hints prevent a broadcast.
    postings = _explode_name_ngrams(repartition_small_scan(names), name_col)
    ngram_counts = (
        postings.groupBy("_piece").agg(count("*").alias("_names")).hint("merge")
    )
    ngrams = join_lookup(
        _explode_pattern_ngrams(patterns, pattern_col), ngram_counts, ["_piece"], "left"
    )
    rarest = expr("min(struct(coalesce(_names, 0) AS _names, _piece)) AS _rarest")
    salts = f"greatest(ceil(_rarest._names / {names_per_salt}), 1) AS _salts"
    anchors = materialize(
        ngrams.groupBy(pattern_col)
        .agg(rarest)
        .selectExpr(pattern_col, "_rarest._piece", salts),
        "anchors",
    )

    # Every name contains the empty n-gram and most contain common letters, so salt these hot keys across tasks.
    anchor_postings = join_lookup(
        postings, anchors.select("_piece", "_salts").distinct(), ["_piece"]
    )
    salted = anchor_postings.withColumn(
        "_salt", pmod(xxhash64(*names.columns), "_salts")
    )
    replicas = anchors.withColumn("_salt", expr("explode(sequence(0, _salts - 1))"))
    num_partitions = fixed_partitions(names.sparkSession)
    keys = ["_piece", "_salt"]
    candidates = (
        salted.repartition(num_partitions, *keys)
        .hint("merge")
        .join(replicas.repartition(num_partitions, *keys), keys)
    )
    return candidates.filter(matches_pattern(col(name_col), col(pattern_col))).select(
        pattern_col, *names.columns
    )
