"""Benchmark decontamination: find exact and near matches of benchmark items, using only built-in Spark functions.

1. Compute a 64-bit SimHash of the shingles in each item-sized sliding window, at every position of every document.
2. Use multi-index hashing to find every item fingerprint within a Hamming radius (Norouzi et al., 2012). Fingerprints
   are split into four blocks. If two differ in at most r bits, some block differs in at most r // 4, so items are
   indexed under every block value within that distance of their own, and each window needs four equality lookups.
3. Verify each candidate against the actual words.

Items of similar length share a window size, which limits the number of sizes for any benchmark, and each item is
indexed by all its windows of that size. Edits or truncation can move such a fingerprint outside the radius. However,
a passage that retains enough of an item's weight can have only a few gaps, so it contains an intact run of a known
length. Each item is therefore also indexed by shorter *anchor* windows, spaced so that every such run contains one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cropmart.functions.binding import let
from cropmart.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns, text_or_empty
from cropmart.llm.sliding_simhash import MAX_WINDOW, window_fingerprints
from cropmart.operators.joins import join_lookup
from cropmart.storage.scratch import materialize

NUM_BLOCKS = 4
BLOCK_BITS = 64 // NUM_BLOCKS
ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}\p{M}]+"
INDEX_ROW_BYTES = 80


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the size budget for each broadcast chunk of the benchmark."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0 and min_similarity in (0, 1]"
            )


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(ALPHANUMERIC_PATTERN), 0)


def _map_shingles(words_col: str, shingle_size: int, sql_template: str) -> Column:
    """Apply ``sql_template``, a SQL call with a placeholder for its arguments, to the words of each shingle."""
    call = sql_template.format(
        ", ".join(f"{words_col}[at + {offset}]" for offset in range(shingle_size))
    )
    last_start = f"size({words_col}) - {shingle_size}"
    return expr(
        f"if({last_start} < 0, array(), transform(sequence(0, {last_start}), at -> {call}))"
    )


def _shingle_hashes(words_col: str, shingle_size: int) -> Column:
    return _map_shingles(words_col, shingle_size, "xxhash64({})")


def _shingles(words_col: str, shingle_size: int) -> Column:
    return _map_shingles(words_col, shingle_size, "concat_ws(' ', {})")


def choose_window_sizes(lengths: Iterable[int], coverage: float) -> list[int]:
    """Return the fewest window sizes such that every item has one that fits in it and spans ``coverage`` of it."""
    sizes: list[int] = []
    for length in sorted(lengths):
        if not sizes or sizes[-1] < min(coverage * length, MAX_WINDOW):
            sizes.append(min(length, MAX_WINDOW))
    return sizes


def choose_anchor_sizes(limits: Iterable[int], sizes: Iterable[int]) -> list[int]:
    """Extend ``sizes`` minimally so that each of ``limits`` has a size in the range ``(limit / 3, limit]``.

    Added sizes are odd, since tied SimHash votes would skew the fingerprints towards fewer block values.
    """
    selected = set(sizes)
    for limit in sorted(limits):
        if not any(size <= limit < 3 * size for size in selected):
            selected.add(limit - 1 | 1)
    return sorted(selected)


def _total_weight(tiers: Column) -> Column:
    return aggregate(
        tiers, lit(0.0), lambda total, tier: total + tier.weight * F.size(tier.shingles)
    )


def _prefix_filter_shingles(tiers: Column, config: MatchConfig) -> Column:
    """Return an item's highest-weight shingles. Every match has one, as the rest cannot reach the threshold alone."""
    min_weight = _total_weight(tiers) * (config.min_similarity - 1e-9)
    return flatten(
        F.filter(
            tiers, lambda _, i: _total_weight(F.slice(tiers, 1, i + 1)) >= min_weight
        ).shingles
    )


def _min_matching_run_length(
    length: Column, tiers: Column, config: MatchConfig
) -> Column:
    """Return how many consecutive item shingles a passage must contain if it reaches ``min_similarity``.

    The worst case matches only the highest-weight shingles. Each gap between two runs loses the shingles that span it.
    """

    def accumulate_tier(acc: Column, tier: Column) -> Column:
        num_taken = least(
            F.size(tier.shingles),
            greatest(ceil(acc.missing / tier.weight - 1e-9), lit(0)),
        )
        return struct(
            (acc.missing - num_taken * tier.weight).alias("missing"),
            (acc.kept + num_taken).alias("kept"),
        )

    initial = struct(
        (_total_weight(tiers) * config.min_similarity).alias("missing"),
        lit(0).cast("long").alias("kept"),
    )
    min_shingles = aggregate(
        reverse(tiers), initial, accumulate_tier, lambda acc: acc.kept
    )
    max_gaps = floor((length - min_shingles) / max(config.shingle_words - 1, 1))
    return greatest(ceil(min_shingles / (max_gaps + 1)), lit(1))


def _build_weighted_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Return each distinct item with its words and its distinct shingles, grouped by inverse item frequency."""
    items = (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size("words") >= shingle_size)
        .distinct()
        .withColumn("item", xxhash64(col("item_id").isNull(), "item_id", "words"))
    )
    shingle = explode(array_distinct(_shingles("words", shingle_size))).alias("shingle")
    shingles = items.select("item", xxhash64("words").alias("wording"), shingle)
    weights = shingles.groupBy("shingle").agg(
        (1 / count_distinct("wording")).alias("weight")
    )
    tiers = (
        join_lookup(shingles, weights, ["shingle"])
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("tiers"))
    )
    return items.join(tiers, "item").withColumn(
        "length", F.size("words") - shingle_size + 1
    )


def _explode_block_keys(windows: DataFrame) -> DataFrame:
    """Return one row per fingerprint block, with a join ``key`` packing the window size, block index and block bits."""
    bits = f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    blocks = windows.withColumn("block", explode(lit(list(range(NUM_BLOCKS)))))
    return blocks.withColumn(
        "key",
        expr(f"shiftleft(window_size * {NUM_BLOCKS} + block, {BLOCK_BITS}) | ({bits})"),
    )


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every XOR mask by which the closest block of two fingerprints within ``radius`` can differ."""
    combinations_by_count = (
        combinations(range(BLOCK_BITS), count)
        for count in range(radius // NUM_BLOCKS + 1)
    )
    return [
        sum(1 << bit for bit in bits)
        for group in combinations_by_count
        for bits in group
    ]


def join_within_hamming_radius(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Join rows of equal ``window_size`` whose ``fingerprint`` differs in at most ``radius`` bits.

    ``item_windows`` is indexed and broadcast, so the caller must bound its size. Each pair is returned once, for its
    first matching block.
    """
    entries = _explode_block_keys(item_windows).withColumn(
        "flip", explode(lit(_bit_flip_masks(radius)))
    )
    payload_cols = [
        name
        for name in item_windows.columns
        if name not in ("window_size", "fingerprint")
    ]
    index = entries.selectExpr(
        "key ^ flip AS near_key", "fingerprint AS indexed", *payload_cols
    )
    conditions = [f"key = near_key AND bit_count(fingerprint ^ indexed) <= {radius}"]
    for block in range(NUM_BLOCKS - 1):
        mask = (1 << BLOCK_BITS) - 1 << block * BLOCK_BITS
        conditions.append(
            f"(block <= {block} OR bit_count((fingerprint ^ indexed) & {mask}L) > {radius // NUM_BLOCKS})"
        )
    return _explode_block_keys(doc_windows).join(
        broadcast(index), expr(" AND ".join(conditions))
    )


def _largest_fitting_size(sizes: list[int], length: Column) -> Column:
    return array_max(F.filter(lit(sizes), lambda size: size <= length))


def _assign_window_sizes(
    items: DataFrame, config: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return the items with ``own_size``, ``anchor_size`` and ``anchor_starts`` added, and all window sizes in use."""
    tiers, run_length = col("tiers"), col("run")
    items = items.withColumn(
        "run", _min_matching_run_length(col("length"), tiers, config)
    )
    # Shorter anchors relative to the run allow a larger stride, so fewer are needed.
    anchor_limit = least(ceil(2 * run_length / 3), lit(MAX_WINDOW))
    capped_length = least("length", lit(math.ceil(MAX_WINDOW / config.min_similarity)))
    lengths, limits = items.agg(
        collect_set(capped_length), collect_set(anchor_limit)
    ).first()
    sizes = choose_anchor_sizes(
        limits, choose_window_sizes(lengths, config.min_similarity)
    ) or [1]
    sized_items = items.withColumns(
        {
            "own_size": _largest_fitting_size(sizes, col("length")),
            "anchor_size": _largest_fitting_size(sizes, anchor_limit),
        }
    )
    strided_starts = sequence(
        lit(0),
        col("length") - col("anchor_size"),
        (run_length - col("anchor_size") + 1).cast("int"),
    )

    def find_positions(prefix_shingles: Column) -> Column:
        shingles = _shingles("words", config.shingle_words)
        return array_compact(
            transform(
                shingles,
                lambda shingle, i: when(array_contains(prefix_shingles, shingle), i),
            )
        )

    # Prefix-filter single-shingle runs. Otherwise shingles from a shared prompt would make every item a candidate.
    starts = when(run_length > 1, strided_starts).otherwise(
        let(_prefix_filter_shingles(tiers, config), find_positions)
    )
    return sized_items.withColumn("anchor_starts", starts), sizes


def _fingerprint_item_windows(
    items: DataFrame, sizes: list[int], shingle_size: int
) -> DataFrame:
    """Fingerprint each item's ``own_size`` windows and anchors, and collect the ``offsets`` of each fingerprint."""
    hashed = items.select(
        "item",
        "own_size",
        "anchor_size",
        "anchor_starts",
        _shingle_hashes("words", shingle_size).alias("hashes"),
    )
    item_windows = window_fingerprints(hashed, sizes).filter(
        "window_size = own_size OR (window_size = anchor_size AND array_contains(anchor_starts, start))"
    )
    return item_windows.groupBy("item", "window_size", "fingerprint").agg(
        collect_list("start").alias("offsets")
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Align the full item with the document at each matched window, and filter on weighted shingle overlap."""
    shingle_size = config.shingle_words
    joined = candidates.join(
        broadcast(items.select("item", "item_id", "length", "tiers")), "item"
    )
    # Slice out the passage before using any lambda, or Spark would copy the whole document into each row.
    passages = joined.withColumn("offset", explode("offsets")).selectExpr(
        *DOC_KEY_COLUMNS,
        "item_id",
        "tiers",
        "greatest(start - offset, 0) AS first_word",
        f"slice(words, greatest(start - offset, 0) + 1, length + {shingle_size - 1} + least(start - offset, 0)) AS passage",
    )
    shared_weight = "aggregate(tiers, 0D, (sum, tier) -> sum + tier.weight * size(array_intersect(tier.shingles, quoted)))"
    total_weight = (
        "aggregate(tiers, 0D, (sum, tier) -> sum + tier.weight * size(tier.shingles))"
    )
    return (
        passages.withColumn("quoted", _shingles("passage", shingle_size))
        .withColumn("similarity", expr(f"{shared_weight} / {total_weight}"))
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(expr("max(struct(similarity, -first_word AS earliest)) AS best"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "item_id",
            "best.similarity",
            "-best.earliest AS first_word",
        )
        .filter(col("similarity") >= config.min_similarity)
    )


def _estimate_broadcast_bytes(items: DataFrame, config: MatchConfig) -> int:
    """Estimate the combined size in bytes of the items' index entries and shingles."""
    num_windows = expr("length - own_size + 1 + size(anchor_starts)")
    num_entries = F.sum(num_windows) * NUM_BLOCKS * len(_bit_flip_masks(config.radius))
    shingle_bytes = F.sum(
        octet_length(concat_ws(" ", "words"))
    ) * config.shingle_words + 16 * F.sum("length")
    return items.agg(num_entries * INDEX_ROW_BYTES + shingle_bytes).first()[0] or 0


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matched item: ``item_id``, best ``similarity`` and its 0-based ``first_word``.

    Words are lower-cased runs of letters and digits. Similarity is the weighted fraction of the item's distinct
    shingles found in a passage of the item's length. A shingle shared by n distinct item texts has weight 1/n, which
    downweights prompts common to a whole benchmark. Ties are broken by the earliest passage.

    Null and empty texts, and items shorter than one shingle, never match. Long texts are not truncated. Duplicate rows
    in either table count once, null ids are preserved, other columns are ignored, and an empty table gives an empty
    result. A benchmark larger than ``broadcast_bytes`` is searched in chunks, with one document scan per chunk.
    """
    shingle_size = config.shingle_words
    items, sizes = _assign_window_sizes(
        materialize(_build_weighted_items(benchmark, shingle_size), "items"), config
    )
    num_chunks = (
        math.ceil(_estimate_broadcast_bytes(items, config) / config.broadcast_bytes)
        or 1
    )
    hashed = docs.select(
        *doc_key_columns(), _extract_words().alias("words")
    ).withColumn("hashes", _shingle_hashes("words", shingle_size))
    doc_windows = window_fingerprints(hashed, sizes)

    def search_chunk(chunk_id: int) -> DataFrame:
        chunk = items.filter(pmod(xxhash64("item_id"), lit(num_chunks)) == chunk_id)
        candidates = join_within_hamming_radius(
            doc_windows,
            _fingerprint_item_windows(chunk, sizes, shingle_size),
            config.radius,
        )
        return materialize(_verify_candidates(candidates, chunk, config), "quotes")

    return reduce(DataFrame.union, map(search_chunk, range(num_chunks)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the closest ``item_id`` and its ``similarity`` per row of ``docs``.

    Ties are broken by the smallest item id. See ``find_benchmark_matches`` for edge cases.
    """
    key = struct(*DOC_KEY_COLUMNS).alias("key")
    doc_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(key)
        .agg(
            F.count("*").alias("n_items"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_lookup(
        docs.select(*doc_key_columns()).select(key), doc_matches, ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "similarity",
        "key.text_hash",
    )
