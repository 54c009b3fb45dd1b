"""Allow or block pages by URL, using a small set of host and path rules first, then a blocklist of any size.

The blocklist is loaded into a blocked Bloom filter (Putze et al., 2007), which keeps all of a URL's bits in one
64-byte block. Nearly every page is ruled out by that single lookup and is never shuffled. Only possible hits go
through an exact hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cropmart.llm import urls
from cropmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter materialized as one row per non-empty block. A value sets one bit in each word of its block."""

    blocks: DataFrame
    size: int

    @staticmethod
    def _block(column: str, num_blocks: int) -> Column:
        return pmod(xxhash64(column), lit(num_blocks))

    @staticmethod
    def _bit(column: str, word_index: int) -> Column:
        return expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {6 * word_index}) & 63))"
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        bits_per_value: int = 16,
        max_bytes: int = 64 << 20,
    ) -> BlockedBloomFilter:
        """Build the filter in parallel. Its size is capped at ``max_bytes``, at the cost of more false positives."""
        required_blocks = math.ceil(df.count() * bits_per_value / BLOCK_BITS)
        num_blocks = max(1, min(required_blocks, max_bytes * 8 // BLOCK_BITS))
        words = array(
            *(bit_or(cls._bit(column, word_index)) for word_index in range(BLOCK_WORDS))
        )
        blocks = df.groupBy(cls._block(column, num_blocks).alias("bloom_block")).agg(
            words.alias("bloom_words")
        )
        return cls(materialize(blocks, "bloom"), num_blocks)

    def probe(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``possible_hit``, which is true for every value in the filter and for occasional false positives."""
        bit_checks = (
            col("bloom_words")[word_index].bitwiseAND(self._bit(column, word_index))
            != 0
            for word_index in range(BLOCK_WORDS)
        )
        possible_hit = coalesce(
            reduce(operator.and_, bit_checks, col(column).isNotNull()), lit(False)
        )
        probed = df.join(
            broadcast(self.blocks),
            self._block(column, self.size) == col("bloom_block"),
            "left",
        )
        return probed.select(*df.columns, possible_hit.alias("possible_hit"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence in a tie."""
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matching ``rule``, ``verdict`` and ``listed`` flag.

    Both inputs need a ``url`` column. A page is ``listed`` if its canonical URL is in the blocklist. When no rule
    matches, listed pages are blocked and all others are allowed. A null URL, or one without ``://``, has an empty
    host and path and is never listed. Long URLs are compared without truncation.

    Duplicate pages each get a row, while blocklist entries are deduplicated. Null ids pass through and other columns
    are ignored. An empty blocklist blocks nothing, and empty ``pages`` produces no rows.
    """
    url = col("url").cast("string")
    blocklist_urls = materialize(
        blocklist.select(urls.canonicalize_url(url).alias("canonical_url"))
        .dropna()
        .distinct(),
        "listed",
    )
    parsed_pages = pages.select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        urls.canonicalize_url(url).alias("canonical_url"),
    )
    bloom = BlockedBloomFilter.of(
        blocklist_urls, "canonical_url", max_bytes=max_filter_bytes
    )
    probed = materialize(bloom.probe(parsed_pages, "canonical_url"), "probed")

    blocklist_lookup = blocklist_urls.withColumn("listed", lit(True)).hint(
        "shuffle_hash"
    )
    checked_candidates = probed.filter("possible_hit").join(
        blocklist_lookup, "canonical_url", "left"
    )
    all_pages = probed.filter("NOT possible_hit").unionByName(
        checked_candidates, allowMissingColumns=True
    )
    return all_pages.withColumn("rule", _longest_matching_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, if(listed, '{BLOCK}', '{ALLOW}')) AS verdict",
        "canonical_url",
        "possible_hit",
        "listed IS NOT NULL AS listed",
    )
