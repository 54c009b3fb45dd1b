"""Heuristic quality rules with cutoffs certified on labelled documents. Uses only built-in Spark functions.

Each rule computes a ratio between 0 and 1 and rejects documents above a cutoff. Candidate cutoffs come from a fixed
grid that is independent of the labels, so all labels serve as the holdout set. In each stratum, a cutoff is
*certified* if an exact binomial test shows that its false rejection rate is low enough, with a Bonferroni correction
over rules and strata. A rule's cutoffs are nested, so testing them from lenient to strict needs no further correction.
Any certified cutoff satisfies the guarantee, and the one that best separates junk from clean documents is selected
(Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    create_map,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cropmart.functions.binding import let
from cropmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_key_columns,
    text_or_empty,
    with_quality_label,
)
from cropmart.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_NGRAM_SIZE = 5
SYMBOLS = "#*$%&|<>"
CUTOFF_STEPS = 200

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The numerator and denominator columns of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutter": ("n_stutters", "n_words"),
}


@dataclass(frozen=True)
class RiskConfig:
    """Bounds every stratum's false rejection rate by ``false_rejection``, jointly with probability ``confidence``.

    A stratum with too few clean labels for the binomial test uses fallback cutoffs. These are certified on all
    labelled documents, so their guarantee holds for the corpus as a whole rather than for that stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, comparing n-grams by a 64-bit hash."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).hash == ngram.hash) | (
                get(sorted_ngrams, i + 1).hash == ngram.hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(sorted_ngrams, find_repeat_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )
    return when(
        size(words) > REPEAT_NGRAM_SIZE, let(hashes, count_from_hashes)
    ).otherwise(0)


def measure(docs: DataFrame, stratum: str | Column = "lang") -> DataFrame:
    """Return each row's document key, ``stratum``, the counts used by the rules, and ``base_failed``."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    texts = docs.select(
        *doc_key_columns(),
        concat_ws("", array(stratum).cast("array<string>")).alias("stratum"),
        text_or_empty().alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars(f"[{SYMBOLS}]"),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    metrics = tokenized.select(
        *DOC_KEY_COLUMNS,
        "stratum",
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _strictest_passing_step(rule: str) -> Column:
    """Return the strictest cutoff, in grid steps, that a document passes."""
    numerator, denominator = RULES[rule]
    return expr(
        f"({numerator} * {CUTOFF_STEPS} + greatest({denominator}, 1) - 1) div greatest({denominator}, 1)"
    )


def max_tolerated_errors(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1. The CDF is summed in log space."""

    def add_term(state: Column, k: Column) -> Column:
        larger = greatest(state.total, state.term)
        smaller = least(state.total, state.term)
        log_cdf = larger + log1p(exp(smaller - larger))
        return struct(
            (
                state.term + log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
            ).alias("term"),
            log_cdf.alias("total"),
            when(log_cdf <= math.log(alpha), k).otherwise(state.errors).alias("errors"),
        )

    initial_state = struct(
        (trials * math.log1p(-rate)).alias("term"),
        lit(-math.inf).alias("total"),
        lit(-1).cast("long").alias("errors"),
    )
    return aggregate(
        sequence(lit(0), floor(trials * rate)),
        initial_state,
        add_term,
        lambda state: state.errors,
    )


def _filter_certifiable_strata(histogram: DataFrame, risk: RiskConfig) -> DataFrame:
    """Keep the strata that have enough clean labels to certify a cutoff with zero false rejections.

    Each additional stratum lowers the significance level of every test, so strata are added from largest to smallest.
    """
    with_clean_counts = histogram.withColumn(
        "n_clean", F.sum("clean").over(Window.partitionBy("stratum", "rule"))
    )
    # Safe to collect: one row per distinct stratum size, and n labels allow at most about sqrt(2n) sizes.
    size_counts = (
        with_clean_counts.groupBy("n_clean").agg(count_distinct("stratum")).collect()
    )
    num_tests, min_clean = len(RULES), math.inf
    for n_clean, num_strata in sorted(size_counts, reverse=True):
        num_tests += num_strata * len(RULES)
        if n_clean * math.log1p(-risk.false_rejection / len(RULES)) <= math.log(
            (1 - risk.confidence) / num_tests
        ):
            min_clean = n_clean
    return with_clean_counts.filter(col("n_clean") >= min_clean).drop("n_clean")


def certify_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the ``cutoff``, in grid steps, and its supporting counts for each stratum and rule.

    The null stratum holds the fallback for strata too small to certify, and is certified on all labelled documents.

    Only documents that pass the base rules are counted, since the rest are already rejected. Ties between cutoffs go
    to the middle one, which leaves a margin on both sides. A rule that cannot be certified, or that rejects no more
    junk than clean documents, gets the maximum cutoff and so rejects nothing.
    """
    steps_by_rule = create_map(
        *(
            column
            for rule in RULES
            for column in (lit(rule), _strictest_passing_step(rule))
        )
    )
    labelled = with_quality_label(metrics.filter(~col("base_failed")), labels).filter(
        col("quality").isNotNull()
    )
    histogram = materialize(
        labelled.select(
            "stratum", "quality", explode(steps_by_rule).alias("rule", "step")
        )
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("quality").alias("clean"), F.sum(1 - col("quality")).alias("junk")),
        "histogram",
    )
    # Each (stratum, rule) test has at most one row per grid step, which bounds every window partition below.
    test_window = Window.partitionBy("stratum", "rule")
    pooled_histogram = histogram.groupBy("rule", "step").agg(
        F.sum("clean").alias("clean"), F.sum("junk").alias("junk")
    )
    test_bins = _filter_certifiable_strata(histogram, risk).unionByName(
        pooled_histogram, allowMissingColumns=True
    )
    tests = test_bins.groupBy("stratum", "rule").agg(
        F.sum("clean").alias("n_clean"),
        collect_list(struct("step", "clean", "junk")).alias("bins"),
    )
    alpha = (1 - risk.confidence) / max(tests.count(), 1)
    max_errors = max_tolerated_errors(
        col("n_clean"), risk.false_rejection / len(RULES), alpha
    )

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter("bins", lambda entry: entry.step > col("cutoff"))
        return aggregate(
            rejected_bins, lit(0).cast("long"), lambda acc, entry: acc + entry[label]
        )

    candidates = (
        tests.withColumn("tolerated", max_errors)
        .withColumn("cutoff", explode(sequence(lit(0), lit(CUTOFF_STEPS))))
        .withColumns(
            {
                "clean_rejected": count_rejected("clean"),
                "junk_rejected": count_rejected("junk"),
            }
        )
        .filter(
            (col("clean_rejected") <= col("tolerated"))
            | (col("cutoff") == CUTOFF_STEPS)
        )
        .withColumn("gain", col("junk_rejected") - col("clean_rejected"))
        .filter((col("gain") > 0) | (col("cutoff") == CUTOFF_STEPS))
    )
    best_candidates = candidates.withColumn(
        "best", F.max("gain").over(test_window)
    ).filter("gain = best")
    tied_cutoffs = best_candidates.groupBy(
        "stratum", "rule", "n_clean", "tolerated"
    ).agg(
        sort_array(
            collect_list(struct("cutoff", "clean_rejected", "junk_rejected"))
        ).alias("tied")
    )
    return tied_cutoffs.selectExpr(
        "stratum",
        "rule",
        "n_clean",
        "tolerated",
        "inline(array(tied[int(size(tied) div 2)]))",
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Strata without their own cutoffs use the fallback."""
    cutoffs_by_stratum = materialize(
        cutoffs.groupBy("stratum").agg(
            map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
        ),
        "cutoffs",
    )
    fallback = cutoffs_by_stratum.filter(col("stratum").isNull()).first()

    def exceeds_cutoff(rule: str) -> Column:
        default_cutoff = fallback.cutoffs[rule] if fallback else CUTOFF_STEPS
        return _strictest_passing_step(rule) > coalesce(
            col("cutoffs")[rule], lit(default_cutoff)
        )

    evaluated = metrics.join(cutoffs_by_stratum, "stratum", "left").withColumn(
        "failed_rules",
        array_compact(array(*(when(exceeds_cutoff(rule), rule) for rule in RULES))),
    )
    passes_rules = ~col("base_failed") & (size("failed_rules") == 0)
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "failed_rules",
        "stratum",
        "text_hash",
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Evaluate the quality rules and return each row's counts, ``base_failed``, ``kept`` and ``failed_rules``.

    The base rules reject a text with fewer than 10 words, or with over 20% of its words in repeated 5-grams. Null and
    empty texts are therefore rejected, with all counts zero. Long texts are not truncated. A null stratum is treated
    as the empty string. Duplicate rows are each evaluated and each count in the holdout set. Rows with a null id are
    evaluated but unlabelled. With too few labels to certify any cutoff, only the base rules apply. Other columns are
    ignored, and empty input gives an empty result.
    """
    metrics = materialize(measure(docs, stratum), "measures")
    return apply_cutoffs(metrics, certify_cutoffs(metrics, labels, risk))
