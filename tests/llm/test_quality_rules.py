import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col

from cropmart.llm import jobs, quality_rules
from cropmart.llm.corpus import DOCUMENTS, LABELS, WORD_PATTERN
from cropmart.llm.quality_rules import COUNT_COLUMNS, CUTOFF_STEPS, RiskConfig
from tests.llm.made_up import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, read_records, to_sorted_tuples


def reference_quality_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeated_words > 20 * len(words)


def test_counts_match_reference_and_low_quality_documents_are_rejected(
    spark, input_dir
):
    result = jobs.apply_quality_rules(spark, input_dir)
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"]))
        for row in read_records(input_dir, DOCUMENTS)
    ]
    assert to_sorted_tuples(
        result, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)

    kept_by_id = dict(
        to_sorted_tuples(result.filter("NOT base_failed"), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_records(input_dir, LABELS)
        if row["doc_id"] in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_evaluates_edge_cases_and_overlapping_ngrams_without_labels(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "<\n", " \n"], k=n)))
        for n in range(80)
    ]
    result = quality_rules.evaluate_quality_rules(
        documents(spark, rows), with_conflicting_columns(LABELS.empty(spark))
    )
    assert to_sorted_tuples(
        result, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows((n, *reference_quality_counts(text)) for n, text, *_ in rows)
    assert result.filter("kept = base_failed OR kept IS NULL").isEmpty()
    assert quality_rules.evaluate_quality_rules(
        documents(spark, []), LABELS.empty(spark)
    ).isEmpty()


def test_max_tolerated_errors_matches_exact_binomial_tail(spark):
    def reference_max_errors(trials):
        cdf, rate = 0, Fraction(1, 80)
        for errors in range(trials + 1):
            cdf += (
                math.comb(trials, errors)
                * rate**errors
                * (1 - rate) ** (trials - errors)
            )
            if cdf > Fraction(1, 40):
                return errors - 1

    sample_sizes = [0, 1, 293, 294, 1_000, 9_000]
    max_errors = quality_rules.max_tolerated_errors(col("n"), 1 / 80, 1 / 40)
    assert to_sorted_tuples(
        frame(spark, "n bigint", zip(sample_sizes)).select("n", max_errors)
    ) == [(n, reference_max_errors(n)) for n in sample_sizes]


def test_per_stratum_cutoffs_meet_false_rejection_bound_on_holdout(spark):
    rng, rows, ground_truth = random.Random(2), [], {}
    # Clean code has as many symbols as low-quality prose and overlaps low-quality code so much that only the false rejection bound protects it.
    symbol_ratio_ranges = {
        ("prose", 1): (0, 0.02),
        ("prose", 0): (0.1, 0.3),
        ("code", 1): (0.1, 0.7),
        ("code", 0): (0.4, 0.7),
    }
    for (lang, quality), bounds in symbol_ratio_ranges.items():
        for _ in range(2_400):
            text = prose(rng, 25)
            n_symbols = round(
                (len(text) - 24) * (ratio := rng.uniform(*bounds)) / (1 - ratio)
            )
            ground_truth[len(rows)] = lang, quality
            rows.append((len(rows), text + "#" * n_symbols, lang))
    labels = frame(
        spark,
        LABELS,
        [(n, quality) for n, (_, quality) in ground_truth.items() if n % 2],
    )
    result = quality_rules.evaluate_quality_rules(
        documents(spark, rows), labels, risk=RiskConfig(false_rejection=0.2)
    )
    rejected = Counter(
        ground_truth[n]
        for n, kept in to_sorted_tuples(result, "doc_id", "kept")
        if n % 2 == 0 and not kept
    )
    assert (rejected["prose", 1], rejected["prose", 0]) == (0, 1_200)
    assert 0 < rejected["code", 1] <= 0.2 / len(quality_rules.RULES) * 1_200


def make_labelled_corpus(spark, clean_counts_by_lang):
    rng, rows, labels = random.Random(4), [], []
    for lang, n_clean in clean_counts_by_lang.items():
        for quality in [1] * n_clean + [0] * (n_clean // 10):
            labels.append((len(rows), quality))
            rows.append((len(rows), (prose if quality else junk)(rng, 30), lang))
    return rows, frame(spark, LABELS, labels)


def test_fallback_cutoffs_filter_rare_and_null_languages_when_all_labels_are_in_large_strata(
    spark,
):
    rng, (rows, labels) = random.Random(5), make_labelled_corpus(spark, {"en": 1_200})
    rows += [
        (-1, junk(rng, 30), None),
        (-2, junk(rng, 30), "eu"),
        (-3, prose(rng, 30), None),
    ]
    result = quality_rules.evaluate_quality_rules(documents(spark, rows), labels)
    assert to_sorted_tuples(result.filter("doc_id < 0"), "doc_id", "kept") == [
        (-3, True),
        (-2, False),
        (-1, False),
    ]


def test_stratum_gets_own_cutoffs_at_minimum_sample_size(spark):
    # Two strata plus the fallback give 12 hypothesis tests. Passing at that significance level needs at least 381 clean labels.
    rows, labels = make_labelled_corpus(spark, {"en": 500, "de": 381, "es": 380})
    cutoffs = quality_rules.certify_cutoffs(
        quality_rules.measure(documents(spark, rows)), labels
    )
    certified = cutoffs.filter(f"rule = 'symbols' AND cutoff < {CUTOFF_STEPS}")
    assert set(to_sorted_tuples(certified, "stratum", "n_clean")) == {
        ("en", 500),
        ("de", 381),
        (None, 1_261),
    }


def test_no_cutoffs_are_certified_with_insufficient_labels(spark):
    rng = random.Random(3)
    rows = [(n, prose(rng, 30) if n % 2 else junk(rng, 30), "en") for n in range(200)]
    labels = frame(
        spark, LABELS, [(n, n % 2) for n in range(200)] + [(None, 1), (0, None), (1, 0)]
    )
    cutoffs = quality_rules.certify_cutoffs(
        quality_rules.measure(documents(spark, rows)), labels
    )
    assert set(
        to_sorted_tuples(cutoffs, "stratum", "n_clean", "tolerated", "cutoff")
    ) == {(None, 99, -1, CUTOFF_STEPS)}
