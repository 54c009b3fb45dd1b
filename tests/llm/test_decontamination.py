"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from collections import Counter
from functools import reduce

import pytest

from cropmart.llm import decontamination, jobs
from cropmart.llm.corpus import BENCHMARK, DOCUMENTS
from cropmart.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    flag_contaminated,
)
from cropmart.llm.sliding_simhash import MAX_WINDOW, window_fingerprints
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    sort_rows,
    read_records,
    to_sorted_tuples,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def majority(hashes):
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


@pytest.mark.parametrize("sizes", [[1], [2, 3, 4], [7, 16, 31, MAX_WINDOW]])
def test_window_fingerprints_are_bitwise_majorities(spark, sizes):
    rng = random.Random(1)
    arrays = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(length)]
        for length in (0, 1, 5, 70)
    ]
    fingerprints = window_fingerprints(
        frame(spark, "id int, hashes array<bigint>", enumerate(arrays)), sizes
    )
    assert to_sorted_tuples(
        fingerprints, "id", "window_size", "start", "fingerprint"
    ) == [
        (n, size, start, majority(hashes[start : start + size]))
        for n, hashes in enumerate(arrays)
        for size in sizes
        for start in range(len(hashes) - size + 1)
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = (rng.sample(range(64), rng.randrange(12)) for _ in range(3_000))
    windows = [
        reduce(lambda acc, bit: acc ^ 1 << bit, bits, rng.choice(items))
        for bits in bit_flips
    ]

    def make_fingerprint_df(id_col, values):
        return frame(
            spark,
            f"{id_col} int, fingerprint bigint, window_size int",
            [(n, to_signed_int64(v), 9) for n, v in enumerate(values)],
        )

    pairs = decontamination.join_within_hamming_radius(
        make_fingerprint_df("window", windows),
        make_fingerprint_df("item", items),
        radius,
    )
    expected = [
        (w, i)
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
        if (window ^ item).bit_count() <= radius
    ]
    assert to_sorted_tuples(pairs, "window", "item") == expected


def test_window_sizes_meet_minimum_coverage_for_every_item_length():
    sizes = decontamination.choose_window_sizes(range(1, 500), 0.8)
    assert all(
        max(size for size in sizes if size <= n) >= min(0.8 * n, MAX_WINDOW)
        for n in range(1, 500)
    )


def test_anchors_reuse_window_sizes_and_add_only_odd_sizes():
    assert decontamination.choose_anchor_sizes([6, 7, 11], [10, 13]) == [5, 10, 13]
    assert decontamination.choose_anchor_sizes([1, 2, 8, 56], [1, 30]) == [1, 7, 30]


def test_codegen_stays_under_jit_method_limit_with_all_window_sizes(spark, capsys):
    sizes = decontamination.choose_anchor_sizes(
        range(1, MAX_WINDOW + 1),
        decontamination.choose_window_sizes(range(1, 500), 0.8),
    )
    hashes = spark.range(1).selectExpr("sequence(id, 99) AS hashes")
    window_fingerprints(hashes, sizes).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 27, 1 << 20])
def test_matches_verbatim_reformatted_and_near_complete_items_but_not_fragments(
    spark, broadcast_bytes
):
    rng = random.Random(2)
    items = [prose(rng, n_words) for n_words in (5, 14, 44, 54, 400)]

    def pad_with_prose(passage):
        return f"{prose(rng, 20)} {passage} {prose(rng, 20)}"

    texts = [
        *map(pad_with_prose, items),
        items[1],
        pad_with_prose(items[2].upper().replace(" ", ",\n")),
        " ".join(items[3].split()[8:]),
        pad_with_prose(
            items[4].replace(
                f" {max(items[4].split()[100:300], key=len)} ", " edited ", 1
            )
        ),
        pad_with_prose(" ".join(items[3].split()[:30])),
        pad_with_prose(" ".join(sorted(items[2].split()))),
        pad_with_prose(""),
    ]
    benchmark = frame(spark, BENCHMARK, enumerate(items))
    matches = find_benchmark_matches(
        documents(spark, list(enumerate(texts))),
        benchmark,
        MatchConfig(broadcast_bytes=broadcast_bytes),
    )
    full_matches = [(n, n, 1, 20) for n in range(5)] + [(5, 1, 1, 0), (6, 2, 1, 20)]
    assert to_sorted_tuples(matches.drop("text_hash")) == [
        *full_matches,
        (7, 3, 42 / 50, 0),
        (8, 4, 391 / 396, 20),
    ]


def test_matches_quotes_with_one_word_substituted_at_any_position(spark):
    items = [
        prose(random.Random(n_words), n_words).split() for n_words in (29, 30, 41, 60)
    ]
    edited = [
        [*words[:i], "changed", *words[i + 1 :]]
        for words in items
        for i in range(len(words))
    ]
    benchmark = frame(spark, BENCHMARK, enumerate(map(" ".join, items)))
    assert find_benchmark_matches(
        documents(spark, list(enumerate(map(" ".join, edited)))), benchmark
    ).count() == len(edited)


def max_shingle_overlap(item, words):
    """Return the largest fraction of the item's shingles in any item-length window, by brute force."""

    def get_shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(5)), strict=False))

    item_shingles = get_shingles(item)
    return max(
        len(item_shingles & get_shingles(words[i : i + len(item)]))
        for i in range(len(words))
    ) / len(item_shingles)


def test_trimmed_and_edited_quote_matches_equal_brute_force(spark):
    rng = random.Random(4)
    items = [
        prose(rng, n_words).split()
        for n_words in (9, 14, 24, 29, 36, 44, 54, 60, 90, 150)
    ]

    def make_edited_quote(item):
        words = list(item)
        edit_type = rng.choice(["trim", "change", "insert", "delete"])
        for _ in range(rng.randint(1, 1 + len(item) // 24)):
            i = rng.randrange(len(words))
            if edit_type == "trim":
                words = words[rng.randint(0, 4) : len(words) - rng.randint(0, 4)]
            else:
                words[i : i + (edit_type != "insert")] = (
                    [] if edit_type == "delete" else ["edited"]
                )
        return [*prose(rng, 12).split(), *words, *prose(rng, 12).split()]

    quotes = [
        (item_id, make_edited_quote(item))
        for item_id, item in enumerate(items)
        for _ in range(150)
    ]
    overlaps = [
        (n, item_id, max_shingle_overlap(items[item_id], words))
        for n, (item_id, words) in enumerate(quotes)
    ]
    expected = [row for row in overlaps if row[2] >= 0.8]
    docs = documents(
        spark, [(n, " ".join(words)) for n, (_, words) in enumerate(quotes)]
    )
    matches = find_benchmark_matches(
        docs, frame(spark, BENCHMARK, enumerate(map(" ".join, items)))
    )
    assert 500 < len(expected) < len(quotes) - 300
    assert_same_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_matches_for_items_with_shared_prompt_equal_brute_force(spark):
    def get_shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(5)), strict=False))

    rng = random.Random(5)
    prompt = prose(rng, 45).split()
    items = [[*prompt, *prose(rng, (5, 12, 60)[n % 3]).split()] for n in range(300)]
    item_freq = Counter(shingle for item in items for shingle in get_shingles(item))

    def max_weighted_overlap(item, words):
        item_shingles = get_shingles(item)
        intersections = (
            item_shingles & get_shingles(words[i : i + len(item)])
            for i in range(len(words))
        )
        return max(
            sum(1 / item_freq[s] for s in shared) for shared in intersections
        ) / sum(1 / item_freq[s] for s in item_shingles)

    quotes = [
        (
            item_id,
            [
                *prose(rng, 12).split(),
                *item[start : len(item) - end_trim],
                *prose(rng, 12).split(),
            ],
        )
        for item_id, item in enumerate(items[:9])
        for start in (0, 30, 39, 41, 42, 43, 50)
        for end_trim in (0, 1, 2, 9)
    ]
    overlaps = [
        (n, item_id, max_weighted_overlap(items[item_id], words))
        for n, (item_id, words) in enumerate(quotes)
    ]
    expected = [row for row in overlaps if row[2] >= 0.8]
    docs = documents(
        spark, [(n, " ".join(words)) for n, (_, words) in enumerate(quotes)]
    )
    matches = find_benchmark_matches(
        docs, frame(spark, BENCHMARK, enumerate(map(" ".join, items)))
    )
    assert 50 < len(expected) < len(quotes) - 50
    assert_same_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_shared_prompt_alone_does_not_match(spark):
    rng = random.Random(3)
    prompt = prose(rng, 45)
    items = [f"{prompt} {prose(rng, 5)}" for _ in range(30)]
    docs = documents(spark, [(1, f"{prompt} {prose(rng, 9)}"), (2, items[7])])
    assert to_sorted_tuples(
        find_benchmark_matches(docs, frame(spark, BENCHMARK, enumerate(items))),
        "doc_id",
        "item_id",
    ) == [(2, 7)]


def test_long_document_with_many_matches_fits_in_memory(spark):
    items = [prose(random.Random(n), 30) for n in range(300)]
    docs = documents(spark, [(1, "\n".join(items * 20))])
    matches = find_benchmark_matches(docs, frame(spark, BENCHMARK, enumerate(items)))
    assert to_sorted_tuples(matches, "item_id", "first_word") == [
        (n, 30 * n) for n in range(300)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_rows()
    suffix = " ".join(rows[3][1].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "Two Words"),
        (5, suffix),
        (4, suffix),
        (4, suffix),
        (None, rows[5][1]),
        (6, rows[9][1]),
    ]
    benchmark = with_conflicting_columns(frame(spark, BENCHMARK, items))
    flags = flag_contaminated(documents(spark, rows), benchmark)
    assert flags.count() == len(rows)
    contaminated = to_sorted_tuples(
        flags.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert contaminated == sort_rows(
        [(903, 2, 4), (905, 1, None), (905, 1, None), (None, 1, 6)]
    )
    assert find_benchmark_matches(
        documents(spark, rows), BENCHMARK.empty(spark)
    ).isEmpty()
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()


def test_flags_all_verbatim_quotes_and_no_low_overlap_documents(spark, input_dir):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text):
        return set(zip(*(tokenize(text)[offset:] for offset in range(5)), strict=False))

    items = {row["item_id"]: row["text"] for row in read_records(input_dir, BENCHMARK)}
    normalized_items = [f" {' '.join(tokenize(item))} " for item in items.values()]
    texts = {row["doc_id"]: row["text"] for row in read_records(input_dir, DOCUMENTS)}
    normalized_texts = {n: f" {' '.join(tokenize(text))} " for n, text in texts.items()}
    verbatim_ids = {
        n
        for n, text in normalized_texts.items()
        if any(item in text for item in normalized_items)
    }
    flagged = dict(
        to_sorted_tuples(
            jobs.flag_benchmark_quotes(spark, input_dir).filter("contaminated"),
            "doc_id",
            "item_id",
        )
    )
    assert verbatim_ids and verbatim_ids <= set(flagged)
    assert all(
        len(get_shingles(texts[n]) & get_shingles(items[i]))
        >= 0.7 * len(get_shingles(items[i]))
        for n, i in flagged.items()
    )
