"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from cropmart.llm import licenses
from cropmart.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNRECOGNISED
from cropmart.llm.licenses import scan_licenses
from tests.llm.made_up import prose, with_conflicting_columns
from tests.support import frame, sort_rows, to_sorted_tuples

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def scan(spark, rows, **options):
    return scan_licenses(
        with_conflicting_columns(frame(spark, FILES_SCHEMA, rows)), **options
    )


def test_detects_every_template_in_wrapped_header_comment(spark):
    def make_source_file(notice):
        comment = textwrap.indent(
            f"Copyright 2020 Nobody. All rights reserved.\n\n{textwrap.fill(notice, 76)}",
            " * ",
        )
        return f"/*\n{comment}\n */\nimport rain\n\nrain.fall(3)\n"

    result = scan(
        spark,
        [
            (n, "r", f"{n}.c", make_source_file(notice))
            for n, (_, notice) in enumerate(TEMPLATES)
        ],
    )
    assert to_sorted_tuples(result, "doc_id", "license", "origin", "licenses") == [
        (n, spdx, "header", [spdx]) for n, (spdx, _) in enumerate(TEMPLATES)
    ]


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    def count_terms(text):
        words = re.findall(r"\d+\.\d+|\w+", text.lower())
        return Counter(
            words + [" ".join(bigram) for bigram in zip(words, words[1:], strict=False)]
        )

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def vectorize(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(1)
    template_vectors = [vectorize(text) for _, text in TEMPLATES[:-1]]
    texts = [
        " ".join(rng.choices(re.findall(r"\w+", text), k=30)) + " licence"
        for _, text in TEMPLATES[:-1]
    ]
    expected = [
        max(
            sum(w * template.get(term, 0) for term, w in query.items())
            for template in template_vectors
        )
        for query in map(vectorize, texts)
    ]
    result = scan(
        spark,
        [(n, "r", f"{n}.txt", text) for n, text in enumerate(texts)],
        min_cosine=0.0,
    )
    assert [
        cosine for _, cosine in to_sorted_tuples(result, "doc_id", "cosine")
    ] == pytest.approx(expected)


def test_files_without_notice_inherit_from_nearest_license_file(spark):
    rng = random.Random(2)
    cases = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("r", "src/deep/er/a.py", "print()", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "src/license.py",
            "She lost her driving licence under the bridge.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "lib/COPYING.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", "./lib//x/b.py", None, "Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("r", "library/c.py", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/long.txt",
            f"{prose(rng, 80_000)}. {MIT}",
            "MIT",
            "header",
            "lib/long.txt",
        ),
        (
            "r",
            "lib/own.py",
            "# All rights reserved.",
            RIGHTS_RESERVED,
            "header",
            "lib/own.py",
        ),
        (
            "r",
            "odd/LICENSE.md",
            "Ask me first.",
            UNRECOGNISED,
            "license_file",
            "odd/LICENSE.md",
        ),
        *[("r", "odd/d.py", "print()", UNRECOGNISED, "inherited", "odd/LICENSE.md")]
        * 2,
        ("r", None, None, "MIT", "inherited", "LICENSE"),
        ("other", "src/a.py", "print()", None, "none", None),
        (
            None,
            "LICENSE-APACHE",
            APACHE,
            "Apache-2.0",
            "license_file",
            "LICENSE-APACHE",
        ),
        (None, "LICENSE-MIT", MIT, "MIT", "license_file", "LICENSE-MIT"),
        (None, "tie.py", "", "MIT", "inherited", "LICENSE-MIT"),
    ]
    result = scan(spark, [(None, *case[:3]) for case in cases])
    expected = sort_rows(case[:2] + case[3:] for case in cases)
    assert (
        to_sorted_tuples(result, "repo", "path", "license", "origin", "license_path")
        == expected
    )
    assert scan(spark, []).isEmpty()


def test_reports_all_licenses_for_dual_licensed_files_and_directories(spark):
    cases = [
        ("r", "LICENSE-MIT", MIT, ["MIT"]),
        ("r", "LICENSE-APACHE", APACHE, ["Apache-2.0"]),
        ("r", "src/a.py", "print()", ["Apache-2.0", "MIT"]),
        (
            "r",
            "src/b.py",
            f"# {MIT}\n# SPDX-License-Identifier: GPL-3.0\n# All rights reserved.",
            ["GPL-3.0", "MIT"],
        ),
        ("r", "odd/LICENSE", MIT, ["MIT"]),
        ("r", "odd/COPYING", "Ask me first.", [UNRECOGNISED]),
        ("r", "odd/c.py", None, ["MIT", UNRECOGNISED]),
        ("other", "a.py", "print()", []),
    ]
    result = scan(spark, [(n, *case[:3]) for n, case in enumerate(cases)])
    assert to_sorted_tuples(result, "doc_id", "licenses") == [
        (n, case[3]) for n, case in enumerate(cases)
    ]


def test_detects_notice_without_legal_keywords_by_template_terms(spark):
    custom_template = ("LicenseRef-Own", "Frei nutzbar mit Namensnennung.")
    cases = [
        ("LICENSE", MIT, "MIT", "license_file"),
        ("a.py", "# CC BY-NC 4.0\nimport rain", "CC-BY-NC-4.0", "header"),
        (
            "b.txt",
            "It rains. Creative Commons Attribution-ShareAlike\n3.0 Unported.",
            "CC-BY-SA-3.0",
            "header",
        ),
        ("c.txt", custom_template[1], custom_template[0], "header"),
        (
            "d.txt",
            "The creative commons of our village lie by a river and flood every spring.",
            "MIT",
            "inherited",
        ),
    ]
    result = scan(
        spark,
        [(n, "r", *case[:2]) for n, case in enumerate(cases)],
        templates=(*TEMPLATES, custom_template),
    )
    assert to_sorted_tuples(result, "doc_id", "license", "origin") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_unknown_version_matches_closest_template_and_flags_mismatch(spark):
    result = scan(
        spark,
        [(1, "r", "a.py", APACHE), (2, "r", "b.py", APACHE.replace("2.0", "1.1"))],
    )
    assert to_sorted_tuples(result, "doc_id", "license", "same_version") == [
        (1, "Apache-2.0", True),
        (2, "Apache-2.0", False),
    ]


def test_prose_with_legal_keywords_is_filtered_before_term_join(spark, monkeypatch):
    rng = random.Random(3)
    join_inputs = []
    match_wordings = licenses.match_wordings

    def spy_match_wordings(wordings, *args):
        join_inputs.extend(to_sorted_tuples(wordings))
        return match_wordings(wordings, *args)

    monkeypatch.setattr(licenses, "match_wordings", spy_match_wordings)
    texts = [MIT] + [
        f"{prose(rng, 30)} the right conditions {prose(rng, 30)}".replace(".", "")
        for _ in range(50)
    ]
    result = scan(
        spark,
        [(n, "r", f"{n}.txt", " ".join(text.split())) for n, text in enumerate(texts)],
    )
    assert to_sorted_tuples(result, "doc_id", "license") == [
        (n, None if n else "MIT") for n in range(len(texts))
    ]
    assert join_inputs == [("released under the mit license",)]


def test_min_cosine_keeps_exactly_the_matches_at_or_above_threshold(spark):
    rng = random.Random(4)
    template_words = [re.findall(r"\w+", text) for _, text in TEMPLATES[:-1]]
    noisy_notices = [
        words + rng.choices(["rain", "soy", *words], k=n_extra)
        for words in template_words
        for n_extra in (0, 3, 9, 27)
    ]
    files = [
        (n, "r", f"{n}.txt", " ".join(words)) for n, words in enumerate(noisy_notices)
    ]
    all_matches = to_sorted_tuples(
        scan(spark, files, min_cosine=0.0), "doc_id", "license", "cosine"
    )
    median_cosine = sorted(cosine for *_, cosine in all_matches)[len(all_matches) // 2]
    result = scan(spark, files, min_cosine=median_cosine).filter("license IS NOT NULL")
    assert to_sorted_tuples(result, "doc_id", "license", "cosine") == [
        row for row in all_matches if row[2] >= median_cosine
    ]
