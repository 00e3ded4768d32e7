"""Test patience alignment against brute force, and licence detection on synthetic documents."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from seriesflow.llm import licenses, queries
from seriesflow.llm.license_templates import TEMPLATES
from seriesflow.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import documents, make_prose, with_edge_case_rows
from tests.support import collect_rows, stored

SCANNER = licenses.LicenseScanner(TEMPLATES, 0.8)


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(1)
    for size in [*range(10)] * 5:
        pairs = list(enumerate(rng.sample(range(size), size)))
        subsequences = [
            list(seq) for count in range(size + 1) for seq in combinations(pairs, count)
        ]
        increasing = [
            seq for seq in subsequences if all(a[1] < b[1] for a, b in pairwise(seq))
        ]
        assert longest_increasing_subsequence(pairs) in increasing and len(
            longest_increasing_subsequence(pairs)
        ) == len(increasing[-1])


def test_align_pairs_equal_words_in_order_and_fully_matches_identical_lists():
    rng = random.Random(2)
    for _ in range(300):
        text, template = (rng.choices("abcdefg", k=rng.randrange(25)) for _ in range(2))
        pairs = align(text, template)
        assert all(
            text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
        )
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
        assert align(text, text) == [(i, i) for i in range(len(text))]


def test_aligns_repeated_words_within_gaps():
    assert align("x the y cat the z".split(), "the cat the".split()) == [
        (1, 0),
        (3, 1),
        (4, 2),
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_each_template_from_similar_licenses(template):
    text = f"{make_prose(3)} the license of the version\n{template.text.upper()}\n{make_prose(4)}"
    (match,) = SCANNER.matches(text)
    assert (match.license, match.coverage) == (template.license, 1.0)
    assert text[match.start : match.stop] == template.text.upper().rstrip(".")


def test_edits_reduce_coverage_and_shuffled_words_do_not_match():
    words = TEMPLATES[0].text.split()
    (match,) = SCANNER.matches(
        " ".join([*words[:10], "Example", "Corp", "2020", *words[16:]])
    )
    assert match.license == "MIT" and 0.85 < match.coverage < 1
    assert SCANNER.matches(" ".join(random.Random(5).sample(words, len(words)))) == []
    assert (
        SCANNER.matches(
            "Released under the Example License. Submit all seats reserved by rights."
        )
        == []
    )


def test_detects_spdx_tags_and_titles_across_comment_markers_and_line_breaks():
    text = (
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */\n"
        + make_prose(7)
        + "\n# GNU GENERAL PUBLIC LICENSE\n#  "
    )
    matches = SCANNER.matches(f"{text}Version 2, June 1991\n{make_prose(8)}")
    assert [match.license for match in matches] == ["LGPL-2.1", "GPL-2.0"]


def test_handles_edge_case_rows_and_multiple_notices_at_end_of_long_text(spark):
    notices = "Released under the MIT License. Released under the MIT License. Licensed under CC BY-NC 4.0."
    rows = with_edge_case_rows([f"{make_prose(6, 50_000)}\n{notices}"])
    actual = collect_rows(licenses.scan_licenses(documents(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        matched_licenses = [match["license"] for match in row["matches"]]
        expected = (
            ("CC-BY-NC-4.0", 1.0, ["MIT", "MIT", "CC-BY-NC-4.0"])
            if row["doc_id"] == 0
            else (None, 0.0, [])
        )
        assert (row["license"], row["coverage"], matched_licenses) == expected
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_query_finds_exactly_the_documents_with_a_notice(spark, sample_dir):
    license_by_id = {
        row["doc_id"]: row["license"]
        for row in collect_rows(queries.license_scan(spark, sample_dir))
    }
    for doc in stored(sample_dir, "documents"):
        assert (license_by_id[doc["doc_id"]] is not None) == (
            "License" in doc["text"] or "rights reserved" in doc["text"]
        )
