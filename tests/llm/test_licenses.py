"""Test license scanning against reference phrase matching and a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from chartloom.llm import queries
from chartloom.llm.license_texts import PHRASES, LicenseTemplate
from chartloom.llm.licenses import find_template_blocks, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower_ascii,
    generate_prose,
    collect_sorted_tuples,
)
from tests.support import executed_plans, read_table_rows


def reference_phrase_matches(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    starts = range(len(words))
    return len(words), [
        (n, label)
        for n in starts
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    ]


def test_sample_scan_matches_reference_without_python_udfs(spark, tables):
    with executed_plans(spark) as plans:
        rows = {
            row[0]: row[1:]
            for row in collect_sorted_tuples(queries.license_labels(spark, tables))
        }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", "".join(plans)
    )
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    assert rows.keys() == texts.keys()
    for doc_id, (*phrase_stats, labels, score) in rows.items():
        n_words, matches = reference_phrase_matches(texts[doc_id])
        starts = [start for start, _ in matches]
        phrase_labels = sorted({label for _, label in matches})
        assert phrase_stats == [
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(phrase_labels),
        ]
        assert set(phrase_labels) <= set(labels.split(",")) and (score > 0) == bool(
            labels
        )
        assert ("gpl-3" in labels) >= (
            "GNU General Public License, version 3" in texts[doc_id]
        )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)

    def sample_words(max_words: int) -> list[str]:
        return rng.choices("abcdef", [8, 4, 3, 2, 1, 1], k=rng.randint(2, max_words))

    def get_bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    templates = [sample_words(12) for _ in range(15)]
    texts = [[sample_words(40) for _ in range(3)] for _ in range(80)]
    expected = [
        (doc_id, block_index, template_id, containment)
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if (
            containment := len(get_bigrams(block) & get_bigrams(template))
            / len(get_bigrams(template))
        )
        >= threshold
    ]
    docs_df = documents(
        spark, enumerate("\n\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    matches_df = find_template_blocks(
        docs_df,
        [LicenseTemplate("any", " ".join(words)) for words in templates],
        threshold,
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "block", "template", "containment")
        == sort_null_safe(expected)
        != []
    )


def test_detects_wrapped_and_edited_notices_and_distinguishes_similar_licenses(spark):
    cases = {
        "# Redistribution and use in source and binary forms, with or without\n# change, are permitted provided that"
        " the following\n# conditions are met:": ["bsd"],
        "Licensed under the GNU General Public License, version 2.": ["gpl-2"],
        "See the GNU General Public License for details.": ["gpl"],
        "Under the GNU Lesser General Public License version 3.": ["lgpl"],
        "CC BY 4.0.\nAll Rights Reserved": ["all-rights-reserved", "cc-by"],
        "Released under the BSD license. All my rights are reserved for the MIT visit.": [],
    }
    scanned_df = scan_licenses(
        documents(
            spark,
            [
                (n, f"{generate_prose(n)} {text} {generate_prose(9)}")
                for n, text in enumerate(cases)
            ],
        )
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "labels") == list(
        enumerate(cases.values())
    )


def test_handles_edge_case_rows(spark):
    phrases = "UNDER the\n\nMIT_license cc-by-nc CC BY NC écc by nc cc by ncé"
    rows = [
        *EDGE_CASE_ROWS,
        (None, phrases),
        (None, phrases),
        (4, f"{EDGE_CASE_ROWS[-1][1]} Apache License, Version 2"),
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert sort_null_safe(
        (row.doc_id, row.n_words, list(map(tuple, row.places))) for row in results
    ) == sort_null_safe(
        (doc_id, *reference_phrase_matches(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == sorted({match.label for match in row.places}) for row in results
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, "a b")]), {}, [])
    ) == [(1, 2, [], [], 0.0)]
