"""Tests for text column functions against hand-written cases and pure Python reference implementations."""

import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from chartloom.functions import text
from chartloom.functions.arrays import group_adjacent, let
from chartloom.functions.headings import letters_only, normalize_heading
from chartloom.functions.sections import Section, find_sections, section_body

ALLERGIES = Section("ALLERGIES", ("allergies",))


def apply(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def section_body_extractor(*sections: Section):
    return lambda note: let(
        find_sections(note, sections),
        lambda matches: F.array(
            *[section_body(matches, section) for section in sections]
        ),
    )


def test_whitespace_handling_matches_python(spark):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    samples = [
        f"{c}a{c}{c}b{c}"
        for c in [*whitespace, "\u200b", "\u180e", "\ufeff", "\x1b", "\x00"]
    ]
    assert apply(spark, text.strip, samples) == [sample.strip() for sample in samples]
    assert apply(spark, text.words, samples) == [sample.split() for sample in samples]
    assert apply(spark, text.collapse_whitespace, samples) == [
        " ".join(sample.split()) for sample in samples
    ]


def test_section_ends_at_next_heading_after_blank_line(spark):
    cases = {
        "Drug ALLERGIES:\nnuts\neggs\n\nPlan: x": "nuts eggs",
        "Allergies: nuts\n\n1. eggs: mild\n\nPlan: x": "nuts  1. eggs: mild",
        "Allergies: nuts": "",
        "Allergies:\n\nPlan: rest\n\nDiet: x": "Plan: rest",
        "Allergies:\n\n\nPlan: rest\n\nDiet: x": "",
        "Allergies: [] none\n\nPlan: x": "[] none",
        "Allergies: first\n\nAllergies: second\n\nPlan: x": "first",
        "": "",
    }
    assert apply(spark, section_body_extractor(ALLERGIES), list(cases)) == [
        [body] for body in cases.values()
    ]


def test_single_pass_extraction_matches_per_heading_regex_search(spark):
    sections = [Section("", ("ab",)), Section("", ("b",)), Section("", ("cd", "ef"))]
    fragments = [
        "ab:",
        "AB:",
        "b:",
        "cd:",
        "Ef:",
        "\n\n",
        "\n\n",
        "#:",
        "$1",
        *"\n:# x1.\r𝛽",
    ]
    rng = random.Random(0)
    notes = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]

    def extract_body(note: str, section: Section) -> str:
        matches = (
            re.search(rf"{name}:(.+?)\n\n[^()\\|0-9.\n]+?:", note, re.I | re.S)
            for name in section.headings
        )
        return next(
            (match[1].replace("\n", " ").strip() for match in matches if match), ""
        )

    assert apply(spark, section_body_extractor(*sections), notes) == [
        [extract_body(note, section) for section in sections] for note in notes
    ]


@pytest.mark.parametrize("ending", ["\nPlan: x", ""])
def test_large_note_is_parsed_without_stack_overflow_or_rescanning(spark, ending):
    body = "allergies: nuts\n" * 200_000
    expected = body.replace("\n", " ").strip() if ending else ""
    assert apply(
        spark, section_body_extractor(ALLERGIES), [f"Allergies: {body}{ending}"]
    ) == [[expected]]


@pytest.mark.parametrize(
    "function, given, expected",
    [
        (
            text.scrub_label_leaks,
            "Patient died; the patient died.",
            "Patient died; the .",
        ),
        (text.scrub_label_leaks, "a\ndeceased\ndeceased\nb", "a\ndeceased\nb"),
        (text.strip_rule_characters, "BP 130/80 --- ok_", "BP 130/80 ok"),
        (
            lambda value: text.strip_rule_characters(value, "-3"),
            "BP 130/80 --- ok",
            "BP 1 0/80 ok",
        ),
        (text.drop_leading_question, "so. What is it? A rash.", " A rash."),
        (text.drop_leading_question, "A rash. What is it?", "A rash. What is it?"),
        (letters_only, "2. Follow-up  Étude ", "followup  étude"),
        (
            lambda value: normalize_heading(value, {"a p": "plan", "plan": "other"}),
            "a/p:",
            "plan",
        ),
    ],
)
def test_text_cleaning(spark, function, given, expected):
    assert apply(spark, function, [given]) == [expected]


def test_adjacent_elements_with_same_key_are_grouped(spark):
    arrays = [[], [1], [1, 3, 2, 5]]
    groups = apply(
        spark,
        lambda items: group_adjacent(items, lambda item: item % 2),
        arrays,
        "array<int>",
    )
    assert groups == [[], [[1]], [[1, 3], [2], [5]]]
