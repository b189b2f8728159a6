"""Tests for spelling groups against a brute-force reference. The words are synthetic and deliberately misspelt."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.llm import queries
from chartloom.llm.fm_index import (
    LEFTWARDS,
    RIGHTWARDS,
    BidirectionalIndex,
    build_delimited_texts,
    build_suffix_array,
)
from chartloom.llm.spelling import (
    SpellingConfig,
    _assign_tiles,
    group_spellings,
    find_edit_neighbours,
    extract_word_occurrences,
)
from chartloom.operators.relational import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    lower_ascii,
    collect_sorted_tuples,
)
from tests.llm.plain_spelling import brute_force_groups, brute_force_neighbours
from tests.support import data_dir, read_table_rows


def extract_letter_runs(texts) -> list[str]:
    return [run for text in texts for run in re.findall("[a-zÀ-ÿ]+", lower_ascii(text))]


def random_words(seed: int, alphabet: str, n_words: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(n_words)
        }
    )


def vocabulary(spark, words):
    return literal_table(
        spark, [(word, len(word)) for word in words], "word string, n bigint"
    )


@pytest.mark.parametrize("text", ["", "a" * 300, "abab" * 70 + "c", "mississippi"])
def test_suffix_array_is_sorted(text):
    terminated = [*text.encode(), 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


def test_match_intervals_are_independent_of_extension_order():
    (words,) = build_delimited_texts(random_words(0, "abc", 200, 7))
    index = BidirectionalIndex(words, 5)
    text = words.symbols.tolist()
    for start, seed_pos in product(range(0, 200, 17), range(4)):
        pattern = text[start : start + 4]
        match = index.empty_matches(np.zeros(1, int))
        for pos in sorted(range(4), key=lambda pos: abs(pos - seed_pos)):
            match = index.extend(
                match,
                np.array([pattern[pos]]),
                LEFTWARDS if pos < seed_pos else RIGHTWARDS,
            )
        for rank, step in ((match.rank, 1), (match.mirror_rank, -1)):
            windows = [text[::step][pos : pos + 4] for pos in range(len(text) + 1)]
            assert rank[0] == sum(window < pattern[::step] for window in windows)
            assert match.size[0] == windows.count(pattern[::step])


@pytest.mark.parametrize(
    "letters, longest, index_symbols",
    [("ab", 10, 2**19), ("abc", 7, 500), ("aé\x00語😀 ", 4, 2**19), ("a", 40, 100)],
)
def test_finds_each_single_edit_pair_once_per_direction(
    spark, letters, longest, index_symbols
):
    words = random_words(1, letters, 1500, longest)
    expected = [
        (word, neighbour, len(neighbour))
        for word, neighbours in brute_force_neighbours(words).items()
        for neighbour in neighbours
    ]
    assert collect_sorted_tuples(
        find_edit_neighbours(vocabulary(spark, words), index_symbols)
    ) == sort_null_safe(expected)


def test_skewed_prefix_is_split_across_tiles_without_losing_pairs(spark):
    words = [
        "common" + "".join(suffix) for suffix in product("abc", repeat=6)
    ] + random_words(2, "xyz", 300, 8)
    tiles = (
        _assign_tiles(vocabulary(spark, words), 1000)
        .filter("indexed")
        .groupBy("shard", "index_part", "query_part")
    )
    assert (
        max(size for *_, size in tiles.agg(F.sum(F.length("word") + 1)).collect())
        < 2500
    )
    expected = [
        (word, neighbour)
        for word, neighbours in brute_force_neighbours(words).items()
        for neighbour in neighbours
    ]
    assert collect_sorted_tuples(
        find_edit_neighbours(vocabulary(spark, words), 1000), "word", "near"
    ) == sort_null_safe(expected)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "colour": 48,
        "color": 24,
        "coler": 12,
        "caler": 6,
        "calers": 3,
        "dolor": 13,
        "colur": 2,
        "tree": 90,
    }
    counts |= {"batch": 8, "catch": 8, "hatch": 4, "Élans": 3, "élans": 5}
    text = ", ".join(
        word.replace("c", "C") for word, n in counts.items() for _ in range(n)
    )
    assert collect_sorted_tuples(
        group_spellings(extract_word_occurrences(documents(spark, [(1, text)])))
    ) == sort_null_safe(
        [
            ("colour", None, "colour", 48, 1, None),
            ("color", "colour", "colour", 24, 3, 48),
            ("coler", "color", "colour", 12, 2, 24),
            ("caler", "coler", "colour", 6, 2, 12),
            ("calers", "caler", "colour", 3, 1, 6),
            ("dolor", None, "dolor", 13, 1, None),
            ("batch", None, "batch", 8, 2, None),
            ("catch", None, "catch", 8, 2, None),
            ("hatch", "batch", "batch", 4, 2, 8),
            ("Élans", None, "Élans", 3, 1, None),
            ("élans", None, "élans", 5, 1, None),
        ]
    )


def test_edge_case_rows_match_brute_force(spark):
    groups = group_spellings(
        extract_word_occurrences(documents(spark, EDGE_CASE_ROWS)),
        SpellingConfig(min_length=3),
    )
    assert collect_sorted_tuples(groups) == sort_null_safe(
        brute_force_groups(
            extract_letter_runs(text for _, text in EDGE_CASE_ROWS), min_length=3
        )
    )


def test_handles_very_long_and_null_words(spark):
    isolated_word = "z" * 300_000
    long_word = "ab" * 1000
    rows = (
        [(isolated_word,)] * 3
        + [(long_word,)] * 6
        + [(long_word[:1500] + long_word[1501:],)] * 3
        + [(None,)] * 5
    )
    groups = group_spellings(documents(spark, rows, "word string"))
    lengths = groups.select(F.length("word"), F.length("root"), "n_near")
    assert collect_sorted_tuples(lengths) == sort_null_safe(
        [(300_000, 300_000, 0), (2000, 2000, 1), (1999, 2000, 1)]
    )


def test_empty_input_returns_no_groups(spark):
    groups = group_spellings(extract_word_occurrences(documents(spark, [])))
    assert (
        groups.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and groups.isEmpty()
    )


def test_rejects_form_ratio_of_one():
    with pytest.raises(ValueError, match="more frequent"):
        SpellingConfig(form_ratio=1)


def test_spelling_variants_match_brute_force_on_sample_documents(spark):
    texts = [row["text"] for row in read_table_rows(data_dir("sf0.001"), "documents")]
    assert collect_sorted_tuples(
        queries.spelling_variants(spark, data_dir("sf0.001"))
    ) == sort_null_safe(brute_force_groups(extract_letter_runs(texts)))
