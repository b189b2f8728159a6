"""Expressions for ICD-9 codes, their titles and the labels derived from them."""

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant, let
from chartloom.functions.text import words

DIAGNOSIS = "diagnosis"
PROCEDURE = "procedure"
CODE_SYSTEMS = (DIAGNOSIS, PROCEDURE)

SHORT_DIGITS = 3
LONG_DIGITS = 4

# Maps each risk-factor tag in an annotated clinic record to its diagnosis group.
RISK_FACTOR_CODES = {
    "HYPERTENSION": "401",
    "HYPERLIPIDEMIA": "272",
    "CAD": "414",
    "DIABETES": "250",
    "OBESE": "278",
}

_TITLE_PUNCTUATION = string.punctuation.replace("\\", "")


def truncate_code(code: Column, digits: int, system: Column) -> Column:
    """Truncate a code to ``digits`` characters, not counting the V or E prefix of some diagnosis codes."""
    has_letter_prefix = (system == DIAGNOSIS) & (
        code.startswith("V") | code.startswith("E")
    )
    return F.left(code, has_letter_prefix.cast("int") + digits)


def without_leading_zeros(code: Column) -> Column:
    """Strip leading zeros from an all-digit code, as if it were parsed as a number. Other codes are unchanged."""
    return F.regexp_replace(code, r"\A0+(?=[0-9]+\z)", "")


def tokenize_title(title: Column | str, stop_words: Sequence[str]) -> Column:
    """Return the distinct lowercase words in a code's title, excluding stop words.

    Punctuation is removed, so a hyphenated term becomes a single word.
    """
    cleaned = F.lower(F.translate(title, _TITLE_PUNCTUATION, ""))
    return F.array_except(words(cleaned), constant(list(stop_words), "array<string>"))


def label_indices(labels: Column, vocabulary: Sequence[str]) -> Column:
    """Return the sorted 0-based indices of the vocabulary entries that appear in ``labels``."""
    indices_by_label = defaultdict(list)
    for index, entry in enumerate(vocabulary):
        indices_by_label[entry].append(index)
    known_labels = F.array_intersect(
        constant(list(indices_by_label), "array<string>"), labels
    )
    index_lookup = constant(indices_by_label, "map<string, array<int>>")
    return F.sort_array(
        F.flatten(F.transform(known_labels, lambda label: index_lookup[label]))
    )


def multi_hot_encode(indices: Column, size: int) -> Column:
    """Return a 0/1 vector with ones at the sorted ``indices``, built from the runs of zeros between them."""

    def build_runs(ends: Column) -> Column:
        def build_run(end: Column, i: Column) -> Column:
            return F.concat(
                F.array_repeat(
                    F.lit(0), end - F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))
                ),
                F.lit([1]),
            )

        return F.transform(ends, build_run)

    return F.slice(
        F.flatten(let(F.concat(indices, F.lit([size])), build_runs)), 1, size
    )


def split_labels(labels: Column) -> Column:
    """Split a comma-separated label string into an array. An empty string gives an empty array."""
    return F.when(labels == "", F.array()).otherwise(F.split(labels, ","))
