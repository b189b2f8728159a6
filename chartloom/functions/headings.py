"""Normalize section headings and extract record and patient ids from file names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant

# Characters replaced with a space in annotated headings. The range from # to = includes the digits.
_HEADING_PUNCTUATION = r'["#-=>?_|]'

_SUFFIX_LENGTH = len(".xml")
_PREDICTED_PREFIX_LENGTH = len("pred_")


def letters_only(heading: Column) -> Column:
    """Lowercase a heading and keep only letters and inner spaces, so "2. Follow-up" becomes "followup"."""
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(heading, F.lit(""))), r"[^\p{L} ]", "")
    )


def normalize_heading(heading: Column, synonyms: Mapping[str, str]) -> Column:
    """Replace a heading's punctuation with spaces, then apply a single synonym lookup.

    Repeated inner spaces are preserved because the synonym lists expect them.
    """
    cleaned = F.trim(F.regexp_replace(heading, _HEADING_PUNCTUATION, " "))
    return F.coalesce(constant(dict(synonyms), "map<string, string>")[cleaned], cleaned)


def strip_suffix(file_name: Column) -> Column:
    """Remove the dot and three-letter extension from a file name."""
    return F.left(file_name, F.length(file_name) - _SUFFIX_LENGTH)


def gold_record_id(file_ref: Column) -> Column:
    """Return the record id of a hand-labelled sentence, which is the stem of the file it references."""
    return strip_suffix(F.substring_index(file_ref, "/", -1))


def predicted_record_id(file_ref: Column) -> Column:
    """Return the record id of a sentence with a predicted header."""
    return F.substr(file_ref, F.lit(_PREDICTED_PREFIX_LENGTH + 1))


def extract_patient_id(record_id: Column) -> Column:
    """Extract the patient id from a record id of the form ``<patient>-<visit>``."""
    return F.substring_index(record_id, "-", 1)
