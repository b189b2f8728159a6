"""Text cleaning expressions. Whitespace always means Unicode whitespace, as defined by ``str.isspace``."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
# The same characters, for use inside a Java regex character class.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Characters used to draw horizontal rules and table borders in clinic notes.
RULE_CHARACTERS = "-{}+|*_"

# Phrases that leak the mortality label, as (phrase, replacement) pairs applied in order.
DEATH_PHRASES = (
    ("patient died", ""),
    ("patient deceased", ""),
    ("\ndeceased\n", "\n"),
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. ``trim`` would remove only plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{SPACE}]")


def words(text: Column | str) -> Column:
    """Split text into whitespace-separated words."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), 0)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{SPACE}]+", " "))


def replace_literals(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order, each in a single pass."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )


def remove_literals(text: Column, substrings: Iterable[str]) -> Column:
    """Remove literal substrings, such as boilerplate, in order."""
    return replace_literals(text, [(substring, "") for substring in substrings])


def to_single_line(text: Column) -> Column:
    """Replace each newline and each carriage return with a space."""
    return replace_literals(text, [("\n", " "), ("\r", " ")])


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. Normalizing to LF first allows a single-character split, which avoids a regex."""
    return F.split(replace_literals(text, [("\r\n", "\n"), ("\r", "\n")]), "\n")


def strip_rule_characters(text: Column, characters: str = RULE_CHARACTERS) -> Column:
    """Replace rule and table border characters with spaces, then collapse whitespace."""
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in characters)
    return F.trim(F.regexp_replace(text, f"[{escaped}{SPACE}]+", " "))


def scrub_label_leaks(
    text: Column, phrases: Iterable[tuple[str, str]] = DEATH_PHRASES
) -> Column:
    """Remove phrases that would leak the outcome label to a model."""
    return replace_literals(text, phrases)


def drop_leading_question(text: Column) -> Column:
    """If the first sentence is a question, remove everything up to and including its question mark.

    The first sentence starts at the first uppercase ASCII letter.
    """
    return F.regexp_replace(text, r"\A[^A-Z]*+[A-Z][^.!?]*+\?", "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )
