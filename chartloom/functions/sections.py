"""Cutting named sections out of a discharge summary and writing them back as titled blocks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.text import replace_literals, strip


@dataclass(frozen=True)
class Section:
    """A section's output title and the headings that identify it, in priority order."""

    title: str
    headings: tuple[str, ...]
    essential: bool = False


# The admission or discharge part of a note is usable if at least one of its essential sections is non-empty.
ADMISSION_SECTIONS = (
    Section("CHIEF COMPLAINT", ("chief complaint",), essential=True),
    Section("PRESENT ILLNESS", ("present illness",), essential=True),
    Section("MEDICAL HISTORY", ("medical history",), essential=True),
    Section("MEDICATION ON ADMISSION", ("medications on admission",)),
    Section("ALLERGIES", ("allergies",)),
    Section("PHYSICAL EXAM", ("physical exam",)),
    Section("FAMILY HISTORY", ("family history",)),
    Section("SOCIAL HISTORY", ("social history",)),
)

# Text pairs use the same eight sections, but accept an alternative heading for two of them.
PAIR_ADMISSION_SECTIONS = (
    *ADMISSION_SECTIONS[:4],
    Section("ALLERGIES", ("allergy", "allergies")),
    Section("PHYSICAL EXAM", ("physical exam", "physical examination")),
    *ADMISSION_SECTIONS[6:],
)

DISCHARGE_SECTIONS = (
    Section("MAJOR SURGICAL / INVASIVE PROCEDURE", ("procedure",)),
    Section("PERTINENT RESULTS", ("pertinent results",)),
    Section("HOSPITAL COURSE", ("hospital course",), essential=True),
    Section("DISCHARGE MEDICATIONS", ("discharge medications", "discharge medication")),
    Section(
        "DISCHARGE DIAGNOSES",
        ("discharge diagnosis", "discharge diagnoses"),
        essential=True,
    ),
    Section("DISCHARGE CONDITION", ("discharge condition",)),
)

# Characters not allowed in a heading. Excluding digits and dots stops numbered list items from ending a section.
_NON_HEADING_CHARS = r"()\\|0-9.\n"
_NEXT_HEADING = rf"\n\n[^{_NON_HEADING_CHARS}][^{_NON_HEADING_CHARS}:]*+:"
# Matches line by line without backtracking, giving linear time and constant stack depth for notes of any length.
_BODY = rf"(?s:.)(?>[^\n]*)(?:(?!{_NEXT_HEADING})\n(?>[^\n]*))*+"
# Safe as a delimiter: it contains a match for _NEXT_HEADING, so it cannot occur inside a section body.
_BODY_SEPARATOR = "#\n\n#:"


def find_sections(text: Column | str, sections: Sequence[Section]) -> Column:
    """Map each heading to the raw text between its first occurrence and the next heading that follows a blank line.

    Headings match anywhere in the text, ignoring ASCII case. A missing heading or an unterminated section maps to "".

    All headings are found in a single pass, which is several times faster than one search per heading: the regex
    advances from colon to colon and checks for each heading with a lookbehind. A heading's empty ``seen`` group matches
    only while it is unset, so later occurrences are skipped.
    """
    headings = list(
        dict.fromkeys(heading for section in sections for heading in section.headings)
    )
    captures = "".join(
        rf"(?:(?<=(?i:\Q{heading}:\E))(?<seen{i}>(?!\k<seen{i}>))(?=(?<body{i}>{_BODY})\n|))?+"
        for i, heading in enumerate(headings)
    )
    template = _BODY_SEPARATOR.join(f"${{body{i}}}" for i in range(len(headings)))
    bodies = F.split(
        F.regexp_replace(text, rf"\A(?:(?>[^:]*):{captures})*+[^:]*", template),
        _BODY_SEPARATOR,
    )
    return F.map_from_arrays(constant(headings, "array<string>"), bodies)


def section_body(section_map: Column, section: Section) -> Column:
    """Return a section's text as a single line, using the first of its headings with text in ``section_map``."""
    raw_body = section_map[section.headings[-1]]
    for heading in reversed(section.headings[:-1]):
        raw_body = F.when(section_map[heading] != "", section_map[heading]).otherwise(
            raw_body
        )
    return strip(replace_literals(raw_body, [("\n", " ")]))


def has_essential_section(section_map: Column, sections: Sequence[Section]) -> Column:
    """Check whether any essential section has a non-empty body."""
    return (
        F.concat(
            *[
                section_body(section_map, section)
                for section in sections
                if section.essential
            ]
        )
        != ""
    )


def render_sections(section_map: Column, sections: Sequence[Section]) -> Column:
    """Render sections as ``TITLE: body`` blocks separated by blank lines. Empty sections keep their title."""
    blocks = [
        F.concat(F.lit(f"{section.title}: "), section_body(section_map, section))
        for section in sections
    ]
    return F.concat_ws("\n\n", *blocks)
