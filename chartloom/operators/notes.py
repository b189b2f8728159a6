"""Consolidation of raw clinical notes into one text per admission."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import evaluate_once, let, concat_ordered
from chartloom.functions.sections import (
    ADMISSION_SECTIONS,
    DISCHARGE_SECTIONS,
    PAIR_ADMISSION_SECTIONS,
    Section,
    find_sections,
    has_essential_section,
    render_sections,
    section_body,
)
from chartloom.functions.text import strip
from chartloom.operators.relational import latest_per_key

SUMMARY_CATEGORY = "Discharge summary"
REPORT_DESCRIPTION = "Report"
EXCLUDED_ADMISSION_TYPES = ("NEWBORN",)


def note_order() -> Column:
    """Return the chronological sort key for notes: chart date (nulls last), then ``row_id``."""
    return F.struct(F.isnull("chartdate").alias("undated"), "chartdate", "row_id")


def text_hash() -> Column:
    """Return the 32-byte SHA-256 digest of a note's text, for use as a grouping or join key."""
    return F.unhex(F.sha2("text", 256))


def eligible_admissions(
    df: DataFrame, excluded_types: Sequence[str] = EXCLUDED_ADMISSION_TYPES
) -> DataFrame:
    """Filter out admissions of an excluded type, keeping those with a null type."""
    admission_type = F.col("admission_type")
    return df.filter(admission_type.isNull() | ~admission_type.isin(*excluded_types))


def discharge_summaries(notes_df: DataFrame) -> DataFrame:
    """Return the discharge summary reports and addenda with non-null text."""
    summaries_df = notes_df.filter(
        (F.col("category") == SUMMARY_CATEGORY) & F.isnotnull("text")
    )
    return summaries_df.select(
        "row_id", "subject_id", "hadm_id", "chartdate", "description", "text"
    )


def cohort_summaries(notes_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    """Return the discharge summaries of eligible admissions."""
    return discharge_summaries(notes_df).join(
        eligible_admissions(admissions_df), "hadm_id", "left_semi"
    )


def deduplicate_notes(notes_df: DataFrame) -> DataFrame:
    """Deduplicate notes by exact text across all patients, keeping the latest and counting copies in ``n_copies``."""
    n_copies = F.count("*").alias("n_copies")
    return latest_per_key(
        notes_df.filter(F.isnotnull("text")), [text_hash()], note_order(), n_copies
    )


def last_report() -> Column:
    """Aggregate an admission's notes to the row id, patient and date of its latest report, or null if it has none."""
    report_order = F.when(F.col("description") == REPORT_DESCRIPTION, note_order())
    return F.max_by(F.struct("row_id", "subject_id", "chartdate"), report_order)


def merged_text() -> Column:
    """Aggregate an admission's notes into one text, in chronological order and separated by blank lines."""
    return strip(concat_ordered("text", note_order(), "\n\n"))


def merge_admission_notes(notes_df: DataFrame) -> DataFrame:
    """Concatenate each admission's notes chronologically, keeping the row id, patient and date of its latest report.

    An admission is dropped if it has only addenda, or if its latest report has a null ``subject_id``.
    """
    merged_df = notes_df.groupBy("hadm_id").agg(
        last_report().alias("report"), merged_text().alias("text")
    )
    return merged_df.select("hadm_id", "report.*", "text").filter(
        F.isnotnull("subject_id")
    )


def consolidate_summaries(notes_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    """One discharge summary per eligible admission, without the texts that were filed again later."""
    return merge_admission_notes(
        deduplicate_notes(cohort_summaries(notes_df, admissions_df))
    )


def has_admission_text(sections: Sequence[Section] = ADMISSION_SECTIONS) -> Column:
    """Return whether ``extract_admission_sections`` would keep a note."""
    essential = [section for section in sections if section.essential]
    return let(
        find_sections("text", essential),
        lambda parsed: has_essential_section(parsed, essential),
    )


def extract_admission_sections(
    notes_df: DataFrame, sections: Sequence[Section] = ADMISSION_SECTIONS
) -> DataFrame:
    """Replace ``text`` with the sections known at admission, dropping notes that have no essential section."""
    parsed = F.col("found")
    valid_df = _with_parsed_sections(notes_df, sections).filter(
        has_essential_section(parsed, sections)
    )
    return valid_df.withColumn("text", render_sections(parsed, sections)).drop("found")


def admission_texts(
    notes_df: DataFrame, admissions_df: DataFrame, admission_only: bool = True
) -> DataFrame:
    """Return the model input text for each admission: either its admission sections or its full summary."""
    summaries_df = consolidate_summaries(notes_df, admissions_df).select(
        "hadm_id", "subject_id", "text"
    )
    return extract_admission_sections(summaries_df) if admission_only else summaries_df


def admissions_with_text(notes_df: DataFrame, admissions_df: DataFrame) -> DataFrame:
    """Return the rows of ``admission_texts`` with an empty ``text``, for jobs that only need counts."""
    valid_df = consolidate_summaries(notes_df, admissions_df).filter(
        has_admission_text()
    )
    return valid_df.select("hadm_id", "subject_id", F.lit("").alias("text"))


def explode_sections(
    summaries_df: DataFrame,
    sections: Sequence[Section] = PAIR_ADMISSION_SECTIONS + DISCHARGE_SECTIONS,
) -> DataFrame:
    """Return one row per admission and section, with an empty ``body`` for missing sections."""
    parsed = F.col("found")
    section_structs = [
        F.struct(
            F.lit(section_no).alias("section_no"),
            F.lit(section.headings[0]).alias("section"),
            section_body(parsed, section).alias("body"),
        )
        for section_no, section in enumerate(sections)
    ]
    return _with_parsed_sections(summaries_df, sections).select(
        "hadm_id", F.inline(F.array(*section_structs))
    )


def build_summary_pairs(summaries_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split each summary into ``text_admission`` and ``text_discharge``.

    A summary is dropped unless both sides have an essential section.
    """
    parsed = F.col("found")
    valid_df = _with_parsed_sections(
        summaries_df, PAIR_ADMISSION_SECTIONS + DISCHARGE_SECTIONS
    ).filter(
        has_essential_section(parsed, PAIR_ADMISSION_SECTIONS)
        & has_essential_section(parsed, DISCHARGE_SECTIONS)
    )
    return valid_df.select(
        F.col("hadm_id").alias("id"),
        "subject_id",
        render_sections(parsed, PAIR_ADMISSION_SECTIONS).alias("text_admission"),
        render_sections(parsed, DISCHARGE_SECTIONS).alias("text_discharge"),
        *passthrough_cols,
    )


def _with_parsed_sections(
    notes_df: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    return notes_df.withColumn("found", evaluate_once(find_sections("text", sections)))
