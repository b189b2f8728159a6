"""Jobs that ingest, validate and preprocess hospital notes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.draws import DATASET_SEED
from chartloom.operators import notes, quality, splits
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import output_folder, store
from chartloom.sources.hospital import Hospital
from chartloom.sources.reports import write_report
from chartloom.sources.tables import table_path
from chartloom.sources.task_files import write_roster


def ingest_hospital_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hospital's CSV exports as typed tables under ``hospital/``, and return the notes.

    Downstream jobs then benefit from column pruning and parallel reads, and avoid reparsing the CSV files.
    """
    folder = output_folder(spark, output_dir, "hospital")
    tables = Hospital(spark, input_dir, exports_only=True).tables()
    run_concurrently(
        spark,
        *[partial(store, df, table_path(folder, name)) for name, df in tables.items()]
    )
    return Hospital(spark, folder).notes().drop("storetime")


def validate_hospital_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the invalid notes, stays, codes and roster rows that the dataset jobs would drop or mislabel."""
    return quality.run_quality_checks(*Hospital(spark, input_dir).tables().values())


def approx_note_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate patient counts, distinct text counts and note lengths per category.

    Use the estimates to size a dataset build and choose a sequence length.
    """
    return quality.profile_notes(Hospital(spark, input_dir).notes())


def dedup_note_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate notes by exact text across all patients and categories, keeping the latest and counting copies."""
    return notes.deduplicate_notes(
        Hospital(spark, input_dir).notes().drop("storetime", "description")
    )


def consolidate_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Make one discharge summary per admission: no newborns, no copied texts, and addenda joined to their report."""
    hospital = Hospital(spark, input_dir)
    return notes.consolidate_summaries(hospital.notes(), hospital.admissions())


def admission_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cut each discharge summary down to the eight sections that were known when the patient was admitted."""
    hospital = Hospital(spark, input_dir)
    return notes.admission_texts(hospital.notes(), hospital.admissions())


def extract_note_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each summary into its eight admission sections and six discharge sections, one per row."""
    return notes.explode_sections(consolidate_notes(spark, input_dir))


def split_by_roster(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each note to its patient's split, and report patients listed in multiple splits."""
    hospital = Hospital(spark, input_dir)
    roster = hospital.roster()
    write_report(
        splits.roster_conflicts(roster),
        output_folder(spark, output_dir, "note_splits"),
        "roster_conflicts",
    )
    return splits.split_by_roster(
        hospital.notes().select("row_id", "subject_id", "hadm_id"), roster
    )


def patient_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DATASET_SEED
) -> DataFrame:
    """Randomly split admitted patients 70/10/20 into train/val/test, and return each admission's split.

    The patient assignments are written under ``roster/``.
    """
    admissions = Hospital(spark, input_dir).admissions().select("hadm_id", "subject_id")
    split_assignments = splits.group_split(admissions, "subject_id", seed)
    write_roster(split_assignments, output_folder(spark, output_dir, "roster"))
    return split_assignments
