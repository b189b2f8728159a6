"""Jobs that process annotated clinic records.

The input is either a folder with the ``annotated_files`` and ``section_sentences`` tables, or the raw files. For raw
files, pass the XML note folders as ``input_path``, the span folders as ``span_path`` if they are separate, and any
other files through the job's own parameters. A note and its spans must be in subfolders whose names match after
``set_prefix`` is stripped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.draws import DATASET_SEED
from chartloom.functions.text import contains_any
from chartloom.operators import records
from chartloom.operators.routing import HeadingRouting
from chartloom.operators.splits import group_split
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.files import Paths
from chartloom.runtime.workspace import output_folder, stage
from chartloom.sources.annotations import read_notes, read_sectioned_records, read_spans
from chartloom.sources.csv_files import csv_writer
from chartloom.sources.reports import write_report
from chartloom.sources.rules import Rules, read_rule_lists
from chartloom.sources.sentences import read_sentences
from chartloom.sources.task_files import write_task_files


def read_xml_notes(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Read the verbatim text and tags of each XML note. A malformed file produces a row flagged as malformed."""
    return read_notes(spark, input_path)


def read_heading_spans(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Read the offsets of each heading in its note. Blank and malformed lines are skipped."""
    spans = read_spans(spark, input_path).select(
        "record_id", "set_name", F.inline("spans")
    )
    return spans.select(
        "record_id", "line_no", "set_name", "span_start", "span_end", "heading"
    )


def risk_factor_labels(spark: SparkSession, input_path: Paths) -> DataFrame:
    """Map the time-annotated risk-factor tags of each well-formed note to diagnosis groups."""
    labelled_df = records.risk_factors(read_xml_notes(spark, input_path)).filter(
        "well_formed"
    )
    return labelled_df.select("record_id", F.array_join("labels", ",").alias("labels"))


def annotated_sections(
    spark: SparkSession,
    input_path: Paths,
    *,
    span_path: Paths | None = None,
    set_prefix: str = "",
    synonym_file: str | None = None,
) -> DataFrame:
    """Split each note into cleaned sections at its annotated headings, and normalize the heading names."""
    sections = read_sectioned_records(
        spark, input_path, synonym_file, span_path, set_prefix
    ).select("record_id", F.posexplode("sections").alias("section_no", "part"))
    return sections.select("record_id", "section_no", "part.heading", "part.body")


def annotated_admission_notes(
    spark: SparkSession,
    input_path: Paths,
    output_dir: str | None = None,
    *,
    span_path: Paths | None = None,
    set_prefix: str = "",
    synonym_file: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Extract the admission sections of each note, and report records whose note is missing or malformed."""
    folder = output_folder(spark, output_dir, "annotated_admission_notes")
    sectioned_df = read_sectioned_records(
        spark, input_path, synonym_file, span_path, set_prefix
    )
    texts = _select_marked_records(
        sectioned_df, folder, rules or input_path, ["admission_text"]
    )
    return texts.select("record_id", "subject_id", "admission_text")


def annotated_note_pairs(
    spark: SparkSession,
    input_path: Paths,
    output_dir: str | None = None,
    *,
    span_path: Paths | None = None,
    set_prefix: str = "",
    synonym_file: str | None = None,
    rules: Rules | None = None,
    seed: int = DATASET_SEED,
) -> DataFrame:
    """Pair each note's admission and discharge sections, and write them as CSV, split 70/10/20 by patient."""
    folder = output_folder(spark, output_dir, "annotated_pairs")
    text_cols = ["admission_text", "discharge_text"]
    sectioned_df = read_sectioned_records(
        spark, input_path, synonym_file, span_path, set_prefix
    )
    texts = _select_marked_records(
        sectioned_df, folder, rules or input_path, text_cols
    ).filter(F.col("discharge_text") != "")
    pairs = group_split(
        texts.select(F.col("record_id").alias("id"), "subject_id", *text_cols),
        "subject_id",
        seed,
    )
    write_task_files(pairs, files.join(folder, "csv"), ["id", *text_cols], seed)
    return pairs


def sentences_to_sections(
    spark: SparkSession, input_path: str, *, rules: Rules | None = None
) -> DataFrame:
    """Group each record's sentences into sections by predicted header."""
    routing = HeadingRouting(
        *read_rule_lists(
            spark, rules or input_path, "predicted_admission", "predicted_discharge"
        )
    )
    return records.gather_sections(
        read_sentences(spark, {records.PREDICTED_LAYOUT: input_path}), routing
    )


def risk_factor_dataset(
    spark: SparkSession,
    input_path: Paths,
    output_dir: str | None = None,
    *,
    gold_csv: str | None = None,
    gold_tsv: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Build the external test set from hand-labelled admission sentences and each record's risk factors.

    Writes the dataset as CSV under ``risk_factors/``, with a report of records whose note is missing or malformed.
    """
    folder = output_folder(spark, output_dir, "risk_factors")
    (headers,) = read_rule_lists(spark, rules or input_path, "gold_admission")
    sentences = read_sentences(
        spark, {"gold_csv": gold_csv or input_path, "gold_tsv": gold_tsv or input_path}
    )
    labelled_df = stage(
        records.label_gold_records(
            sentences, read_xml_notes(spark, input_path), headers
        ),
        "records",
    )
    dataset = labelled_df.filter(F.col("labels") != "").drop("problem")
    invalid_df = labelled_df.filter(F.isnotnull("problem")).select(
        "layout", "patient_id", "problem"
    )
    run_concurrently(
        spark,
        partial(csv_writer(dataset.drop("layout")).save, files.join(folder, "csv")),
        partial(write_report, invalid_df, folder, "unusable_records"),
    )
    return dataset


def _select_marked_records(
    sectioned_df: DataFrame, folder: str, rules: Rules | Paths, text_cols: list[str]
) -> DataFrame:
    """Return records whose admission text contains a marker, with ``text_cols``, and report unusable records."""
    admission_headings, discharge_headings, markers = read_rule_lists(
        sectioned_df.sparkSession,
        rules,
        "annotated_admission",
        "annotated_discharge",
        "annotated_markers",
    )
    texts = records.annotated_sides(
        sectioned_df, HeadingRouting(admission_headings, discharge_headings)
    )
    texts = stage(
        texts.select("record_id", "set_name", "problem", "subject_id", *text_cols),
        "records",
    )
    invalid_df = texts.filter(F.isnotnull("problem")).select(
        "record_id", "set_name", "problem"
    )
    write_report(invalid_df, folder, "unusable_records")
    return texts.filter(contains_any(F.col("admission_text"), markers))
