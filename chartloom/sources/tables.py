"""Schemas and readers for the Parquet input tables. Table ``x`` is a file or folder at ``<folder>/x.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime import files, manifest

SECTIONS_TYPE = "array<struct<heading: string, content: string>>"
ANNOTATIONS_TYPE = (
    "array<struct<section_heading: string, section_label: string, aspect: string, focus: string,"
    " span_begin: int, span_length: int>>"
)

SCHEMAS = {
    "note_events": (
        "row_id bigint, subject_id bigint, hadm_id bigint, chartdate date, storetime timestamp_ntz,"
        " category string, description string, text string"
    ),
    "admissions": (
        "hadm_id bigint, row_id bigint, subject_id bigint, admission_type string, admittime timestamp_ntz,"
        " dischtime timestamp_ntz, hospital_expire_flag int"
    ),
    "admission_codes": (
        "row_id bigint, code_system string, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string"
    ),
    "code_titles": "row_id bigint, code_system string, icd9_code string, short_title string, long_title string",
    "patient_roster": "subject_id bigint, split string",
    "annotated_files": "file_name string, set_name string, content string",
    "section_sentences": "line_id bigint, layout string, file_ref string, header string, sentence string",
    "transcriptions": f"doc_id bigint, sections {SECTIONS_TYPE}",
    "articles": f"doc_id bigint, source string, text string, annotations {ANNOTATIONS_TYPE}",
    "corpus_files": "file_name string, source string, split string, content string",
    "model_outputs": (
        "output_id bigint, task string, run_name string, step int, split string, example_id bigint, truth string,"
        " true_value double, logits array<double>"
    ),
    "rule_lists": "list_name string, pos int, entry string, maps_to string",
    "networks": "network_id bigint, task string, content binary",
}


def table_path(folder: str, table: str) -> str:
    """Return the path of the named table in ``folder``."""
    return files.join(folder, f"{table}.parquet")


def has_table(spark: SparkSession, paths: files.Paths, table: str) -> bool:
    """Return whether ``paths`` is a single folder containing the named table."""
    return isinstance(paths, str) and files.exists(spark, table_path(paths, table))


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """Compute a fingerprint for detecting changes to a folder's tables, rosters, exports and JSON documents."""
    table_glob = "{" + ",".join(SCHEMAS) + "}"
    other_files = [
        files.join(folder, name) for name in ("roster", "*.{csv,tsv,json,ndjson}*")
    ]
    return manifest.fingerprint(spark, [table_path(folder, table_glob), *other_files])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
