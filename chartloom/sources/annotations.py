"""Readers for manually annotated clinical records, each consisting of an XML note and a text file of heading spans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import evaluate_once
from chartloom.functions.headings import strip_suffix
from chartloom.functions.text import split_lines, words
from chartloom.functions.xml_notes import (
    has_dtd_declarations,
    extract_note_tags,
    extract_note_text,
    try_wrap_xml,
    apply_dtd_declarations,
)
from chartloom.operators.records import cut_at_headings
from chartloom.operators.relational import union_all
from chartloom.runtime import files
from chartloom.runtime.execution import partition_by, repartition_for_parallelism
from chartloom.runtime.files import Paths
from chartloom.sources.lines import (
    decode_path,
    folder_depth,
    relative_path_parts,
    require_non_empty,
)
from chartloom.sources.rules import read_synonyms
from chartloom.sources.tables import has_table, read_table

_RECORD_KEY = ["record_id", "set_name"]


def read_record_files(
    spark: SparkSession, paths: Paths, suffix: str, set_prefix: str = ""
) -> DataFrame:
    """Return ``record_id``, ``set_name`` and ``content`` for each file ending in ``suffix``.

    Reads the ``annotated_files`` table if it exists, and scans the folders otherwise. ``set_name`` is the file's folder
    relative to the input path, with ``set_prefix`` removed. It is empty for top-level files.
    """
    if has_table(spark, paths, "annotated_files"):
        files_df = read_table(spark, paths, "annotated_files").filter(
            F.col("file_name").endswith(suffix)
        )
    else:
        scan_dfs = [
            _read_files_under(spark, root, suffix, set_prefix)
            for root in files.as_path_list(paths)
        ]
        files_df = require_non_empty(union_all(scan_dfs), f"{suffix} files", paths)
    return files_df.select(
        strip_suffix(F.col("file_name")).alias("record_id"), "set_name", "content"
    )


def read_notes(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the verbatim ``text`` and the ``tags`` of each XML file. Both are null if it is not ``well_formed``."""
    xml_files_df = read_record_files(spark, paths, ".xml")
    notes_df = _with_text(
        repartition_for_parallelism(xml_files_df), _strip_declarations(xml_files_df)
    )
    tags = F.when(F.col("well_formed"), extract_note_tags("document"))
    return notes_df.select(*_RECORD_KEY, "well_formed", "text", tags.alias("tags"))


def read_spans(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the heading ``spans`` from each text file."""
    span_files_df = repartition_for_parallelism(read_record_files(spark, paths, ".txt"))
    return span_files_df.select(
        *_RECORD_KEY, evaluate_once(_parse_spans(F.col("content"))).alias("spans")
    )


def read_sectioned_records(
    spark: SparkSession,
    paths: Paths,
    synonym_file: str | None = None,
    span_paths: Paths | None = None,
    set_prefix: str = "",
) -> DataFrame:
    """Return one row per record, with the note split into ``sections`` at its heading spans.

    Each file is shuffled once, before parsing. For folder input, raises ``ValueError`` if no span file matches a note.
    """
    notes_df = read_record_files(spark, paths, ".xml", set_prefix)
    spans_df = read_record_files(
        spark, span_paths or paths, ".txt", set_prefix
    ).withColumnRenamed("content", "span_lines")
    if (
        not has_table(spark, paths, "annotated_files")
        and spans_df.join(notes_df, _RECORD_KEY, "left_semi").isEmpty()
    ):
        raise ValueError(
            "No span file has a note of the same name in the same set; check the folders and set_prefix"
        )
    records_df = partition_by(spans_df, *_RECORD_KEY).join(
        partition_by(notes_df, *_RECORD_KEY), _RECORD_KEY, "full"
    )
    records_df = _with_text(records_df, _strip_declarations(notes_df)).withColumn(
        "spans", evaluate_once(_parse_spans(F.col("span_lines")))
    )
    return cut_at_headings(records_df, read_synonyms(spark, paths, synonym_file))


def _read_files_under(
    spark: SparkSession, root: str, suffix: str, set_prefix: str
) -> DataFrame:
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    path = decode_path("_metadata.file_path")
    depth = folder_depth(files.qualify_path(spark, root))
    folder = F.array_join(
        relative_path_parts(F.regexp_replace(path, "/[^/]*$", ""), depth), "/"
    )
    set_name = F.substr(
        folder, F.when(folder.startswith(set_prefix), len(set_prefix) + 1).otherwise(1)
    )
    file_name = F.substring_index(path, "/", -1)
    return files_df.select(
        file_name.alias("file_name"),
        set_name.alias("set_name"),
        F.col("content").cast("string"),
    )


def _strip_declarations(notes_df: DataFrame) -> Column:
    """Return ``content`` without DTD declarations. Skips the Python UDF in the common case where no note has any."""
    content = F.col("content")
    return (
        content
        if notes_df.filter(has_dtd_declarations(content)).isEmpty()
        else apply_dtd_declarations(content)
    )


def _with_text(notes_df: DataFrame, content: Column) -> DataFrame:
    """Add the validated ``document``, its ``text`` and a ``well_formed`` flag, which is null if the note is missing."""
    parsed_df = notes_df.withColumn("document", evaluate_once(try_wrap_xml(content)))
    parsed_df = parsed_df.withColumn(
        "text", evaluate_once(extract_note_text("document"))
    )
    return parsed_df.withColumn(
        "well_formed", F.when(F.isnotnull("content"), F.isnotnull("text"))
    )


def _parse_spans(content: Column) -> Column:
    """Parse lines of the form ``<any> <any> <start> <end> <heading>`` into an array of spans, skipping other lines."""

    def is_offset(field: Column) -> Column:
        return field.rlike(r"\A[0-9]{1,9}\z")

    def parse_span(fields: Column, line_no: Column) -> Column:
        span = F.struct(
            fields[2].cast("int").alias("span_start"),
            line_no.alias("line_no"),
            fields[3].cast("int").alias("span_end"),
            F.lower(F.array_join(F.slice(fields, 5, F.size(fields)), " ")).alias(
                "heading"
            ),
        )
        return F.when(
            (F.size(fields) >= 5)
            & is_offset(F.get(fields, 2))
            & is_offset(F.get(fields, 3)),
            span,
        )

    return F.array_compact(
        F.transform(F.transform(split_lines(content), words), parse_span)
    )
