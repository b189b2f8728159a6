"""Readers and writers for a labelled task's files: CSV per split, a label list and a patient roster."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.relational import literal_table, union_sources
from chartloom.operators.shuffling import shuffle_within_splits
from chartloom.operators.splits import SPLITS
from chartloom.runtime import files, manifest
from chartloom.runtime.execution import collect_bounded, run_concurrently
from chartloom.sources.csv_files import CsvColumn, CsvFiles, csv_writer
from chartloom.sources.lines import FileNames
from chartloom.sources.rules import read_settings_file

MAX_LABELS = 1_000_000


def write_task_files(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    seed: int,
    quote_all: bool = True,
) -> None:
    """Write a materialized table's ``columns`` as CSV under ``split=<name>/``, shuffled by the first column.

    Reading a split's part files in file name order yields the rows in shuffled order.
    """
    shuffled = shuffle_within_splits(rows, columns[:1], seed)
    csv_writer(shuffled.select(*columns, "split"), quote_all).partitionBy("split").save(
        path
    )


def read_task_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    label_column: str,
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Read the file or folder of each split into ``id``, ``split``, ``text``, the unparsed ``label`` and ``row_name``.

    ``id`` is null unless a file has an integer column of that name. ``row_name`` identifies the source row: it is the
    raw ID or, if any file lacks an ``id`` column, ``<file>:<row>`` with a zero-based row index per file.
    """
    if not paths:
        return literal_table(
            spark,
            [],
            "id bigint, split string, text string, label string, row_name string",
        )

    loaders = [
        partial(CsvFiles, spark, path, delimiter, quote) for path in paths.values()
    ]
    sources = dict(zip(paths, run_concurrently(spark, *loaders)))
    numeric_id = CsvColumn("id", "id", "bigint", required=False)
    raw_id = CsvColumn("id", "row_name", required=False)
    columns = [
        numeric_id,
        CsvColumn("text", "text"),
        CsvColumn(label_column, "label"),
        raw_id,
    ]
    rows = union_sources(
        {split: source.read(columns) for split, source in sources.items()}, "split"
    )
    if not all(source.all_have(numeric_id) for source in sources.values()):
        rows = rows.withColumn(
            "row_name", _file_position_id(spark, list(paths.values()))
        )
    return rows.fillna("", ["text", "label"]).select(
        "id", "split", "text", "label", "row_name"
    )


def read_note_files(
    spark: SparkSession, path: str, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """Read ``text`` from CSV files without requiring labels. ``id`` is derived like a task file's ``row_name``."""
    source = CsvFiles(spark, path, delimiter, quote)
    raw_id = CsvColumn("id", "id", required=False)
    row_id = F.col("id") if source.all_have(raw_id) else _file_position_id(spark, path)
    return source.read([raw_id, CsvColumn("text", "text")]).select(
        row_id.alias("id"), "text"
    )


def label_list(vocabulary: DataFrame) -> list[str]:
    """Collect the labels of one vocabulary, ordered by ``label_idx``."""
    rows = collect_bounded(
        vocabulary.select("label_idx", "label"), MAX_LABELS, "labels"
    )
    return [label for _, label in sorted(rows)]


def write_label_file(vocabulary: DataFrame, path: str) -> None:
    """Write one vocabulary as a single line of space-separated labels."""
    files.write_bytes(
        vocabulary.sparkSession, path, " ".join(label_list(vocabulary)).encode()
    )


def read_label_list(spark: SparkSession, labels: Sequence[str] | str) -> list[str]:
    """Return labels given either inline or as the path of a file with one space-separated line."""
    if not isinstance(labels, str):
        return [str(label) for label in labels]
    line = read_settings_file(spark, labels).rstrip("\r\n")
    return line.split(" ") if line else []


def write_roster(rows: DataFrame, folder: str) -> None:
    """Write each split's distinct patients to ``roster_<split>.csv``, the path the dataset jobs expect."""

    def write_split(split: str) -> None:
        patients = (
            rows.filter(F.col("split") == split)
            .select(F.col("subject_id").alias("SUBJECT_ID"))
            .distinct()
        )
        csv_writer(patients).save(files.join(folder, f"roster_{split}.csv"))

    run_concurrently(
        rows.sparkSession, *[partial(write_split, split) for split in SPLITS]
    )


def _file_position_id(spark: SparkSession, paths: files.Paths) -> Column:
    return F.concat_ws(
        ":",
        FileNames(manifest.list_files(spark, paths)).of_scanned("file_path"),
        "file_order",
    )
