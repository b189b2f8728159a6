"""Pair corpus I/O. Each record is an admission text, a ``[SEP]`` line, a discharge text and a blank line."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import evaluate_once, let
from chartloom.functions.text import (
    SPACE,
    has_content,
    to_single_line,
    split_lines,
    strip,
)
from chartloom.operators.chunks import RECORD_KEY
from chartloom.operators.shuffling import shuffle_within_splits
from chartloom.operators.splits import TRAIN, VAL
from chartloom.runtime import files, manifest
from chartloom.runtime.execution import repartition_for_parallelism
from chartloom.sources.lines import (
    BLOCK_KEY,
    FileNames,
    file_blocks_window,
    decode_path,
    assemble_records,
    block_lines_window,
    with_line_positions,
)
from chartloom.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

PAIR_SEPARATOR = "[SEP]"

# Sampling negative pairs requires at least two records.
MIN_RECORDS = 2

# Two line endings with optional whitespace between them. CRLF counts as a single line ending.
_BLANK_LINES = rf"[\r\n](?:(?<=\r)\n)?+[{SPACE}]*[\r\n]"


class Corpus(ABC):
    """Base class for corpus sources. ``skipped_files`` lists input files that do not match the naming convention."""

    skipped_files: DataFrame | None = None

    @abstractmethod
    def _paragraphs(self) -> DataFrame:
        """Return each run of consecutive non-blank lines as ``paragraph``, with its file and ``record_no``."""

    @abstractmethod
    def _file_counts(self) -> DataFrame:
        """Return ``n_lines``, ``n_empty_lines``, ``n_records`` and ``n_complete`` for each file."""

    def all_records(self) -> DataFrame:
        """Parse all records into text pairs. A record is ``complete`` if it has a separator with text on both sides."""
        parsed = self._paragraphs().withColumn(
            "record", evaluate_once(_parse_record(F.col("paragraph")))
        )
        return parsed.select(*RECORD_KEY, "source", "split", "record.*")

    def records(self) -> DataFrame:
        """Return only the complete records."""
        return filter_complete_records(self.all_records())

    def check_files(self) -> DataFrame:
        """Return each file's counts, a line-based estimate of its examples, and whether it is usable for training."""
        return self._file_counts().select(
            "file_name",
            "n_lines",
            "n_empty_lines",
            (F.col("n_lines") - 2 * F.col("n_empty_lines")).alias("estimated_examples"),
            "n_records",
            "n_complete",
            (F.col("n_complete") >= MIN_RECORDS).alias("is_usable"),
        )


class CorpusTable(Corpus):
    """Corpus backed by a ``corpus_files`` table or stream. Each row holds one file and is parsed independently."""

    def __init__(self, corpus_files: DataFrame):
        self._files = corpus_files

    def _paragraphs(self) -> DataFrame:
        paragraphs = F.posexplode(self._paragraph_array()).alias(
            "record_no", "paragraph"
        )
        return repartition_for_parallelism(
            self._files.select("file_name", "source", "split", paragraphs)
        )

    def _file_counts(self) -> DataFrame:
        parsed = repartition_for_parallelism(self._files).select(
            "file_name",
            split_lines(F.col("content")).alias("pieces"),
            F.transform(
                self._paragraph_array(),
                lambda paragraph: _parse_record(paragraph).complete,
            ).alias("flags"),
        )
        n_lines = F.size("pieces") - (F.element_at("pieces", -1) == "").cast("long")
        return parsed.select(
            "file_name",
            n_lines.alias("n_lines"),
            (n_lines - F.size(F.array_remove("pieces", ""))).alias("n_empty_lines"),
            F.size("flags").cast("long").alias("n_records"),
            F.size(F.array_remove("flags", False)).cast("long").alias("n_complete"),
        )

    @staticmethod
    def _paragraph_array() -> Column:
        return F.filter(F.split("content", _BLANK_LINES), has_content)


class CorpusFolders(Corpus):
    """Corpus backed by text files named like ``train.txt``, ``x_val.txt`` or ``dev.txt``, or under ``split=<name>``.

    Files are read in blocks, so they can be of any size. Runs of non-blank lines are numbered within each block. A
    summary row per block then offsets those numbers, so records that span a block boundary are reassembled.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: files.Paths,
        splits: Sequence[str],
        exclude_dir: str | None,
    ):
        split_regex = (
            "(" + "|".join([*splits, "dev"] if VAL in splits else splits) + ")"
        )
        self._pattern = rf"([^/]+)/(?:(?:corpus/)?split={split_regex}/[^/]+|(?:[^/]*[_.-])?{split_regex})\.txt[^/]*$"
        path = decode_path("file_path")
        listing = manifest.list_files(spark, paths).select("file_path")
        is_input = (
            ~path.startswith(files.qualify_path(spark, exclude_dir) + "/")
            if exclude_dir
            else F.lit(True)
        )
        is_match = is_input & path.rlike(self._pattern)
        self.skipped_files = listing.filter(is_input & ~is_match).select(
            path.alias("file")
        )
        n_matched, n_found = listing.select(
            F.count_if(is_match), F.count_if(is_input)
        ).first()
        if not n_matched or not all(
            files.glob_exists(spark, pattern) for pattern in files.as_path_list(paths)
        ):
            raise FileNotFoundError(
                f"No {' or '.join(splits)} corpus files at {', '.join(files.as_path_list(paths))}"
            )
        if n_found > n_matched:
            logger.warning(
                "Skipped %d files of no split, such as %s",
                n_found - n_matched,
                *self.skipped_files.first(),
            )
        self._empty_files = manifest.list_empty_files(spark, paths).filter(is_match)
        self._names = FileNames(listing.filter(is_match).union(self._empty_files))
        raw_lines = manifest.scan_files(spark, paths, "text").select(
            "value", "_metadata", "_metadata.file_path"
        )
        self._lines = with_line_positions(raw_lines.filter(is_match))

    def _paragraphs(self) -> DataFrame:
        lines = self._lines.withColumn("filled", has_content(F.col("line")))
        is_run_start = F.col("filled") & ~F.lag("filled", default=False).over(
            block_lines_window()
        )
        lines = lines.withColumn(
            "run", F.count_if(is_run_start).over(block_lines_window())
        )

        blocks = lines.groupBy(*BLOCK_KEY).agg(
            F.max("run").alias("n_runs"),
            F.min_by("filled", "place").alias("starts_filled"),
            F.max_by("filled", "place").alias("ends_filled"),
        )
        is_continuation = F.col("starts_filled") & F.lag(
            "ends_filled", default=False
        ).over(file_blocks_window())
        cumulative_records = F.sum(F.col("n_runs") - is_continuation.cast("long")).over(
            file_blocks_window()
        )
        offsets = blocks.select(
            *BLOCK_KEY, (cumulative_records - F.col("n_runs") - 1).alias("shift")
        )

        record_no = (F.col("run") + F.col("shift")).cast("int")
        source, *split_groups = (
            F.regexp_extract("file_path", self._pattern, group) for group in (1, 2, 3)
        )
        return assemble_records(
            lines.filter("filled").join(offsets, list(BLOCK_KEY)), record_no
        ).select(
            self._names.of_scanned("file_path").alias("file_name"),
            source.alias("source"),
            F.replace(F.concat(*split_groups), F.lit("dev"), F.lit(VAL)).alias("split"),
            "record_no",
            F.col("record").alias("paragraph"),
        )

    def _file_counts(self) -> DataFrame:
        lines = self._lines.groupBy("file_path")
        lines = lines.agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("line") == "").alias("n_empty_lines"),
        )
        lines = lines.withColumn("file_name", self._names.of_scanned("file_path"))
        records = self.all_records().groupBy("file_name")
        records = records.agg(
            F.count("*").alias("n_records"), F.count_if("complete").alias("n_complete")
        )
        counts = lines.join(records, "file_name", "left")
        empty_files = self._empty_files.select(
            self._names.of_scanned("file_path").alias("file_name")
        )
        return counts.unionByName(empty_files, allowMissingColumns=True).fillna(0)


def open_corpus(
    spark: SparkSession,
    paths: files.Paths,
    exclude_dir: str | None = None,
    splits: Sequence[str] = (TRAIN, VAL),
) -> Corpus:
    """Open the ``corpus_files`` table at ``paths`` if it exists, otherwise the text files outside ``exclude_dir``."""
    if has_table(spark, paths, "corpus_files"):
        return CorpusTable(read_table(spark, paths, "corpus_files"))
    return CorpusFolders(spark, paths, splits, exclude_dir)


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Filter the output of ``Corpus.all_records`` to complete records."""
    return records.filter("complete").drop("complete")


def incomplete_records(records: DataFrame) -> DataFrame:
    """Return the keys of the incomplete records."""
    return records.filter(~F.col("complete")).select(*RECORD_KEY)


def write_pair_corpus(
    pairs: DataFrame, folder: str, key: Sequence[str], seed: int
) -> None:
    """Write materialized pairs to ``<folder>/corpus/split=<name>/``, one line per text, shuffled by ``key``."""
    admission = to_single_line(F.col("text_admission"))
    discharge = to_single_line(F.col("text_discharge"))
    record = F.concat(admission, F.lit(f"\n{PAIR_SEPARATOR}\n"), discharge, F.lit("\n"))
    shuffled = shuffle_within_splits(pairs, key, seed).select(
        record.alias("record"), "split"
    )
    writer = shuffled.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("split").text(files.join(folder, "corpus"))


def _parse_record(paragraph: Column) -> Column:
    def split_at_separator(lines: Column) -> Column:
        separator_pos = F.array_position(lines, PAIR_SEPARATOR).cast("int")
        admission_lines = F.slice(lines, 1, F.greatest(separator_pos - 1, F.lit(0)))
        discharge_lines = F.array_remove(
            F.slice(lines, separator_pos + 1, F.size(lines)), PAIR_SEPARATOR
        )
        return F.struct(
            F.array_join(admission_lines, " ").alias("text_admission"),
            F.array_join(discharge_lines, " ").alias("text_discharge"),
            ((separator_pos > 1) & (F.size(discharge_lines) > 0)).alias("complete"),
        )

    return let(
        F.array_remove(F.transform(split_lines(paragraph), strip), ""),
        split_at_separator,
    )
