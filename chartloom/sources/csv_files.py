"""Lossless reading and writing of CSV files with multiline quoted fields.

Parsing matches Python's ``csv`` module regardless of file size. A quote opens a quoted field only at the start of the
field, and embedded quotes are escaped by doubling. Outside quotes, any mix of CR and LF ends a record, and blank lines
are skipped. Large files are read in parallel using the record boundaries found by ``splitting``. Fields are then
extracted in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import evaluate_once, constant
from chartloom.operators.skew import look_up
from chartloom.runtime import files, manifest
from chartloom.runtime.execution import collect_bounded
from chartloom.sources.splitting import (
    RecordGrammar,
    malformed_file_error,
    split_records,
)

MAX_HEADERS = 1000
_SAMPLE_BYTES = 2**16


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required columns."""


@dataclass(frozen=True)
class CsvColumn:
    """Maps a case-insensitive CSV header name to an output column name and data type."""

    header: str
    name: str
    data_type: str = "string"
    required: bool = True

    def typed(self, field: Column) -> Column:
        """Cast the field to this column's type. An invalid value fails the job if the column is required."""
        if self.data_type == "string":
            return field.cast("string")
        # Integer columns with nulls are often exported as floats, e.g. 12 as 12.0.
        normalized = (
            F.regexp_replace(field, r"\.0*\z", "")
            if self.data_type.endswith("int")
            else field
        )
        value = normalized.try_cast(self.data_type)
        cast_error = F.raise_error(
            F.concat(F.lit(f"Not a {self.data_type} in column {self.header}: "), field)
        )
        return (
            F.when(field.isNotNull(), F.coalesce(value, cast_error))
            if self.required
            else value
        )


@dataclass(frozen=True)
class CsvGrammar(RecordGrammar):
    """Record grammar for CSV. ``tally`` is the running count of records started, where record 1 is the header."""

    delimiter: str = ","
    quote: str = '"'
    cut: str = "\n"

    data_tally: ClassVar[int] = 2

    def __post_init__(self):
        if (
            len(self.delimiter) != 1
            or len(self.quote.encode()) != 1
            or len({self.delimiter, self.quote, *"\r\n"}) < 4
        ):
            raise ValueError(
                "Expected one character as delimiter and another, from ASCII, as quote"
            )

    def summary(self, chunk: bytes, in_quotes: int) -> tuple[int, int]:
        starts, in_quotes = self._scan(chunk, in_quotes)
        return in_quotes, len(starts)

    def record_starts(
        self, chunk: bytes, in_quotes: int, record_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, _ = self._scan(chunk, in_quotes)
        return starts, record_count + 1 + np.arange(len(starts))

    def fields(self, record: Column) -> Column:
        """Parse a record into two arrays: each field's ``quoted`` part and its unquoted (``bare``) remainder."""
        quote, delimiter = (
            rf"\x{{{ord(character):x}}}" for character in (self.quote, self.delimiter)
        )
        field_pattern = F.lit(
            rf"{delimiter}(?:{quote}((?:[^{quote}]+|{quote}{quote})*+){quote})?([^{delimiter}\r\n]*)"
        )
        quoted, unquoted = (
            F.regexp_extract_all(
                F.concat(F.lit(self.delimiter), record), field_pattern, group
            )
            for group in (1, 2)
        )
        return F.struct(quoted.alias("quoted"), unquoted.alias("bare"))

    def value(self, quoted: Column, unquoted: Column) -> Column:
        """Return a field's text by unescaping its quoted part and appending its unquoted part."""
        return F.concat(
            F.replace(quoted, F.lit(2 * self.quote), F.lit(self.quote)), unquoted
        )

    def _scan(self, chunk: bytes, in_quotes: int) -> tuple[np.ndarray, int]:
        """Return the offsets of the lines that start outside quotes, and the final quote state.

        An even-length run of quotes leaves the state unchanged. An odd-length run closes an open quoted field, or opens
        one at the start of a field. It therefore toggles the state after a delimiter or line ending, and resets it
        anywhere else.
        """
        data = np.frombuffer(chunk, np.uint8)
        is_line_end = (data == ord("\n")) | (data == ord("\r"))
        quote_offsets = np.flatnonzero(data == ord(self.quote))
        run_start_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_start_indices[
                np.diff(run_start_indices, append=len(quote_offsets)) % 2 == 1
            ]
        ]
        lookbehind = enumerate(reversed(self.delimiter.encode()), 1)
        is_toggle = is_line_end[odd_run_offsets - 1] | np.all(
            [
                data.take(odd_run_offsets - n, mode="clip") == byte
                for n, byte in lookbehind
            ],
            axis=0,
        )
        n_toggles = in_quotes + np.cumsum(is_toggle)
        states = np.append(
            in_quotes,
            (n_toggles - np.maximum.accumulate(np.where(is_toggle, 0, n_toggles))) % 2,
        )
        line_starts = np.flatnonzero(is_line_end[:-1] > is_line_end[1:]) + 1
        return line_starts[states[odd_run_offsets.searchsorted(line_starts)] == 0], int(
            states[-1]
        )


class CsvFiles:
    """Reader for the CSV files at a path, folder or glob pattern. Each file has a header, and column order may vary."""

    def __init__(
        self, spark: SparkSession, path: str, delimiter: str = ",", quote: str = '"'
    ):
        self._grammar = CsvGrammar(
            delimiter, quote, _detect_line_separator(spark, path)
        )
        record_dfs = split_records(
            manifest.scan_files(spark, path, "text", lineSep=self._grammar.cut),
            self._grammar,
        )
        fields = evaluate_once(self._grammar.fields(F.col("text"))).alias("fields")
        headers_df, self._rows = (
            df.select("file_path", "tally", fields) for df in record_dfs
        )
        header = F.zip_with("fields.quoted", "fields.bare", self._grammar.value)
        self._headers = headers_df.select("file_path", header.alias("header"))
        self._layouts = collect_bounded(
            self._headers.groupBy("header").agg(F.min("file_path")),
            MAX_HEADERS,
            "headers",
        )
        if not self._layouts:
            raise FileNotFoundError(f"No CSV file at {path}")

    def all_have(self, column: CsvColumn) -> bool:
        """Return whether every file's header contains the column."""
        return None not in self._places(column)

    def read(self, columns: Sequence[CsvColumn]) -> DataFrame:
        """Read the given columns, plus ``file_path`` and ``file_order``, the zero-based row index within each file.

        Empty fields become null. Raises ``MissingColumnsError`` if a file lacks a required column. A row whose field
        count differs from its header's fails the job with an error that names the file.
        """
        for layout_index, (_, path) in enumerate(self._layouts):
            if missing := [
                c.header
                for c in columns
                if c.required and self._places(c)[layout_index] is None
            ]:
                raise MissingColumnsError(
                    f"{path} lacks the columns {', '.join(missing)}"
                )
        headers, rows_df, layout = (
            [header for header, _ in self._layouts],
            self._rows,
            F.lit(0),
        )
        if len(headers) > 1:
            layout_index = (
                F.array_position(
                    constant(headers, "array<array<string>>"), F.col("header")
                ).cast("int")
                - 1
            )
            rows_df = look_up(
                rows_df,
                self._headers.select("file_path", layout_index.alias("layout")),
                "file_path",
                by="tally",
            )
            layout = F.col("layout")

        def extract_column(column: CsvColumn) -> Column:
            field_index = constant(self._places(column), "array<int>")[layout]
            text = self._grammar.value(
                F.get("fields.quoted", field_index), F.get("fields.bare", field_index)
            )
            return column.typed(F.nullif(text, F.lit(""))).alias(column.name)

        row_index = F.col("tally") - CsvGrammar.data_tally
        n_expected = constant(list(map(len, headers)), "array<int>")[layout]
        n_fields = F.size("fields.bare")
        field_count_error = malformed_file_error(
            "has ",
            n_fields,
            " fields in row ",
            row_index + 1,
            " but ",
            n_expected,
            " in its header",
        )
        valid_df = rows_df.filter(
            F.when(n_fields == n_expected, True).otherwise(field_count_error)
        )
        return valid_df.select(
            *map(extract_column, columns), "file_path", row_index.alias("file_order")
        )

    def _places(self, column: CsvColumn) -> list[int | None]:
        """Return the column's first index in each distinct header, or None where it is missing."""
        header_matches = [
            [name.strip().lower() == column.header.lower() for name in header]
            for header, _ in self._layouts
        ]
        return [
            matches.index(True) if any(matches) else None for matches in header_matches
        ]


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[CsvColumn],
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Read the given columns from the CSV files at ``path``. See ``CsvFiles.read``."""
    return CsvFiles(spark, path, delimiter, quote).read(columns)


def csv_writer(
    df: DataFrame, quote_all: bool = False, delimiter: str = ","
) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer that adds a header, doubles embedded quotes and preserves whitespace."""
    writer = (
        df.write.format("csv")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    no_trim_writer = writer.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return no_trim_writer.options(
        header=True, sep=delimiter, escape='"', quoteAll=quote_all
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Choose CR or LF as the line separator by sampling the start of one file. Either choice yields the same rows."""
    sample_path = manifest.first_file_path(manifest.scan_files(spark, path, "text"))
    if sample_path is None:
        raise FileNotFoundError(f"No CSV file at {path}")
    sample = files.read_bytes(spark, sample_path, _SAMPLE_BYTES)
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"
