"""Corpus-wide passage deduplication using sliding windows of consecutive lines.

Only window digests are shuffled to find duplicates. Each task pre-aggregates its occurrences of a window into one row,
and hot windows are salted across several tasks, as are heavily duplicated rows. Texts with nothing to remove skip the
shuffle, provided a bounded-size filter can identify them.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import slice_by_index, indices, let
from chartloom.llm.rows import with_row_key, row_key, join_sparse_results
from chartloom.operators.skew import find_hot_keys, salted_join
from chartloom.runtime.workspace import stage

WINDOW_LINES = 3


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove all but the first occurrence of each line window from ``text``, recording the spans in ``removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming each line. Its first occurrence
    is the one with the lowest ``doc_id`` (nulls first) and line number; the text digest breaks ties between different
    texts with the same id. Later occurrences are merged into ``(first, last)`` spans of 0-based line numbers, including
    any blank lines within them. All other lines are unchanged.

    All rows and other columns are preserved, except that an existing ``removed_lines`` column is overwritten. Text that
    is null, empty or shorter than a window is unchanged, a full duplicate becomes empty, and texts of any length are
    processed in full. Duplicate rows count as one document and get the same result. Empty input returns no rows.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    exploded_windows = F.posexplode_outer(
        _hash_line_windows(F.col("text"), window_lines)
    ).alias("number", "window")
    windows = documents.select(row_key().alias("key"), "text").select(
        "key", exploded_windows
    )
    starts_row = (F.zeroifnull("number") == 0).alias("starts_row")
    windows = stage(windows.select("key", starts_row, "window.*"), "line-windows")
    spans = stage(
        _find_duplicate_spans(windows.filter(F.isnotnull("first")).drop("starts_row")),
        "repeated-spans",
    )
    joined = join_sparse_results(
        with_row_key(documents),
        spans,
        find_hot_keys(windows.filter("starts_row"), "key"),
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _remove_spans(F.col("row.text"), F.col("spans"))
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("removed_lines", F.coalesce("spans", F.array()))
    )
    return joined.select(F.inline(F.array(row)))


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return the merged ``spans`` to remove for each document ``key`` that has any."""
    position = F.struct("key", "first")
    repeated_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("earliest"), F.max(position).alias("latest"))
        .filter(F.col("earliest") != F.col("latest"))
        .drop("latest")
    )
    duplicates = salted_join(windows, repeated_digests, "digest", by=position).filter(
        position != F.col("earliest")
    )
    windows_by_doc = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("windows")
    )
    return windows_by_doc.select("key", _merge_windows(F.col("windows")).alias("spans"))


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's ``first`` and ``last`` line numbers and its ``digest`` (128 bits, to avoid collisions)."""

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            content = [
                lines[start + offset]["content"] for offset in range(window_lines)
            ]
            digest = F.struct(
                F.xxhash64(*content).alias("high"),
                F.xxhash64(F.lit(1), *content).alias("low"),
            )
            first = lines[start]["number"]
            last = lines[start + window_lines - 1]["number"]
            return F.struct(
                first.alias("first"), last.alias("last"), digest.alias("digest")
            )

        return F.transform(indices(F.size(lines) - window_lines + 1), hash_window)

    def parse_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(string.whitespace)).alias("content"),
        )

    return let(
        F.filter(
            F.transform(F.split(text, "\n"), parse_line),
            lambda line: line["content"] != "",
        ),
        build_windows,
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Assumes they are sorted by both first and last line."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(windows, index)["first"] > F.get(windows, index - 1)["last"] + 1,
            F.lit(True),
        )

    span_starts = F.filter(windows, lambda _, index: has_gap_before(index))
    span_ends = F.filter(windows, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        span_starts, span_ends, lambda start, end: start.withField("last", end["last"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
        ends = F.array_append(spans["first"], F.size(lines))
        slices = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(start < end, slice_by_index(lines, start, end)),
        )
        return F.flatten(F.array_compact(slices))

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
