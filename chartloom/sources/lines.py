"""Utilities for reading text files. Line positions are tracked so that multiline records can span input splits."""

import posixpath
import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions.arrays import concat_ordered
from chartloom.runtime.files import Paths, as_path_list

BLOCK_KEY = ("file_path", "block")
MAX_BLOCK_LINES = 2**16

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"
# Spark includes a random UUID in the name of every part file.
PART_FILE_ID = r"-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[-.]c[0-9]{3}[^/]*$)"


class FileNames:
    """Stable names for a set of files, unchanged when the files are moved together or rewritten.

    Each name is the path relative to the common directory. Part file UUIDs are stripped unless needed for uniqueness.
    """

    def __init__(self, listed: DataFrame):
        """Derive the naming rules from the distinct ``file_path`` values in ``listed``."""
        path = decode_path("file_path")
        local_path = F.regexp_replace(path, _SCHEME_AND_HOST, "")
        distinct_counts = [
            F.count_distinct(col)
            for col in (path, local_path, F.regexp_replace(path, PART_FILE_ID, ""))
        ]
        min_path, max_path, n_paths, n_local, n_without_ids = listed.select(
            F.min(local_path), F.max(local_path), *distinct_counts
        ).first()
        self._depth = folder_depth(
            posixpath.commonpath(
                [posixpath.dirname(p or "/") for p in (min_path, max_path)]
            )
        )
        self._is_local = n_local == n_paths
        self._needs_ids = n_without_ids < n_paths

    def of_scanned(self, uri: Column | str) -> Column:
        """Return the stable name for a file URI reported by a scan."""
        path = decode_path(uri)
        name = (
            F.array_join(relative_path_parts(path, self._depth), "/")
            if self._is_local
            else path
        )
        return name if self._needs_ids else F.regexp_replace(name, PART_FILE_ID, "")


def decode_path(uri: Column | str) -> Column:
    """Percent-decode a scan's ``file_path``, preserving plus signs because they are literal in a URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def folder_depth(folder: str) -> int:
    """Return the number of components in an absolute path."""
    return re.sub(_SCHEME_AND_HOST, "", folder).rstrip("/").count("/")


def relative_path_parts(path: Column, depth: int) -> Column:
    """Return the components of an absolute path, skipping the first ``depth``."""
    parts = F.split(F.regexp_replace(path, _SCHEME_AND_HOST, ""), "/")
    return F.slice(parts, depth + 2, F.size(parts))


def require_non_empty(text: DataFrame, description: str, paths: Paths) -> DataFrame:
    """Raise if the scan is empty. A mistyped path would otherwise overwrite existing output with an empty dataset."""
    if text.isEmpty():
        raise FileNotFoundError(f"No {description} at {', '.join(as_path_list(paths))}")
    return text


def with_line_positions(text: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``file_path``, starting ``block`` and sort key within that block (``place``)."""
    lines_df = text.select(
        "_metadata.*",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    block = F.struct(
        "file_block_start", F.expr(f"place div {MAX_BLOCK_LINES}").alias("part")
    )
    return lines_df.select("file_path", block.alias("block"), "place", "line")


def block_lines_window() -> WindowSpec:
    """Return an ordered window over a block's lines. A block is a bounded chunk of one input split, even for compressed files."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("place")


def file_blocks_window() -> WindowSpec:
    """Return an ordered window over a file's blocks. Expects one summary row per block."""
    return Window.partitionBy("file_path").orderBy("block")


def assemble_records(lines_df: DataFrame, record_no: Column) -> DataFrame:
    """Concatenate lines with newlines into one ``record`` per file and record number. Records may span blocks."""
    record = concat_ordered("line", F.struct("block", "place"), "\n")
    return lines_df.groupBy("file_path", record_no.alias("record_no")).agg(
        record.alias("record")
    )
