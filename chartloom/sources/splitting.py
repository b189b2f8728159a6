"""Split large files into records in parallel, for formats where a record boundary depends on all preceding bytes.

A task cannot know whether its input split starts inside quotes, so it summarizes the split for both cases: whether it
ends inside quotes, and how it changes a running counter (``tally``), such as the record count or nesting depth. A
prefix scan over those summaries gives each split its actual start state. Records are then extracted locally, and only
the few that span a boundary between 1 MiB chunks are shuffled.

The files are read once. Their chunks are materialized, so later passes do not depend on how the files were split, and
even a compressed file is parsed in parallel.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import concat_ordered
from chartloom.operators.skew import look_up
from chartloom.runtime.workspace import stage

CHUNK_BYTES = 2**20
_CHUNKS_PER_ROW_GROUP = 8

# ``before`` and ``after`` each hold two parser states: index 0 if the split starts outside quotes, 1 if inside.
_STATES_TYPE = "array<struct<quoted: bigint, tally: bigint>>"
_CHUNK_SCHEMA = f"file_path string, split bigint, start bigint, end bigint, before {_STATES_TYPE}, after {_STATES_TYPE}, content binary"
_FRAGMENT_SCHEMA = "file_path string, offset bigint, tally bigint, text binary"


class RecordGrammar(ABC):
    """Rules for finding record boundaries in a file format.

    Each chunk starts with the delimiter ``cut``, which is also implicitly prepended to each file. Records with a tally
    below ``data_tally`` are framing records, such as headers. A well-formed file ends outside quotes, with a tally of
    ``end_tally`` if that is set.
    """

    cut: str
    data_tally: int
    end_tally: int | None = None

    @abstractmethod
    def summary(self, chunk: bytes, quoted: int) -> tuple[int, int]:
        """Whether a chunk ends inside quotes, as 0 or 1, and what it adds to the tally."""

    @abstractmethod
    def record_starts(
        self, chunk: bytes, quoted: int, tally: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the record start offsets in the chunk and the tally after each record's first character."""


class SplitRecords(NamedTuple):
    """Materialized framing records and data records, as ``file_path``, byte ``offset``, ``tally`` and ``text``."""

    frame: DataFrame
    data: DataFrame


def split_records(lines: DataFrame, grammar: RecordGrammar) -> SplitRecords:
    """Extract records from a text scan whose line separator is ``grammar.cut``. A truncated file fails the job."""
    binary_lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    chunks = binary_lines.mapInArrow(
        partial(_summarise_chunks, grammar, CHUNK_BYTES), _CHUNK_SCHEMA
    )
    chunks = stage(chunks, "chunks", rows_per_group=_CHUNKS_PER_ROW_GROUP)
    splits = stage(_compute_split_start_states(chunks, grammar), "splits")
    state = F.col("before")[F.col("split_quoted")]
    chunks_with_state = look_up(
        chunks, splits, "file_path", "split", by="start", how="inner"
    ).select(
        "file_path",
        (F.col("split_offset") + F.col("start")).alias("offset"),
        state.quoted.alias("quoted"),
        (F.col("split_tally") + state.tally).alias("tally"),
        "content",
    )

    def get_fragments(aside: bool) -> DataFrame:
        fragments = chunks_with_state.mapInArrow(
            partial(_extract_fragments, grammar, aside), _FRAGMENT_SCHEMA
        )
        return fragments.withColumn("text", F.col("text").cast("string"))

    merged = stage(
        _merge_fragments(stage(get_fragments(aside=True), "seams")), "stitched"
    )
    is_data = F.col("tally") >= grammar.data_tally
    return SplitRecords(
        merged.filter(~is_data),
        get_fragments(aside=False).unionByName(merged.filter(is_data)),
    )


def malformed_file_error(*message_parts: Column | str) -> Column:
    """Return an expression that raises an error containing the ``file_path`` and the given message."""
    return F.raise_error(
        F.concat(
            F.lit("[MALFORMED_RECORD] "),
            "file_path",
            F.lit(" "),
            *map(F.lit, message_parts),
        )
    )


def _summarise_chunks(
    grammar: RecordGrammar, n_bytes: int, lines: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (path, split), runs in groupby(
        _iter_line_runs(lines, grammar.cut.encode(), n_bytes), itemgetter(0)
    ):
        start, before = 0, [{"quoted": quoted, "tally": 0} for quoted in (0, 1)]
        for chunk in _coalesce_runs(map(itemgetter(1), runs), n_bytes):
            summaries = {
                quoted: grammar.summary(chunk, quoted)
                for quoted in {state["quoted"] for state in before}
            }
            transitions = [
                (state["tally"], *summaries[state["quoted"]]) for state in before
            ]
            after = [
                {"quoted": quoted, "tally": tally + delta}
                for tally, quoted, delta in transitions
            ]
            location = {
                "file_path": path,
                "split": split,
                "start": start,
                "end": start + len(chunk),
            }
            yield pa.RecordBatch.from_pylist(
                [{**location, "before": before, "after": after, "content": chunk}]
            )
            start, before = location["end"], after


def _iter_line_runs(
    batches: Iterator[pa.RecordBatch], cut: bytes, n_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``((path, split), content)`` for runs of lines up to about ``n_bytes``, each line prefixed with ``cut``."""
    for paths, splits, lines in (batch.columns for batch in batches if len(batch)):
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // n_bytes
        changes = (
            np.diff(chunk_ids)
            | np.diff(splits.to_numpy())
            | np.asarray(pc.not_equal(paths[1:], paths[:-1]))
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(changes) + 1).tolist(), len(lines)]
        ):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, end], lines),
                pa.scalar(cut, lines.type),
            )
            yield (paths[start].as_py(), splits[start].as_py()), cut + joined[0].as_py()


def _coalesce_runs(runs: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    chunk = bytearray()
    for run in runs:
        chunk += run
        if len(chunk) >= n_bytes:
            yield bytes(chunk)
            chunk.clear()
    if chunk:
        yield bytes(chunk)


def _compute_split_start_states(chunks: DataFrame, grammar: RecordGrammar) -> DataFrame:
    """Compute the parser state at the start of each split from one summary row per split.

    A split preserves the quote state, flips it, or resets it to a fixed value. The state after any split therefore
    follows from the most recent reset and the number of flips since.
    """
    aggregations = F.max("end").alias("size"), F.max_by("after", "end").alias("after")
    window = Window.partitionBy("file_path").orderBy("split")
    after = F.col("after")
    splits = (
        chunks.drop("content")
        .repartition("file_path")
        .groupBy("file_path", "split")
        .agg(*aggregations)
    )
    splits = splits.withColumn(
        "n_flips", F.count_if(after[0].quoted > after[1].quoted).over(window)
    )
    reset_state = F.when(
        after[0].quoted == after[1].quoted, after[0].quoted + F.col("n_flips")
    )
    splits = splits.withColumn(
        "quoted",
        (F.zeroifnull(F.last(reset_state, True).over(window)) + F.col("n_flips")) % 2,
    )
    splits = splits.withColumn(
        "split_quoted", F.lag("quoted", default=0).over(window).cast("int")
    )
    tally_delta = after[F.col("split_quoted")].tally
    window_exprs = {
        "tally": F.sum(tally_delta),
        "end": F.sum("size"),
        "next_split": F.lead("split"),
    }
    splits = splits.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )

    is_unclosed = (F.col("quoted") == 1) | (F.col("tally") != F.lit(grammar.end_tally))
    offset = F.col("end") - F.col("size") - len(grammar.cut)
    offset = F.when(
        F.isnull("next_split") & is_unclosed,
        malformed_file_error("ends inside quotes or brackets"),
    ).otherwise(offset)
    tally = (F.col("tally") - tally_delta).alias("split_tally")
    return splits.select(
        "file_path", "split", "split_quoted", tally, offset.alias("split_offset")
    )


def _extract_fragments(
    grammar: RecordGrammar, aside: bool, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete data records or, if ``aside`` is true, its boundary fragments and framing records.

    The fragment before a chunk's first record has a null tally.
    """
    for chunk in (
        batch.slice(i, 1).to_pylist()[0] for batch in chunks for i in range(len(batch))
    ):
        starts, tallies = grammar.record_starts(
            chunk["content"], chunk["quoted"], chunk["tally"]
        )
        offsets = np.concatenate([[0], starts, [len(chunk["content"])]])
        tallies = np.append(-1, tallies)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(chunk["content"]),
        ]
        is_boundary_or_framing = np.append(tallies[:-1] < grammar.data_tally, True)
        indices = np.flatnonzero(
            (is_boundary_or_framing == aside) & (np.diff(offsets) > 0)
        )
        yield pa.record_batch(
            {
                "file_path": pa.repeat(chunk["file_path"], len(indices)),
                "offset": chunk["offset"] + offsets[indices],
                "tally": pa.array(tallies[indices], mask=indices == 0),
                "text": pa.Array.from_buffers(pa.binary(), len(tallies), buffers).take(
                    indices
                ),
            }
        )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Append each fragment with a null tally to the preceding record. Only offsets are sorted to find that record."""
    window = Window.partitionBy("file_path").orderBy("offset")
    start = F.max(F.when(F.isnotnull("tally"), F.col("offset"))).over(window)
    with_start = fragments.join(
        fragments.select("file_path", "offset", start.alias("start")),
        ["file_path", "offset"],
    )
    text = concat_ordered("text", "offset", "").alias("text")
    merged = with_start.groupBy("file_path", "start").agg(
        F.max("tally").alias("tally"), text
    )
    return merged.withColumnRenamed("start", "offset")
