"""Count token id pairs across a corpus with an external merge sort, and join the counts back to the documents.

A record holds the count of one id pair in one document. Each task sorts its records by B id, A id and document,
partitions them by B id modulo the radix, and spills each partition as a Zstandard-compressed run. A run has a
``directory`` with one entry per pair, and ``postings`` listing each entry's documents. Directories are merged with
bounded fan-in into one per digit. Postings are never shuffled, so a pair that occurs in every document causes no skew.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.runtime.workspace import stage

ID_BITS = 20
RUNS_SCHEMA = "digit int, first_row bigint, directory binary, postings binary"
_ROW_BITS = 63 - 2 * ID_BITS
_ENTRY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SpillConfig:
    """A task spills into ``radix`` runs after buffering ``run_records`` records. A merge reads about ``fan_in`` runs.

    These settings do not affect the result.
    """

    run_records: int = 2**20
    radix: int = 16
    fan_in: int = 64

    def __post_init__(self):
        if not (
            0 < self.run_records <= 2 ** (_ROW_BITS - 1)
            and 0 < self.radix <= 2**16
            and self.fan_in > 1
        ):
            raise ValueError(
                "Expected 1 to 4,194,304 records per spill, 1 to 65,536 runs and a fan-in of at least 2"
            )


def encode_pair_keys(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    """Pack each id pair into a single integer key that sorts by B id first."""
    return ids_b.astype(np.int64) << ID_BITS | ids_a


class RunWriter:
    """Buffers records from consecutively numbered rows and spills them as sorted runs."""

    def __init__(self, config: SpillConfig):
        self._spilling = config
        self._first_row = 0
        self._n_rows = 0
        self._records = []

    def add(self, first_row: int, links: pa.ListArray) -> None:
        """Buffer the links of a batch of rows, given as keys from ``encode_pair_keys``."""
        self._first_row = self._first_row if self._n_rows else first_row
        row_offsets = np.repeat(
            self._n_rows + np.arange(len(links)), links.value_lengths().to_numpy()
        )
        keys, counts = np.unique(
            links.flatten().to_numpy() << _ROW_BITS | row_offsets, return_counts=True
        )
        self._records.append((keys, counts.astype(np.int32)))
        self._n_rows += len(links)

    @property
    def is_full(self) -> bool:
        """Whether the buffered row or record count has reached the spill threshold."""
        return (
            max(self._n_rows, sum(len(keys) for keys, _ in self._records))
            >= self._spilling.run_records
        )

    def spill(self) -> list[dict]:
        """Return the buffered records as rows matching ``RUNS_SCHEMA``, and clear the buffer."""
        records, self._records, self._n_rows = self._records, [], 0
        if not records:
            return []
        keys, counts = map(np.concatenate, zip(*records))
        order = np.argsort(keys, kind="stable")
        digits = ((keys[order] >> _ROW_BITS + ID_BITS) % self._spilling.radix).astype(
            np.uint16
        )
        partitions = np.split(
            order[np.argsort(digits, kind="stable")], np.cumsum(np.bincount(digits))
        )
        return [
            self._run(digit, keys[indices], counts[indices])
            for digit, indices in enumerate(partitions)
            if len(indices)
        ]

    def _run(self, digit: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        pairs = keys >> _ROW_BITS
        row_offsets = keys & 2**_ROW_BITS - 1
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        entries = (
            pairs[starts],
            np.add.reduceat(counts, starts, dtype=np.int64),
            np.diff(starts, append=len(keys)),
        )
        postings = _pack([np.diff(row_offsets, prepend=0), counts], "<i4")
        return {
            "digit": digit,
            "first_row": self._first_row,
            "directory": _pack(entries),
            "postings": postings,
        }


def count_pairs(runs: DataFrame, config: SpillConfig) -> DataFrame:
    """Merge runs into one ``directory`` per ``digit``: each pair, its count, and whether that is its B id's maximum."""
    n_runs = runs.groupBy("digit").count().agg(F.max("count")).first()[0] or 1
    merged_df = runs.select("digit", F.xxhash64("first_row").alias("run"), "directory")
    while True:
        n_runs = math.ceil(n_runs / config.fan_in)
        merge_groups = merged_df.withColumn(
            "run", F.pmod("run", F.lit(n_runs))
        ).groupBy("digit", "run")
        merged_df = merge_groups.applyInArrow(
            _merge_runs, "digit int, run bigint, directory binary"
        )
        if n_runs == 1:
            return stage(merged_df.drop("run"), "pair-counts")


def explode_pair_counts(pair_counts_df: DataFrame) -> DataFrame:
    """Expand the output of ``count_pairs`` into rows of ``a_id``, ``b_id``, ``count`` and ``is_best``."""

    def decode_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for directory in (
            directory for batch in batches for directory in batch["directory"]
        ):
            pairs, counts, is_best = _unpack(directory.as_py(), 3)
            ids_b, ids_a = np.array(np.divmod(pairs, 2**ID_BITS), np.int32)
            yield pa.record_batch(
                {"a_id": ids_a, "b_id": ids_b, "count": counts, "is_best": is_best > 0}
            )

    return pair_counts_df.mapInArrow(
        decode_directories, "a_id int, b_id int, count bigint, is_best boolean"
    )


def compute_row_contributions(runs: DataFrame, pair_counts_df: DataFrame) -> DataFrame:
    """For each ``row_no`` with links, count best-pair links (``n_best``) and sum its links' corpus counts (``count_sum``).

    The pair counts are broadcast because their size is bounded by the vocabularies, not the corpus. One token in each
    pair is a suffix of the other, so the number of pairs is at most about the total byte length of both vocabularies.
    """

    def aggregate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            (pairs, _, n_postings), (all_pairs, *pair_stats) = _unpack(
                run["directory"], 3
            ), _unpack(run["counted"], 3)
            row_deltas, n_links = _unpack(run["postings"], 2, "<i4")
            row_offsets = np.cumsum(row_deltas)
            entry_indices = all_pairs.searchsorted(pairs)
            count_sum, n_best = sums = np.zeros((2, row_offsets.max() + 1), np.int64)
            for total, stat in zip(sums, pair_stats):
                np.add.at(
                    total,
                    row_offsets,
                    np.repeat(stat[entry_indices], n_postings) * n_links,
                )
            nonzero = np.flatnonzero(count_sum)
            columns = {
                "row_no": run["first_row"] + nonzero,
                "n_best": n_best[nonzero],
                "count_sum": count_sum[nonzero],
            }
            yield pa.record_batch(columns)

    joined_df = runs.join(
        F.broadcast(pair_counts_df.withColumnRenamed("directory", "counted")), "digit"
    )
    partial_sums_df = joined_df.mapInArrow(
        aggregate_postings, "row_no bigint, n_best bigint, count_sum bigint"
    )
    return partial_sums_df.groupBy("row_no").agg(
        *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    )


def _merge_runs(runs: pa.Table) -> pa.Table:
    """K-way merge directories with a heap. Pairs with the same B id are adjacent, so one pass finds their maximum count."""
    sorted_entries = heapq.merge(*map(_iter_entries, runs["directory"].to_pylist()))
    totals = (
        (pair, sum(count for _, count in group))
        for pair, group in groupby(sorted_entries, itemgetter(0))
    )
    merged_entries = []
    for _, b_group in groupby(totals, lambda entry: entry[0] >> ID_BITS):
        candidates = list(b_group)
        max_count = max(count for _, count in candidates)
        merged_entries += [
            (pair, count, count == max_count) for pair, count in candidates
        ]
    return runs.select(["digit", "run"])[:1].append_column(
        "directory", [[_pack(np.transpose(merged_entries))]]
    )


def _iter_entries(directory: bytes) -> Iterator[tuple[int, int]]:
    pairs_and_counts = _unpack(directory, 3)[:2]
    for start in range(0, pairs_and_counts.shape[1], _ENTRY_BATCH_SIZE):
        yield from zip(*pairs_and_counts[:, start : start + _ENTRY_BATCH_SIZE].tolist())


def _pack(columns, dtype: str = "<i8") -> bytes:
    """Compress equal-length columns. Values are split into byte planes first, since most high-order bytes are 0."""
    values = np.ascontiguousarray(columns, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), level=1
    )


def _unpack(packed: bytes, n_columns: int, dtype: str = "<i8") -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.column_stack(byte_planes).view(dtype).reshape(n_columns, -1)
