"""Packing of documents, in id order, into fixed-capacity training sequences.

The corpus is range-partitioned by id into shards of roughly equal size. Within a shard, dynamic programming selects cut
points among the document and sentence boundaries to minimize padding plus the penalties for splitting documents.
Texts are shuffled once and tokenized once.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.functions.arrays import constant, let, collect_list_ordered
from chartloom.llm.encoder import Encoder
from chartloom.llm.rows import null_to_empty, cache_per_worker, row_key
from chartloom.runtime.workspace import stage

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
TOKEN_ID_DTYPE = "<u4"
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 16
_BOUNDARIES_SCHEMA = "array<struct<id: bigint, digest: bigint, copy: bigint>>"
_COPY_ID_RANGE = 2**32
_CUT_BATCH_SIZE = 2**14
_SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity, end-of-document token id, and cut penalties measured in padding tokens.

    ``sentence_penalty`` applies to a cut between two sentences of a document. A sentence may be split only if it
    exceeds the capacity, at a cost of ``forced_penalty``. To reduce padding, a sequence may end at a power-of-two
    length, but lengths below ``min_unpadded`` are not targeted. A task buffers about ``plan_tokens`` tokens at a time,
    and the last sequence of each such group may not be full.
    """

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 64
    shard_bytes: int = 8 * 2**20
    plan_tokens: int = 4_000_000
    min_unpadded: int = 128

    def padded_length(self, n_tokens: int) -> int:
        """Return the capacity, or ``n_tokens`` if it is a power of two and so batches well without padding."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity

    def unpadded_lengths(self) -> list[int]:
        """Return the power-of-two target lengths that are at least ``min_unpadded`` and below the capacity."""
        return [
            2**power
            for power in range((self.capacity - 1).bit_length())
            if 2**power >= self.min_unpadded
        ]


class _TokenizedDocument(NamedTuple):
    doc_id: Any
    ids: np.ndarray
    places: np.ndarray
    penalties: np.ndarray


def pack_documents(
    documents: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with schema ``PIECES_SCHEMA``.

    A document is its token ids followed by the end id, ``doc_tokens`` in total. A piece holds ``length`` tokens from
    ``start``, stored as little-endian 32-bit ``ids``, at ``offset`` in its sequence. Sequence ids increase with
    ``doc_id`` but have gaps between shards. The result is independent of input partitioning, unless duplicates of a
    single row fill a shard.

    Null or empty text produces only the end id, and long text spans as many sequences as needed. Null ids sort first.
    Rows with the same id are ordered by text within a shard and span as many shards as needed. Duplicate rows are each
    packed and are also distributed across shards. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(documents.sparkSession, replace(encoder))
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for shard, group in _iter_packing_groups(batches, get_encoder(), config):
            starts = np.cumsum([0] + [len(document.ids) for document in group])
            positions = np.concatenate(
                [document.places + start for document, start in zip(group, starts)]
            )
            penalties = np.concatenate([document.penalties for document in group])
            cuts = find_optimal_cuts(
                positions, penalties, config.capacity, config.unpadded_lengths()
            )
            pieces = _pieces(group, cuts, shard * _SEQUENCES_PER_SHARD + n_sequences)
            yield pa.record_batch(list(zip(*pieces)), schema=schema)
            n_sequences += len(cuts)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_shard(batches)
        get_encoder().end_task()

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return _partition_into_shards(texts, config.shard_bytes).mapInArrow(
        run_task, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per sequence: ``sequence_id``, padded ``input_ids`` and ``piece_lengths``."""

    @F.arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        unpadded = (
            np.frombuffer(b"".join(parts.as_py()), TOKEN_ID_DTYPE).astype(np.int32)
            for parts in sequences
        )
        rows = [
            np.pad(
                ids,
                (0, config.padded_length(len(ids)) - len(ids)),
                constant_values=pad_id,
            )
            for ids in unpadded
        ]
        return pa.array(rows, pa.list_(pa.int32()))

    aggregations = [
        collect_list_ordered(name, "offset").alias(name) for name in ("ids", "length")
    ]
    grouped = pieces.groupBy("sequence_id").agg(*aggregations)
    return grouped.select(
        "sequence_id",
        concat_and_pad("ids").alias("input_ids"),
        F.col("length").alias("piece_lengths"),
    )


def find_optimal_cuts(
    positions: Sequence[int],
    penalties: Sequence[int],
    capacity: int,
    unpadded_lengths: Sequence[int] = (),
) -> list[int]:
    """Select the cuts from ascending ``positions`` that minimize padding plus penalties, always including the last.

    The total token count is constant, so each sequence costs its full capacity plus the penalty of the cut that ends
    it. The best previous cut is then a sliding-window minimum, which a monotonic queue gives in constant time. A
    sequence with a length in ``unpadded_lengths`` costs only that length, so those few cuts are also evaluated.
    """
    cuts = np.concatenate([[0], positions])
    exact_fits = _find_exact_fits(cuts, unpadded_lengths)
    fit_end, fit_start = next(exact_fits)
    cut_positions = memoryview(cuts)
    queue = deque([(0, 0, 0)])
    costs = array("q", [0])
    backpointers = array("q", [0])
    for cut_index, position, penalty in zip(
        count(1), cut_positions[1:], memoryview(np.asarray(penalties))
    ):
        while queue[0][1] < position - capacity:
            queue.popleft()
        cost, _, best_prev = queue[0]
        cost += capacity
        while fit_end == cut_index:
            if (
                fit_cost := costs[fit_start] + position - cut_positions[fit_start]
            ) < cost:
                best_prev, cost = fit_start, fit_cost
            fit_end, fit_start = next(exact_fits)
        cost += penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, cut_index))
        costs.append(cost)
        backpointers.append(best_prev)
    path = [len(positions)]
    while prev_index := backpointers[path[-1]]:
        path.append(prev_index)
    return cuts[path[::-1]].tolist()


def _find_exact_fits(
    cuts: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield (end, start) indices of cuts whose distance is in ``lengths``, ordered by end, followed by a sentinel."""
    for batch_start in range(0, len(cuts), _CUT_BATCH_SIZE):
        targets = (
            cuts[batch_start : batch_start + _CUT_BATCH_SIZE]
            - np.array(lengths, np.int64)[:, None]
        )
        start_indices = cuts.searchsorted(targets)
        end_indices, length_indices = np.nonzero((cuts[start_indices] == targets).T)
        yield from zip(
            (batch_start + end_indices).tolist(),
            start_indices[length_indices, end_indices].tolist(),
        )
    yield len(cuts), 0


def _partition_into_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition into one sorted partition per ``shard``, using two levels to limit the boundaries collected.

    Keys are split into ranges of roughly equal size, then each range is split evenly into as many shards as needed.
    """
    sizes = stage(
        texts.select(
            row_key().alias("key"), (F.octet_length("text") + 1).alias("size")
        ),
        "sizes",
    )
    total_bytes, *min_max_keys = sizes.agg(
        F.coalesce(F.sum("size"), F.lit(1)), F.min("key"), F.max("key")
    ).first()
    shards_per_range = math.ceil(total_bytes / shard_bytes / MAX_RANGES)
    boundaries = _sample_range_boundaries(
        sizes, total_bytes, shard_bytes * shards_per_range
    )
    lower, upper = (
        {**(key.asDict() if key else {}), "copy": salt}
        for key, salt in zip(min_max_keys, (0, _COPY_ID_RANGE))
    )
    range_bounds = constant([lower, *boundaries, upper], _BOUNDARIES_SCHEMA)

    def assign_shard(key: Column) -> Column:
        def assign_within_range(index: Column) -> Column:
            offset = F.floor(
                _fraction_of_range(key, range_bounds[index], range_bounds[index + 1])
                * shards_per_range
            )
            return (
                index * shards_per_range + F.least(offset, F.lit(shards_per_range - 1))
            ).cast("int")

        return let(_find_range_index(key, boundaries), assign_within_range)

    # Salt duplicate rows by partition id alone, which is stable across task retries.
    salt = (
        F.spark_partition_id().cast("bigint")
        * round(_COPY_ID_RANGE * (5**0.5 - 1) / 2)
        % _COPY_ID_RANGE
    )
    sharded = texts.select(
        let(row_key().withField("copy", salt), assign_shard).alias("shard"),
        "doc_id",
        "text",
    )
    return sharded.repartitionById(
        (len(boundaries) + 1) * shards_per_range, "shard"
    ).sortWithinPartitions("doc_id", "text")


def _sample_range_boundaries(
    sizes: DataFrame, total_bytes: int, range_bytes: int
) -> list[dict]:
    """Return sorted boundaries from a size-weighted key sample, plus salted boundaries for keys that exceed a range."""
    if total_bytes <= range_bytes:
        return []
    uniform_hash = F.pmod(F.xxhash64("key"), F.lit(2**52)) / 2**52
    n_samples = _SAMPLES_PER_RANGE * math.ceil(total_bytes / range_bytes)
    sample = (
        sizes.where(uniform_hash < F.col("size") * (n_samples / total_bytes))
        .select("key.*")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    boundary_keys = sample.take(
        np.arange(
            _SAMPLES_PER_RANGE,
            len(sample) - _SAMPLES_PER_RANGE // 2,
            _SAMPLES_PER_RANGE,
        )
    ).to_pylist()
    boundaries = [{**key, "copy": 0} for key in boundary_keys]
    skewed_keys = (
        sizes.groupBy("key")
        .agg(F.ceil(F.sum("size") / range_bytes).alias("n_ranges"))
        .where("n_ranges > 1")
    )
    for key, n_ranges in skewed_keys.collect():
        boundaries += [
            {**key.asDict(), "copy": _COPY_ID_RANGE * index // n_ranges}
            for index in range(n_ranges + 1)
        ]
    return sorted(
        boundaries,
        key=lambda b: (b["id"] is not None, b["id"] or 0, b["digest"], b["copy"]),
    )


def _find_range_index(key: Column, boundaries: list[dict]) -> Column:
    """Count the sorted boundaries that are less than or equal to the key, using binary search."""
    boundary_array = constant(boundaries, _BOUNDARIES_SCHEMA)
    steps = constant(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _fraction_of_range(key: Column, low: Column, high: Column) -> Column:
    """Return the key's relative position (0 to 1) between two boundaries, using the first field where they differ."""
    fraction = F.lit(0.0)
    for name in ("copy", "digest", "id"):
        offset, span = (
            (end[name].cast("decimal(20)") - low[name]).cast("double")
            for end in (key, high)
        )
        fraction = F.when(low[name].eqNullSafe(high[name]), fraction).otherwise(
            F.zeroifnull(F.try_divide(offset, span))
        )
    return fraction


def _iter_packing_groups(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[tuple[int, list]]:
    """Yield the shard id with each group of consecutive tokenized documents to be packed together."""
    group, n_tokens = [], 0
    for batch in batches:
        for shard, doc_id, encoded in zip(
            batch["shard"], batch["doc_id"], encoder.encode(batch["text"])
        ):
            group.append(_build_document(doc_id.as_py(), *encoded, config))
            n_tokens += len(group[-1].ids)
            if n_tokens >= config.plan_tokens:
                yield shard.as_py(), group
                group, n_tokens = [], 0
    if group:
        yield shard.as_py(), group


def _build_document(
    doc_id: Any, ids: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> _TokenizedDocument:
    """Build a document with its candidate cut positions and penalties. The end id belongs to the last sentence."""
    positions = ends = np.append(sentence_ends[sentence_ends < len(ids)], len(ids) + 1)
    if len(ids) >= config.capacity:
        lengths = np.diff(ends, prepend=0)
        is_candidate = np.repeat(lengths > config.capacity, lengths)
        is_candidate[ends - 1] = True
        positions = np.flatnonzero(is_candidate) + 1
    penalties = np.full(len(positions), config.forced_penalty)
    penalties[positions.searchsorted(ends)] = config.sentence_penalty
    penalties[-1] = 0
    return _TokenizedDocument(
        doc_id,
        np.append(ids, config.end_id).astype(TOKEN_ID_DTYPE),
        positions,
        penalties,
    )


def _pieces(
    documents: Sequence[_TokenizedDocument], cuts: Sequence[int], first_sequence_id: int
) -> Iterator[tuple]:
    sequence_index, offset, n_packed = 0, 0, 0
    for document in documents:
        start, n_tokens = 0, len(document.ids)
        while start < n_tokens:
            if n_packed == cuts[sequence_index]:
                sequence_index, offset = sequence_index + 1, 0
            length = min(n_tokens - start, cuts[sequence_index] - n_packed)
            ids = document.ids[start : start + length].tobytes()
            yield document.doc_id, start, length, n_tokens, first_sequence_id + sequence_index, offset, ids
            start = start + length
            offset = offset + length
            n_packed = n_packed + length
