"""Link all 64-bit fingerprints within a given Hamming distance using anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code. Each fingerprint is indexed under its home anchor, the one within the
covering radius, and probes every anchor within that radius plus the distance threshold. It therefore probes the home
anchor of each of its neighbours.

A covering code over all 64 bits would replicate each fingerprint thousands of times. However, two fingerprints within
distance ``d`` are within ``d // 2`` in one of their halves, so each half is covered separately by the perfect Hamming
code of length 31 and radius 1. For a distance of 3, this takes 32 probes among 2 ** 27 anchors and misses no pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.llm.components import build_spanning_forest
from chartloom.operators.skew import look_up
from chartloom.runtime.execution import partition_by
from chartloom.runtime.workspace import stage

CODE_LENGTH = 31
CHECK_BITS = 5
COVERING_RADIUS = 1
MAX_DISTANCE = 5
TILE_SIDE = 500
_MAX_BUFFERED_PAIRS = 500_000


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``child``-``parent`` edges between distinct fingerprints, with the same connectivity as all near pairs.

    Comparisons at a hot anchor are split into tiles of about ``tile_side`` indexed fingerprints by as many probes, and
    each tile is grouped separately. Each task emits a spanning forest of its near pairs instead of the pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    tiled = _assign_tiles(
        assign_anchors(partition_by(fingerprints, "fingerprint"), max_distance),
        tile_side,
    )
    tiles = (
        tiled.repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            F.collect_list(F.when(F.col("at_home"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("at_home"), F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
        .filter(
            (F.size("residents") > 0)
            & (F.size(F.array_union("residents", "visitors")) > 1)
        )
    )

    def link_near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _find_near_pairs(batches, max_distance):
            yield pa.record_batch(
                list(build_spanning_forest(pairs)), ["child", "parent"]
            )

    return tiles.select("residents", "visitors").mapInArrow(
        link_near_pairs, "child bigint, parent bigint"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint``, ``anchor`` and ``at_home``: per half, one row for the home anchor and one per probe."""
    half_cols = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint")
    words = F.array(*[half.bitwiseAND(2**CODE_LENGTH - 1) for half in half_cols])
    halves = fingerprints.select(
        "fingerprint", F.posexplode(words).alias("half", "word")
    )
    # The first mask in each list gives the home anchor. It is repeated because a fingerprint also probes that anchor.
    flip_masks = [
        [masks[0], *masks]
        for masks in _flip_masks_by_syndrome(COVERING_RADIUS + max_distance // 2)
    ]
    exploded_masks = F.posexplode(
        constant(flip_masks, "array<array<bigint>>")[_syndrome(F.col("word"))]
    )
    anchor = F.col("word").bitwiseXOR(F.col("flip")) * 2 + F.col("half")
    assignments = halves.select("*", exploded_masks.alias("place", "flip"))
    return assignments.select(
        "fingerprint", anchor.alias("anchor"), (F.col("place") == 0).alias("at_home")
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits, which is zero for codewords."""
    masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(masks)
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` bits that yield a codeword, lowest weight first."""
    masks: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_LENGTH), weight):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _assign_tiles(assignments: DataFrame, tile_side: int) -> DataFrame:
    """Add a ``tile`` column that splits each hot anchor into a grid.

    An indexed fingerprint is replicated across one grid row and a probe across one column, so every pair shares a tile.
    """
    at_home = F.col("at_home")
    grids = assignments.groupBy("anchor").agg(
        F.ceil(F.count_if(at_home) / tile_side).alias("rows"),
        F.ceil(F.count_if(~at_home) / tile_side).alias("columns"),
    )
    hot_anchors = stage(grids.filter(F.col("columns") > 1), "crowded-anchors")
    n_rows = F.greatest("rows", F.lit(1))
    n_cols = F.greatest("columns", F.lit(1))
    steps = F.explode(
        F.sequence(F.lit(0), F.when(at_home, n_cols).otherwise(n_rows) - 1)
    )
    salt = F.xxhash64("fingerprint")
    step = F.col("step")
    tile = F.when(at_home, F.pmod(salt, n_rows) * n_cols + step).otherwise(
        step * n_cols + F.pmod(salt, n_cols)
    )
    replicated = look_up(
        assignments, hot_anchors, "anchor", by="fingerprint"
    ).withColumn("step", steps)
    return replicated.select("fingerprint", "anchor", "at_home", tile.alias("tile"))


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for tile in zip(*batch.columns):
            indexed, probes = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64))
            indexed_pos, probe_pos = np.nonzero(
                (distances <= max_distance) & (indexed[:, None] < probes)
            )
            if len(indexed_pos):
                buffer.append(np.stack([indexed[indexed_pos], probes[probe_pos]]))
                n_buffered += len(indexed_pos)
            if n_buffered >= _MAX_BUFFERED_PAIRS:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)
