"""Uniform random shuffle into exactly sized shards, using a single exchange of the rows (Gustedt, 2003).

The input is split into source chunks and each shard into blocks. The number of rows each source sends to each block is
sampled from the distribution induced by a uniform permutation. Each source randomly assigns its rows to blocks to match
those counts, and each block permutes the rows it receives. No task holds a whole shard, and the full communication
matrix is never materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.skew import look_up
from chartloom.runtime.workspace import stage


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and random seed. Each task processes ``max(block_rows, sqrt(total rows))`` rows."""

    n_shards: int = 8
    seed: int = 0
    block_rows: int = 8192

    def __post_init__(self):
        if min(self.n_shards, self.block_rows) < 1 or self.seed < 0:
            raise ValueError(
                "There must be a shard and a row per block, and the seed cannot be negative"
            )


@dataclass(frozen=True)
class CommunicationMatrix:
    """The number of rows that each source sends to each block. Blocks are numbered in shard order."""

    n_rows: int
    n_shards: int
    block_rows: int
    seed: int

    @property
    def n_sources(self) -> int:
        """The number of input chunks of ``block_rows`` rows. The last chunk may be smaller."""
        return -(-self.n_rows // self.block_rows)

    @property
    def blocks_per_shard(self) -> int:
        """The number of blocks that the largest shard needs."""
        return max(1, -(-self.n_sources // self.n_shards))

    def block_sizes(self) -> np.ndarray:
        """Return the row count of each block (the column sums). Remainder rows go to the first shards, one each."""
        shard_sizes = (self.n_rows + np.arange(self.n_shards)[::-1]) // self.n_shards
        remaining_rows = shard_sizes[:, None] - self.block_rows * np.arange(
            self.blocks_per_shard
        )
        return remaining_rows.clip(0, self.block_rows).ravel()

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that ``source`` sends to each block.

        The source range is bisected repeatedly, sampling the left half's counts from those of the whole range. Each
        sample has its own seed, so all tasks compute the same counts without coordination.
        """
        counts = self.block_sizes()
        start = 0
        end = self.n_sources
        while end - start > 1:
            mid = (start + end) // 2
            left_counts = sample_hypergeometric(
                counts, (mid - start) * self.block_rows, self._random(start, end)
            )
            counts, start, end = (
                (left_counts, start, mid)
                if source < mid
                else (counts - left_counts, mid, end)
            )
        return counts

    def targets(self, source: int) -> np.ndarray:
        """Return the randomly assigned target block of each row in ``source``."""
        counts = self.row(source)
        return self._random(source, source + 1).permutation(
            np.repeat(np.arange(len(counts)), counts)
        )

    def _random(self, start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([start, end, self.seed])


def sample_hypergeometric(
    population: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts for ``n_draws`` draws without replacement from a population of any size.

    NumPy's sampler is limited to a billion items. This one selects every item with equal probability, then corrects any
    surplus or shortfall the same way. Each step treats all items alike, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := n_draws - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def shuffle_into_shards(
    df: DataFrame, config: ShardingConfig = ShardingConfig(), *, stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within it. Shard sizes differ by at most one row.

    All such assignments are equally likely. The output is in runs of consecutive slots, ready to write by ``shard``.

    Rows are identified by their position in a Parquet file, so task retries are deterministic, and the same files and
    seed give the same result on any cluster. The input is first staged in the shared folder unless ``stored`` is set,
    in which case it must be a Parquet scan with no filter or join.

    Column values are never inspected, so nulls, long texts and ties have no effect, and each duplicate row gets its own
    slot. All columns are preserved, except that an existing ``shard`` or ``slot`` is replaced. Empty input returns no rows.
    """
    numbered_df, n_rows = _add_row_numbers(
        df if stored else stage(df, "unshuffled"), config.block_rows
    )
    block_rows = max(config.block_rows, math.isqrt(n_rows))
    matrix = CommunicationMatrix(n_rows, config.n_shards, block_rows, config.seed)

    @F.arrow_udf("int")
    def assign_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_targets = lru_cache(2)(matrix.targets)
        for row_numbers in batches:
            sources, offsets = np.divmod(row_numbers.to_numpy(), block_rows)
            blocks = np.empty(len(row_numbers), np.int32)
            for source in np.unique(sources).tolist():
                blocks[sources == source] = get_targets(source)[
                    offsets[sources == source]
                ]
            yield pa.array(blocks)

    assigned_df = numbered_df.withColumn("block", assign_block("number"))
    shuffled_df = assigned_df.repartitionById(
        config.n_shards * matrix.blocks_per_shard, "block"
    )
    shuffled_df = shuffled_df.withColumn(
        "shard", F.expr(f"int(block div {matrix.blocks_per_shard})")
    )
    block_window = Window.partitionBy("shard", "block").orderBy(
        F.xxhash64(F.lit(config.seed), "number"), "number"
    )
    first_slot = (F.col("block") % matrix.blocks_per_shard).cast("bigint") * block_rows
    data_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return shuffled_df.select(
        *data_columns,
        "shard",
        (first_slot + F.row_number().over(block_window) - 1).alias("slot"),
    )


def _add_row_numbers(scan_df: DataFrame, chunk_rows: int) -> tuple[DataFrame, int]:
    """Return each ``row`` with a global ``number``, ordered by file path and row index, and the total row count."""
    metadata = scan_df.metadataColumn("_metadata")
    rows_df = scan_df.select(
        metadata.file_path.alias("file"),
        metadata.row_index.alias("place"),
        F.struct("*").alias("row"),
    )
    sizes_df = rows_df.groupBy("file").agg(
        F.count("*").alias("size"), (F.max("place") + 1).alias("end")
    )
    file_offset = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    sizes_df = stage(sizes_df.withColumn("earlier", file_offset), "file-sizes")
    n_rows, has_gaps = sizes_df.select(
        F.zeroifnull(F.sum("size")), F.some(F.col("size") != F.col("end"))
    ).first()
    if has_gaps:
        raise ValueError(
            "The rows were said to be stored, but they are not all the rows of their files"
        )
    joined_df = look_up(
        rows_df,
        sizes_df.select("file", "earlier"),
        "file",
        by=F.floor(F.col("place") / chunk_rows),
    )
    return (
        joined_df.select((F.col("earlier") + F.col("place")).alias("number"), "row"),
        n_rows,
    )
