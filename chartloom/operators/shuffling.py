"""Compute exact positions in a seeded random order without sorting a whole table in one task.

Random draws are uniform, so bucketing on their leading bits gives evenly sized buckets regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.draws import RANDOM_BITS, draw
from chartloom.runtime.execution import partition_by

_POSITION_BUCKET_BITS = 16
_HISTOGRAM_BITS = 12
_MAX_SORTABLE_KEYS = 100_000


def shuffle_order(key: Sequence[str], seed: int) -> list[Column]:
    """Return sort columns that put rows with distinct keys in a reproducible random order."""
    return [draw(seed, "order", *key), *map(F.col, key)]


def shuffle_within_splits(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Repartition and sort a materialised table so that each split follows ``shuffle_order`` across partitions.

    Each partition covers an equal range of draws. ``orderBy`` would need an extra scan to sample the range bounds.
    """
    sort_cols = shuffle_order(key, seed)
    n_partitions = max(1, df.rdd.getNumPartitions())
    partition_id = F.shiftright(
        F.shiftright(sort_cols[0], RANDOM_BITS - 32) * n_partitions, 32
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "split", *sort_cols
    )


def with_shuffle_position(
    df: DataFrame, group_cols: Sequence[str], key: Sequence[str], seed: int
) -> DataFrame:
    """Add ``position``, the row's zero-based index in its group's ``shuffle_order``, and ``group_size``."""
    sort_cols = shuffle_order(key, seed)
    bucketed = df.withColumn(
        "bucket", F.shiftright(sort_cols[0], RANDOM_BITS - _POSITION_BUCKET_BITS)
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_starts = (
        bucketed.groupBy(*group_cols, "bucket")
        .count()
        .select(
            *group_cols,
            "bucket",
            (
                F.sum("count").over(group_window.orderBy("bucket")) - F.col("count")
            ).alias("bucket_start"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*group_cols, "bucket").orderBy(*sort_cols)
        )
        - 1
    )
    # Partition up front so that the join and the window share one shuffle.
    joined = partition_by(bucketed, *group_cols, "bucket").join(
        bucket_starts.hint("shuffle_hash"), [*group_cols, "bucket"]
    )
    return joined.select(
        *df.columns,
        (F.col("bucket_start") + index_in_bucket).alias("position"),
        "group_size",
    )


class RandomOrder:
    """A seeded random order of distinct keys that can be split after an exact number of keys.

    The cutoff is located using histograms of the draws and expressed as a predicate on the key. Applying it never
    shuffles the rows, which may contain long texts or share a hot key.
    """

    def __init__(self, keys_df: DataFrame, key: str, seed: int, purpose: str):
        self._draw = draw(seed, purpose, key)
        self._key = F.col(key)
        self._drawn = keys_df.select(self._draw.alias("draw"), self._key.alias("key"))
        self._top_histogram = self._histogram(
            self._drawn, RANDOM_BITS - _HISTOGRAM_BITS
        )
        self.size = sum(count for _, count in self._top_histogram)

    def among_first(self, count: int) -> Column:
        """Return a predicate that is true for exactly the first ``count`` keys."""
        if not 0 < count < self.size:
            return F.lit(count > 0)
        shift = RANDOM_BITS - _HISTOGRAM_BITS
        histogram = self._top_histogram
        while True:
            bucket, bucket_size, count = self._bucket_at(histogram, count)
            if count == 0:
                return self._draw < (bucket << shift)
            bucket_df = self._drawn.filter(F.shiftright("draw", shift) == bucket)
            if bucket_size <= _MAX_SORTABLE_KEYS or shift == 0:
                cutoff = bucket_df.orderBy("draw", "key").offset(count).first()
                return (self._draw < cutoff.draw) | (
                    (self._draw == cutoff.draw) & (self._key < cutoff.key)
                )
            shift -= _HISTOGRAM_BITS
            histogram = self._histogram(bucket_df, shift)

    @staticmethod
    def _histogram(draws_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        """Collect at most ``2 ** _HISTOGRAM_BITS`` (bucket, size) pairs, sorted by bucket."""
        return sorted(
            map(tuple, draws_df.groupBy(F.shiftright("draw", shift)).count().collect())
        )

    @staticmethod
    def _bucket_at(
        histogram: list[tuple[int, int]], position: int
    ) -> tuple[int, int, int]:
        """Return the bucket containing the key at ``position``, its size, and the key's offset within it."""
        for bucket, size in histogram:
            if position < size:
                return bucket, size, position
            position -= size
        raise RuntimeError("The keys changed while they were being split")
