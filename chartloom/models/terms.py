"""Hashed bag-of-words features used by every model: the distinct words of the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import indices

TERMS = "terms"
_ROWS_PER_BATCH = 2**10


def terms(text: Column | str) -> Column:
    """Return the 64-bit hashes of a text's distinct lowercase words."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def with_terms(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its hashed ``terms``."""
    return df.withColumn(TERMS, terms("text")).drop("text")


def shared_terms(first: Column | str, second: Column | str) -> Column:
    """Return the intersection of two term arrays, followed by its zero-based indices.

    The indices encode the overlap size, so words unseen in training still contribute.
    """
    overlap = F.array_intersect(first, second)
    return F.concat(overlap, indices(F.size(overlap)).cast("array<bigint>"))


class TermMatrix:
    """A sparse document-term matrix for a batch, with one row per text and one column per vocabulary term."""

    def __init__(self, term_arrays: pa.ListArray, vocabulary: np.ndarray):
        col_idx = pc.index_in(term_arrays.flatten(), pa.array(vocabulary))
        row_idx = np.repeat(
            np.arange(len(term_arrays)), term_arrays.value_lengths().to_numpy()
        )
        self._texts = row_idx[np.asarray(col_idx.is_valid())]
        self._columns = col_idx.drop_null().to_numpy()
        self._width, self._lengths = len(vocabulary), np.bincount(
            self._texts, minlength=len(term_arrays)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix``: for each text, sum the rows that correspond to its terms."""
        return _segment_sum(matrix, self._columns, self._lengths)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``matrix``: for each term, sum the rows of the texts that contain it."""
        texts_by_column = self._texts[np.argsort(self._columns)]
        return _segment_sum(
            matrix, texts_by_column, np.bincount(self._columns, minlength=self._width)
        )


def _segment_sum(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``matrix[row_indices]`` over consecutive segments of the given lengths.

    Segments of equal length are summed together, in blocks that fit the CPU cache. Rows are added in order within each
    segment, so its sum never depends on the other segments in the batch.
    """
    starts = np.cumsum(lengths) - lengths
    length_order = np.argsort(lengths)
    sums = np.zeros((len(lengths), *matrix.shape[1:]), matrix.dtype)
    unique_lengths, bucket_starts = np.unique(lengths[length_order], return_index=True)
    for length, bucket in zip(
        unique_lengths, np.split(length_order, bucket_starts[1:])
    ):
        offsets = np.arange(length)[:, None]
        block_size = 1 + _ROWS_PER_BATCH // max(1, length)
        for block_start in range(0, len(bucket) if length else 0, block_size):
            segments = bucket[block_start : block_start + block_size]
            block = matrix.take(row_indices[starts[segments] + offsets], axis=0)
            # Use cumsum for a single column, where NumPy's pairwise summation would change the order of addition.
            sums[segments] = (
                block.sum(axis=0) if block[0].size > 1 else block.cumsum(axis=0)[-1]
            )
    return sums


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
