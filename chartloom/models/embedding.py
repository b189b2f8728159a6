"""Word embeddings learned from matched and mismatched pairs of admission and discharge chunks.

A text's embedding is the sum of its word vectors. The vectors span the directions in which matched chunks are more
similar than mismatched ones: the leading eigenvectors of the difference between the two word co-occurrence matrices.
Subspace iteration computes them in a few distributed passes without materializing that word-by-word matrix.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.classifier import Classifier, with_logits
from chartloom.models.terms import TERMS, TermMatrix, as_list_array
from chartloom.operators.examples import MATCH
from chartloom.runtime import files

logger = logging.getLogger(__name__)

MAX_WEIGHTS = 2**23

# Smoothing for IDF scaling: caps each word's weight at that of a word occurring in this fraction of the chunks.
_MIN_IDF = 0.005

# Classifier inputs are quantized to multiples of this step so that gradient sums don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-6
_LOGITS_PER_BATCH = 2**17
_LARGEST_EXACT_FLOAT = 2.0**53
_SUMS_PER_ROW = 2**14


@dataclass(frozen=True)
class Embedding:
    """Word embedding with one row of ``vectors`` per ``vocabulary`` term. Out-of-vocabulary terms are ignored."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        vector_size: int,
        n_passes: int,
        seed: int,
        max_weights: int = MAX_WEIGHTS,
    ) -> "Embedding":
        """Fit the embedding on chunk pairs with a ``label`` and the term arrays ``text_a`` and ``text_b``.

        Each term gets its own vector. The vectors are collected to the driver, so ``max_weights`` caps their total
        number of entries. If it is exceeded, only the most frequent terms are kept and a warning is logged.
        """
        vocabulary, counts = _get_most_frequent_terms(
            examples_df, max_weights // vector_size
        )
        scale = ((counts / (2 * examples_df.count()) + _MIN_IDF) ** -0.5).astype(
            np.float32
        )[:, None]
        basis = np.random.default_rng(seed).standard_normal(
            (len(vocabulary), vector_size), np.float32
        )
        for _ in range(n_passes):
            orthonormal, _ = np.linalg.qr(
                scale * _sum_contrastive_vectors(examples_df, vocabulary, scale * basis)
            )
            basis = np.zeros_like(basis)
            basis[:, : orthonormal.shape[1]] = orthonormal
        return cls(vocabulary, scale * basis)

    def embed(self, terms: Column | str) -> Column:
        """Compute the text embedding for a column of term arrays."""
        vocabulary = self.vocabulary
        vectors = self.vectors

        @F.arrow_udf("array<float>")
        def embed(term_arrays: pa.Array) -> pa.Array:
            return as_list_array(TermMatrix(term_arrays, vocabulary).times(vectors))

        return embed(terms)

    def packed(self, terms: Column | str) -> Column:
        """Compute the quantized text embedding and serialize it to the binary format ``PackedVectors`` reads."""
        vocabulary = self.vocabulary
        vectors = self.vectors

        @F.arrow_udf("binary")
        def pack(term_arrays: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    np.ndarray.tobytes,
                    _compute_quantized_vectors(term_arrays, vocabulary, vectors),
                ),
                pa.binary(),
            )

        return pack(terms)

    def reader(self, n_labels: int) -> "PackedVectors":
        """Create a reader of ``packed`` vectors for a model with ``n_labels`` labels."""
        return PackedVectors(
            np.result_type(self.vectors, np.float32), self.vectors.shape[1], n_labels
        )

    def moments(self, df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-dimension mean and variance (at least 1) of the text embeddings, in quantized units."""
        summary = Summarizer.metrics("mean", "variance").summary(
            array_to_vector(F.col("vector"))
        )
        stats_row = (
            df.select(self.embed(TERMS).alias("vector"))
            .groupBy(F.lit(True))
            .agg(summary)
            .first()
        )
        mean, variance = (
            map(np.array, stats_row[1])
            if stats_row
            else np.zeros((2, self.vectors.shape[1]))
        )
        # Round for reproducibility: the least significant digits depend on task order.
        return np.rint(mean / _QUANTIZATION_STEP), np.rint(
            variance / _QUANTIZATION_STEP**2
        ).clip(1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary and vectors to an ``.npz`` file."""
        files.write_arrays(
            spark, path, vocabulary=self.vocabulary, vectors=self.vectors
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Embedding":
        """Load an embedding written by ``save``."""
        arrays = files.read_arrays(spark, path)
        if "vocabulary" not in arrays:
            raise ValueError(
                f"The word vectors in {path} have an older format, without their terms; learn them again"
            )
        return cls(**arrays)


class _DenseFeatureBatch(NamedTuple):
    """A batch of integer-valued text embeddings with the same interface as ``SparseFeatureBatch``."""

    vectors: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.vectors @ weights.reshape(self.vectors.shape[1], -1)

    def add_gradient(self, errors: np.ndarray, gradient: np.ndarray) -> None:
        # Float matmul is much faster than integer matmul, and is exact as long as every sum stays below 2**53.
        sum_bound = abs(self.vectors).sum(axis=0).max(initial=0) * max(
            errors.max(initial=0), -errors.min(initial=0)
        )
        dtype = float if sum_bound < _LARGEST_EXACT_FLOAT else np.int64
        gradient += (
            (
                self.vectors.T.astype(dtype, copy=False)
                @ errors.astype(dtype, copy=False)
            )
            .astype(np.int64)
            .ravel()
        )


class PackedVectors(NamedTuple):
    """Deserializes the output of ``Embedding.packed``, which avoids recomputing text embeddings on every pass."""

    dtype: np.dtype
    size: int
    n_labels: int

    def in_runs(
        self, packed: pa.BinaryArray
    ) -> Iterator[tuple[slice, _DenseFeatureBatch]]:
        """Deserialize the vectors and yield consecutive ``(row slice, features)`` mini-batches of bounded size."""
        return _iter_vector_batches(
            np.frombuffer(b"".join(packed.to_pylist()), self.dtype).reshape(
                -1, self.size
            ),
            self.n_labels,
        )


class VectorWeightIndex:
    """Dense counterpart of ``TermWeightIndex``, with one weight per embedding dimension and label."""

    def __init__(self, vocabulary: np.ndarray, word_vectors: np.ndarray, n_labels: int):
        self._vocabulary = vocabulary
        self._word_vectors = word_vectors
        self._n_labels = n_labels
        self.label_indices = np.tile(np.arange(n_labels), word_vectors.shape[1])

    def in_runs(
        self, term_arrays: pa.ListArray
    ) -> Iterator[tuple[slice, _DenseFeatureBatch]]:
        """Embed the texts and yield consecutive ``(row slice, features)`` mini-batches of bounded size."""
        return _iter_vector_batches(
            _compute_quantized_vectors(
                term_arrays, self._vocabulary, self._word_vectors
            ),
            self._n_labels,
        )

    def classifier(
        self,
        spark: SparkSession,
        labels: Sequence[str],
        multilabel: bool,
        weights: np.ndarray,
        bias: np.ndarray,
    ) -> "VectorClassifier":
        """Build a classifier from the given weights and bias."""
        model_kwargs = {
            "word_vectors": self._word_vectors,
            "weights": weights,
            "bias": bias,
            "multilabel": multilabel,
        }
        return VectorClassifier(
            labels, TERMS, vocabulary=self._vocabulary, **model_kwargs
        )


@dataclass(frozen=True, kw_only=True)
class VectorClassifier(Classifier):
    """Single- or multi-label classifier on text embeddings. Saved with its ``word_vectors``, so its input is terms."""

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    multilabel: bool

    def score(self, df: DataFrame) -> DataFrame:
        weight_index = VectorWeightIndex(
            self.vocabulary, self.word_vectors, len(self.bias)
        )
        weights = self.weights
        bias = self.bias

        def score_batch(term_arrays: pa.ListArray) -> Iterator:
            return (
                (row_slice, [features.times(weights) + bias])
                for row_slice, features in weight_index.in_runs(term_arrays)
            )

        return with_logits(df, score_batch).drop("model_no")


def _compute_quantized_vectors(
    term_arrays: pa.ListArray, vocabulary: np.ndarray, word_vectors: np.ndarray
) -> np.ndarray:
    embeddings = TermMatrix(term_arrays, vocabulary).times(word_vectors)
    return np.rint(
        embeddings.astype(np.result_type(word_vectors, np.float32)) / _QUANTIZATION_STEP
    )


def _iter_vector_batches(
    vectors: np.ndarray, n_labels: int
) -> Iterator[tuple[slice, _DenseFeatureBatch]]:
    batch_size = 1 + _LOGITS_PER_BATCH // max(1, n_labels)
    for start in range(0, len(vectors), batch_size):
        row_slice = slice(start, start + batch_size)
        yield row_slice, _DenseFeatureBatch(vectors[row_slice].astype(float))


def _get_most_frequent_terms(
    examples_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_terms`` terms, most frequent first, and the number of chunks containing each."""
    counts_df = (
        examples_df.select(F.explode(F.concat("text_a", "text_b")).alias("term"))
        .groupBy("term")
        .count()
    )
    top_terms = (
        counts_df.orderBy(F.desc("count"), "term").limit(max_terms + 1).toArrow()
    )
    if len(top_terms) > max_terms:
        logger.warning(
            "Only the %d most frequent terms get a word vector; raise max_weights for more",
            max_terms,
        )
    return tuple(column.to_numpy() for column in top_terms[:max_terms].columns)


def _sum_contrastive_vectors(
    examples_df: DataFrame, vocabulary: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """For each term, sum the embeddings of its matched chunks and subtract those of its mismatched chunks."""
    blocks_shape = math.ceil(vectors.size / _SUMS_PER_ROW), _SUMS_PER_ROW

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(blocks_shape)
        sums = blocks.ravel()[: vectors.size].reshape(vectors.shape)
        for batch in batches:
            matrix_a = TermMatrix(batch["text_a"], vocabulary)
            matrix_b = TermMatrix(batch["text_b"], vocabulary)
            sign = np.where(batch["label"].to_numpy() == MATCH, 1, -1).astype(
                np.float32
            )[:, None]
            sums += matrix_a.transposed_times(sign * matrix_b.times(vectors))
            sums += matrix_b.transposed_times(sign * matrix_a.times(vectors))
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {"block": nonzero_indices, "part": as_list_array(blocks[nonzero_indices])}
        )

    partial_sums_df = examples_df.mapInArrow(
        sum_partition, "block bigint, part array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("part"))), "float32")
    block_indices, block_sums = (
        partial_sums_df.groupBy("block").agg(total).toArrow().columns
    )
    result = np.zeros(blocks_shape, vectors.dtype)
    result[block_indices.to_numpy()] = (
        block_sums.combine_chunks().flatten().to_numpy().reshape(-1, _SUMS_PER_ROW)
    )
    return result.ravel()[: vectors.size].reshape(vectors.shape)
