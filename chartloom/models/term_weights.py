"""Classifiers backed by a sparse weight table, with one row per weighted (term, label) pair."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.classifier import Classifier, with_logits
from chartloom.models.terms import TERMS, as_list_array
from chartloom.operators.relational import literal_table
from chartloom.operators.skew import look_up
from chartloom.runtime.workspace import stage
from chartloom.sources.task_files import MAX_LABELS

# This many weights take about 100 MB of memory per task.
MAX_WEIGHTS_IN_TASK = 2**22
_USES_AT_ONCE = 2**20


class SparseFeatureBatch(NamedTuple):
    """A batch of texts as a sparse matrix: entry ``i`` adds the weight at ``cells[i]`` to logit ``logits[i]``."""

    shape: tuple[int, int]
    cells: np.ndarray
    logits: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the weight vector to get the logits, excluding the bias."""
        return np.bincount(
            self.logits, weights[self.cells], self.shape[0] * self.shape[1]
        ).reshape(self.shape)

    def add_gradient(self, errors: np.ndarray, gradient: np.ndarray) -> None:
        """Add each logit's error, in place, to the gradient of every weight that contributes to it."""
        np.add.at(
            gradient,
            self.cells,
            errors.ravel()[self.logits].astype(np.int64, copy=False),
        )


class TermWeightIndex:
    """A term lookup index over a table of (``term``, ``label_idx``) pairs. The table must be sorted by term."""

    def __init__(self, cells: pa.Table, n_labels: int):
        self._terms, self._firsts, self._sizes = np.unique(
            cells["term"], return_index=True, return_counts=True
        )
        self.label_indices = cells["label_idx"].to_numpy()
        self._n_labels = n_labels

    def in_runs(
        self, term_arrays: pa.ListArray
    ) -> Iterator[tuple[slice, SparseFeatureBatch]]:
        """Split a batch into contiguous, size-bounded sub-batches and yield each one's row slice and features."""
        terms = term_arrays.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(term_arrays.value_lengths()))
        idx = self._terms.searchsorted(terms)
        matched = np.flatnonzero(idx < len(self._terms))
        matched = matched[self._terms[idx[matched]] == terms[matched]]
        starts = self._firsts[idx[matched]]
        sizes = self._sizes[idx[matched]]
        offsets = matched.searchsorted(offsets)
        entry_offsets = np.append(0, np.cumsum(sizes))
        cum_cost = entry_offsets[offsets[:-1]] + self._n_labels * np.arange(
            len(term_arrays)
        )
        for start, end in pairwise(
            [
                *np.unique(cum_cost // _USES_AT_ONCE, return_index=True)[1],
                len(term_arrays),
            ]
        ):
            term_slice = slice(offsets[start], offsets[end])
            entries = np.arange(
                entry_offsets[term_slice.start], entry_offsets[term_slice.stop]
            )
            weight_indices = entries + np.repeat(
                starts[term_slice] - entry_offsets[term_slice], sizes[term_slice]
            )
            row_indices = np.repeat(
                np.arange(end - start), np.diff(entry_offsets[offsets[start : end + 1]])
            )
            logit_indices = (
                row_indices * self._n_labels + self.label_indices[weight_indices]
            )
            yield slice(start, end), SparseFeatureBatch(
                (end - start, self._n_labels), weight_indices, logit_indices
            )

    def classifier(
        self,
        spark: SparkSession,
        labels: Sequence[str],
        multilabel: bool,
        weights: np.ndarray,
        bias: np.ndarray,
    ) -> "TermClassifier":
        """Build a classifier from one weight per indexed (term, label) pair, dropping zero weights."""
        columns = {
            "term": np.repeat(self._terms, self._sizes),
            "label_idx": self.label_indices,
            "weight": weights,
        }
        weights_df = spark.createDataFrame(pa.table(columns).filter(weights != 0))
        return (MultiLabelClassifier if multilabel else TermClassifier)(
            labels, TERMS, bias, weights_df
        )


@dataclass(frozen=True)
class TermClassifier(Classifier):
    """A linear classifier with a ``bias`` per label and a (``term``, ``label_idx``, ``weight``) table of any size.

    Weights are integer multiples of ``WEIGHT_UNIT``, so sums are order-independent and identical texts get identical
    scores.
    """

    bias: np.ndarray
    weights: DataFrame

    multilabel: ClassVar[bool] = False
    WEIGHT_UNIT: ClassVar[float] = 2.0**-24

    @cached_property
    def scores_in_row(self) -> bool:
        return self.weights.count() <= MAX_WEIGHTS_IN_TASK

    def score(self, df: DataFrame) -> DataFrame:
        """Compute ``logits``, sending the weights to every task if they fit and falling back to a join otherwise.

        Both strategies produce identical logits.
        """
        if not self.scores_in_row:
            return self._score_by_join(df)
        table = self.weights.toArrow().sort_by("term")
        bias = self.bias
        index = TermWeightIndex(table, len(bias))
        weights = table["weight"].to_numpy()

        def score_batch(term_arrays: pa.ListArray) -> Iterator:
            return (
                (row_slice, [features.times(weights) + bias])
                for row_slice, features in index.in_runs(term_arrays)
            )

        return with_logits(df, score_batch).drop("model_no")

    def _score_by_join(self, df: DataFrame) -> DataFrame:
        """Score by joining to the weights, spreading the most frequent terms across tasks to reduce skew.

        Both aggregations and the join back to the input then share one shuffle.
        """
        staged_df = stage(
            df.withColumn("row_no", F.monotonically_increasing_id()), "unscored"
        )
        bias = self.bias
        terms_df = staged_df.select("row_no", F.explode(TERMS).alias("term"))
        weighted_df = look_up(
            terms_df, self.weights, "term", by="row_no", how="inner"
        ).repartition("row_no")
        sums_df = weighted_df.groupBy("row_no", "label_idx").agg(
            F.sum("weight").alias("sum")
        )
        sums_df = sums_df.groupBy("row_no").agg(
            F.collect_list(F.struct("label_idx", "sum")).alias("sums")
        )

        @F.arrow_udf("array<double>")
        def to_logits(label_sums: pa.Array) -> pa.Array:
            logits = np.tile(bias, (len(label_sums), 1))
            label_indices, values = (
                field.to_numpy() for field in label_sums.flatten().flatten()
            )
            logits[
                label_sums.value_parent_indices().to_numpy(), label_indices
            ] += values
            return as_list_array(logits)

        return staged_df.join(sums_df, "row_no", "left").select(
            *df.drop(TERMS).columns, to_logits("sums").alias("logits")
        )


class MultiLabelClassifier(TermClassifier):
    """A ``TermClassifier`` that predicts each label independently."""

    multilabel: ClassVar[bool] = True

    def restricted_to(self, labels: Sequence[str]) -> "MultiLabelClassifier":
        """Reindex the model to the given labels. Unknown labels get the lowest bias (at most 0) and no weights."""
        old_idx = {label: i for i, label in enumerate(self.labels)}
        bias = np.array(
            [
                (
                    self.bias[old_idx[label]]
                    if label in old_idx
                    else self.bias.min(initial=0)
                )
                for label in labels
            ]
        )
        idx_pairs = [
            (old_idx[label], new_idx)
            for new_idx, label in enumerate(labels)
            if label in old_idx
        ]
        df = self.weights.join(
            build_label_table(self.weights, idx_pairs, "label_idx int, place int"),
            "label_idx",
        )
        return MultiLabelClassifier(
            labels,
            TERMS,
            bias,
            df.withColumn("label_idx", F.col("place")).drop("place"),
        )


def build_label_table(
    df: DataFrame, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a broadcast lookup table with one row per label, using the Spark session of ``df``."""
    if len(rows) > MAX_LABELS:
        raise ValueError(f"Expected fewer than {MAX_LABELS:,} labels")
    return F.broadcast(literal_table(df.sparkSession, rows, schema))
