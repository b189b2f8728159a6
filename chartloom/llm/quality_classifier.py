"""Document quality classifier using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-width dot product. The
normal equations then become sums over all labelled rows, which executors aggregate, leaving one small system to solve.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.measures import TextMetrics
from chartloom.llm.rows import per_text
from chartloom.operators.skew import salted_join
from chartloom.runtime.workspace import stage

N_STATISTICS = 13
_FOLDS = 5
_ROWS_PER_SUM = 20_000
# Bin width and clipping range used to calibrate the ridge scores, whose targets are 0 and 1.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class KernelConfig:
    """``bandwidth`` is the kernel width in standard deviations per statistic, and ``ridge`` is the L2 penalty."""

    n_features: int = 256
    bandwidth: float = 1.5
    ridge: float = 0.05
    seed: int = 11


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> "FourierMap":
        """Sample a feature map for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the isotonic curve that maps ridge scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (probability of label 1) per row of :func:`compute_document_statistics`."""

        @F.arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(_to_matrix(rows)) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return statistics.select(
            "doc_id", F.round(predict_probability("statistics"), 9).alias("score")
        )


def score_quality(
    documents: DataFrame, labels: DataFrame, config: KernelConfig = KernelConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and assign every row of ``documents`` a ``score`` from 0 to 1.

    Scores depend only on the full text, so identical texts get the same score. Null text is treated as empty. Rows
    with null or duplicate ids are all scored, and other columns are ignored. Labels other than 0 and 1 are dropped,
    and duplicate labels each count. With no labels, every score is 0.5. Empty input returns no rows.
    """
    statistics = stage(compute_document_statistics(documents), "statistics")
    return fit_quality_model(statistics, labels, config).score(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the language-independent surface ``statistics`` of each text."""
    return documents.select(
        "doc_id", per_text(_compute_text_statistics, "array<float>").alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, config: KernelConfig = KernelConfig()
) -> QualityModel:
    """Fit the model on all labelled rows and calibrate it on out-of-fold scores."""
    stddevs = statistics.select(
        *[F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS)]
    ).first()
    bandwidths = (
        config.bandwidth
        * math.sqrt(N_STATISTICS)
        * np.array([max(stddev or 0, 0.05) for stddev in stddevs])
    )
    features = FourierMap.draw(bandwidths, config.n_features, config.seed)

    valid_labels = labels.select("doc_id", F.col("label").try_cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    # Aggregate to one weighted mean label per id, so ids duplicated in both tables do not fan out in the join.
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    labelled = salted_join(statistics, mean_labels, "doc_id", by="statistics").drop(
        "doc_id"
    )
    examples = stage(
        labelled.withColumn("fold", F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS))),
        "examples",
    )
    fold_moments = _build_normal_equations(examples, features)
    total_moments = fold_moments.sum(axis=0)

    def solve(moments: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            moments[:-1, :-1] + config.ridge * np.eye(config.n_features),
            moments[:-1, -1],
        )

    bins = _out_of_fold_bins(
        examples,
        features,
        np.array([solve(total_moments - moments) for moments in fold_moments]),
    )
    return QualityModel(
        features, solve(total_moments), *fit_isotonic_curve(bins or [(0.0, 0.5, 1)])
    )


def fit_isotonic_curve(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``(x, y, weight)`` points with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for x, y, weight in sorted(points):
        pool = np.array([x, y, 1.0]) * weight
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.array(pools).T
    return x_sums / weights, y_sums / weights


def _build_normal_equations(examples: DataFrame, features: FourierMap) -> np.ndarray:
    """Compute each fold's weighted Gram matrix of the features, with the label appended as the last column."""
    width = len(features.phases) + 1
    upper_indices = np.triu_indices(width)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_by_fold: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, labels, weights = (
                batch[name].to_numpy() for name in ("fold", "label", "weight")
            )
            rows = (
                np.column_stack([features(_to_matrix(batch["statistics"])), labels])
                * np.sqrt(weights)[:, None]
            )
            for fold in np.unique(folds).tolist():
                fold_rows = rows[folds == fold]
                gram_by_fold[fold] = gram_by_fold.get(fold, 0) + fold_rows.T @ fold_rows
        for fold, gram in gram_by_fold.items():
            yield pa.record_batch({"fold": [fold], "cells": [gram[upper_indices]]})

    # Each partition emits fixed-size partial sums, so coalesce to amortize that cost over many rows.
    coalesced = examples.coalesce(examples.count() // _ROWS_PER_SUM + 1)
    partial_sums = coalesced.mapInArrow(
        aggregate_partition, "fold bigint, cells array<double>"
    )
    cells = partial_sums.select("fold", F.posexplode("cells"))
    folds, positions, sums = (
        column.to_numpy()
        for column in cells.groupBy("fold", "pos").sum("col").toArrow().columns
    )
    rows, columns = (index[positions] for index in upper_indices)
    moments = np.zeros((_FOLDS, width, width))
    moments[folds, rows, columns] = moments[folds, columns, rows] = sums
    return moments


def _out_of_fold_bins(
    examples: DataFrame, features: FourierMap, weights_by_fold: np.ndarray
) -> list[tuple]:
    @F.arrow_udf("double")
    def compute_ridge_score(rows: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i", features(_to_matrix(rows)), weights_by_fold[folds.to_numpy()]
        )
        return pa.array(scores.clip(*_SCORE_RANGE))

    scored = examples.select(
        compute_ridge_score("statistics", "fold").alias("score"), "label", "weight"
    )
    weighted_means = [
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        for name in ("score", "label")
    ]
    bins = scored.groupBy(F.floor(F.col("score") / _SCORE_STEP)).agg(
        *weighted_means, F.sum("weight")
    )
    return [tuple(row[1:]) for row in bins.collect()]


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _compute_text_statistics(data: bytes) -> list[float]:
    metrics = TextMetrics(data)
    n_words = max(metrics.n_words, 1)
    n_chars = max(metrics.word_chars, 1)
    return [
        math.log1p(metrics.n_words),
        math.log1p(metrics.word_chars / n_words),
        math.log1p(len(metrics.word_counts)) / math.log1p(n_words),
        metrics.n_top_word / n_words,
        metrics.n_repeat_words / n_words,
        metrics.n_dup_lines / max(len(metrics.lines), 1),
        math.log1p(metrics.n_symbols / n_words),
        math.log1p(metrics.count_of(b"!?") / n_words),
        math.log1p(metrics.count_of(b".,;:") / n_words),
        sum(
            count
            for word, count in metrics.word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / n_words,
        metrics.n_letters / n_chars,
        metrics.n_capitals / n_chars,
        metrics.count_of(string.digits.encode()) / n_chars,
    ]
