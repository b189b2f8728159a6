"""One-vs-rest naive Bayes for thousands of independent labels, fitted from one aggregation of term counts by label.

MLlib has no multi-label estimator, and one job per label would not scale. Feature selection keeps only the terms that
are significantly associated with each label, which makes the model much more accurate than plain naive Bayes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.codes import split_labels
from chartloom.models.term_weights import MultiLabelClassifier, build_label_table
from chartloom.models.terms import TERMS
from chartloom.operators.labels import balancing_weight
from chartloom.runtime.workspace import stage

_WEIGHT_UNIT = MultiLabelClassifier.WEIGHT_UNIT

# Sentinel label and term added to every row, so that one aggregation also produces the marginal totals.
_ANY_LABEL = -1
_ANY_TERM = -(2**63)


@dataclass(frozen=True)
class NaiveBayesSettings:
    """Naive Bayes hyperparameters.

    ``min_evidence`` is the G-test threshold (15 corresponds to p = 0.0001). ``smoothing`` is a pseudocount of rows
    with average term frequencies.
    """

    balance_classes: bool = True
    min_evidence: float = 15.0
    smoothing: float = 20.0


class NaiveBayesTrainer:
    """Aggregates rows with ``terms`` and a comma-separated ``truth`` once, then reuses the counts for every fit."""

    def __init__(self, train: DataFrame, labels: Sequence[str]):
        self._labels = list(labels)
        self._counts = stage(_count_terms_by_label(train, labels), "term_counts")
        label_totals = dict(
            self._counts.filter(F.col("term") == _ANY_TERM)
            .select("label_idx", "count")
            .collect()
        )
        self._n_rows = label_totals.get(_ANY_LABEL, 0)
        self._positives = np.array(
            [label_totals.get(label_idx, 0) for label_idx in range(len(labels))]
        )

    def fit(
        self, settings: NaiveBayesSettings = NaiveBayesSettings()
    ) -> MultiLabelClassifier:
        """Fit a model from the precomputed counts."""
        n_labels = len(self._labels)
        positive_counts = self._positives
        features_df = stage(
            _select_features(
                self._counts, self._n_rows, positive_counts.tolist(), settings
            ),
            "weights",
        )
        absence_totals = features_df.groupBy("label_idx").sum("if_absent").toArrow()
        label_indices, absent_log_odds = (
            column.to_numpy() for column in absence_totals.columns
        )

        prior_odds = (positive_counts + 0.5) / (self._n_rows - positive_counts + 0.5)
        if settings.balance_classes:
            prior_odds = prior_odds * balancing_weight(
                positive_counts, positive_counts.sum(), n_labels
            )
        bias = np.log(prior_odds) + np.bincount(
            label_indices, absent_log_odds, n_labels
        )
        return MultiLabelClassifier(
            self._labels, TERMS, bias, features_df.select("term", "label_idx", "weight")
        )

    def telling_terms(
        self, settings: NaiveBayesSettings = NaiveBayesSettings()
    ) -> DataFrame:
        """Return the selected (``term``, ``label_idx``) pairs, with the term's document frequency as ``with_term``."""
        features_df = _select_features(
            self._counts, self._n_rows, self._positives.tolist(), settings
        )
        return features_df.select("term", "with_term", "label_idx")


def _count_terms_by_label(train: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count rows per ``label_idx`` and ``term``, using map-side aggregation and a single shuffle."""
    # Name the sentinel label "," because no label in a comma-separated list can collide with it.
    label_entries = [(_ANY_LABEL, ","), *enumerate(labels)]
    label_lookup_df = build_label_table(
        train, label_entries, "label_idx int, label string"
    )
    row_labels = F.array_union(split_labels(F.col("truth")), F.lit([","]))
    labeled_df = train.select(F.explode(row_labels).alias("label"), TERMS).join(
        label_lookup_df, "label"
    )
    row_terms = F.array_append(TERMS, _ANY_TERM)
    return (
        labeled_df.select("label_idx", F.explode(row_terms).alias("term"))
        .groupBy("label_idx", "term")
        .count()
    )


def _select_features(
    counts_df: DataFrame,
    n_rows: int,
    positive_counts: list[int],
    settings: NaiveBayesSettings,
) -> DataFrame:
    """Select the terms positively associated with each label using a G-test.

    ``if_absent`` is the log-odds contribution of an absent term, and ``weight`` is the increase when it is present.
    """
    term_totals_df = counts_df.filter(F.col("label_idx") == _ANY_LABEL).select(
        "term", F.col("count").alias("with_term")
    )
    pairs_df = counts_df.filter(F.col("label_idx") != _ANY_LABEL).join(
        term_totals_df, "term"
    )
    n = F.lit(float(n_rows))
    n_joint = F.col("count")
    n_term = F.col("with_term")
    n_label = constant(positive_counts, "array<double>")[F.col("label_idx")]

    contingency_counts = [
        n_joint,
        n_term - n_joint,
        n_label - n_joint,
        n - n_term - n_label + n_joint,
        n,
    ]
    marginals = [n_term, n - n_term, n_label, n - n_label]
    g_statistic = 2 * (
        sum(map(_xlogx, contingency_counts)) - sum(map(_xlogx, marginals))
    )
    associated_df = pairs_df.filter(n_joint * n > n_term * n_label).withColumn(
        "evidence", g_statistic
    )

    pseudocount = settings.smoothing * n_term / n
    p_given_positive = (n_joint + pseudocount) / (n_label + settings.smoothing)
    p_given_negative = (n_term - n_joint + pseudocount) / (
        n - n_label + settings.smoothing
    )
    absent_log_odds = F.log1p(-p_given_positive) - F.log1p(-p_given_negative)
    log_odds = {
        "weight": F.log(p_given_positive / p_given_negative) - absent_log_odds,
        "if_absent": absent_log_odds,
    }
    quantized_columns = [
        (F.rint(value / _WEIGHT_UNIT) * _WEIGHT_UNIT).alias(name)
        for name, value in log_odds.items()
    ]
    return associated_df.filter(F.col("evidence") >= settings.min_evidence).select(
        "term", "with_term", "label_idx", *quantized_columns
    )


def _xlogx(count: Column) -> Column:
    return count * F.log(F.greatest(count, F.lit(1.0)))
