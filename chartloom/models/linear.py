"""Single-label logistic regression on TF-IDF features, using MLlib for training and scoring.

Each term in the training vocabulary gets its own feature, so the feature space grows with the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, IDFModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.models.classifier import Classifier
from chartloom.models.terms import TERMS
from chartloom.operators.labels import balancing_weight

logger = logging.getLogger(__name__)

# Logit assigned to classes that are absent from the training data.
_UNSEEN_LOGIT = -50.0

# Intermediate columns passed between MLlib stages.
_NAMES, _COUNTS, _FEATURES, _MARGINS = (
    f"mllib_{name}" for name in ("terms", "counts", "features", "margins")
)


@dataclass(frozen=True)
class LinearSettings:
    """Linear model hyperparameters. The elastic-net ``regularization`` applies to IDF-scaled features.

    The vocabulary contains terms that occur in at least ``min_documents`` training rows and at most a ``max_share``
    fraction of them. Weights are collected to the driver, so ``max_weights`` caps their number; if it is exceeded, only
    the most frequent terms are kept. Training stops on convergence within ``tolerance``, with ``max_iterations`` as a
    safety limit. Reaching either limit logs a warning.
    """

    balance_classes: bool = True
    regularization: float | None = None
    l1_share: float = 0.5
    tolerance: float = 1e-6
    max_iterations: int = 2000
    min_documents: int = 2
    max_share: float = 0.95
    max_weights: int = 2**23

    def penalty(self, n_rows: int, multilabel: bool = False) -> float:
        """Return ``regularization`` if set, otherwise a default that decays with the row count.

        The default decays faster for multi-label tasks, where most labels are rare.
        """
        if self.regularization is not None:
            return self.regularization
        return 4 / n_rows if multilabel else 2 / math.sqrt(n_rows)


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """Classifier backed by fitted MLlib stages. Scoring runs entirely in the JVM.

    ``classes`` holds the label indices of the classes seen in training. ``vocabulary`` and ``frequencies`` are None for
    dense input, and ``regression`` is None with fewer than two classes.
    """

    classes: np.ndarray
    vocabulary: CountVectorizerModel | None = None
    frequencies: IDFModel | None = None
    regression: LogisticRegressionModel | None = None

    multilabel: ClassVar[bool] = False

    def score(self, df: DataFrame) -> DataFrame:
        scored_df = df
        margins = F.array_repeat(F.lit(0.0), len(self.classes))
        if self.regression is not None:
            scored_df = self.regression.transform(self._featured(df))
            margins = vector_to_array(F.col(_MARGINS))
        label_to_class = {
            label_idx: class_idx
            for class_idx, label_idx in enumerate(self.classes.tolist())
        }
        class_indices = constant(
            [label_to_class.get(label_idx) for label_idx in range(len(self.labels))],
            "array<int>",
        )
        # For binary classification MLlib returns [-margin, margin], so halve both to get softmax logits.
        scale = 0.5 if len(label_to_class) == 2 else 1.0
        logits = F.transform(
            class_indices,
            lambda class_idx: F.coalesce(
                scale * F.get(_MARGINS, class_idx), F.lit(_UNSEEN_LOGIT)
            ),
        )
        scored_df = scored_df.withColumn(_MARGINS, margins).withColumn("logits", logits)
        return scored_df.drop(self.input_column, _NAMES, _COUNTS, _FEATURES, _MARGINS)

    def _featured(self, df: DataFrame) -> DataFrame:
        if self.vocabulary is None:
            return df.withColumn(_FEATURES, array_to_vector(F.col(self.input_column)))
        return self.frequencies.transform(
            self.vocabulary.transform(_with_term_names(df))
        )


def fit_linear(
    train_df: DataFrame,
    labels: Sequence[str],
    settings: LinearSettings = LinearSettings(),
    input_column: str = TERMS,
) -> LinearClassifier:
    """Fit a classifier on terms or a dense feature array, using only rows whose ``truth`` is in ``labels``.

    Returns a constant model if the data has fewer than two classes or the vocabulary is empty.
    """
    labeled_df = train_df.filter(F.col("truth").isin(*labels)).select(
        "truth", input_column
    )
    class_counts = dict(labeled_df.groupBy("truth").count().collect())
    class_counts = {
        label: class_counts[label] for label in labels if label in class_counts
    }
    model_args = (
        list(labels),
        input_column,
        np.array([labels.index(label) for label in class_counts], int),
    )
    if len(class_counts) < 2:
        return LinearClassifier(*model_args)
    if input_column != TERMS:
        features_df = LinearClassifier(*model_args)._featured(labeled_df)
        return LinearClassifier(
            *model_args,
            regression=_fit_logistic_regression(
                features_df, class_counts, len(labels), settings
            ),
        )

    max_terms = max(
        1, settings.max_weights // (1 if len(class_counts) == 2 else len(class_counts))
    )
    vectorizer = CountVectorizer(
        inputCol=_NAMES,
        outputCol=_COUNTS,
        minDF=settings.min_documents,
        vocabSize=max_terms,
    )
    max_documents = max(
        settings.min_documents, settings.max_share * sum(class_counts.values())
    )
    vectorizer_model = vectorizer.setMaxDF(max_documents).fit(
        _with_term_names(labeled_df)
    )
    # Cache the count vectors, which are read three more times.
    vectorized_df = (
        vectorizer_model.transform(_with_term_names(labeled_df))
        .select("truth", _COUNTS)
        .persist()
    )
    try:
        idf_model = IDF(inputCol=_COUNTS, outputCol=_FEATURES).fit(vectorized_df)
        if (n_terms := len(idf_model.idf)) == 0:
            return LinearClassifier(*model_args)
        if n_terms == max_terms:
            logger.warning(
                "The vocabulary is cut to its %d most frequent terms; raise max_weights",
                n_terms,
            )
        lr_model = _fit_logistic_regression(
            idf_model.transform(vectorized_df), class_counts, len(labels), settings
        )
        return LinearClassifier(*model_args, vectorizer_model, idf_model, lr_model)
    finally:
        vectorized_df.unpersist()


def _with_term_names(df: DataFrame) -> DataFrame:
    return df.withColumn(_NAMES, F.col(TERMS).cast("array<string>"))


def _fit_logistic_regression(
    features_df: DataFrame,
    class_counts: dict[str, int],
    n_labels: int,
    settings: LinearSettings,
) -> LogisticRegressionModel:
    n_rows = sum(class_counts.values())
    class_weights = [
        balancing_weight(n, n_rows, n_labels) if settings.balance_classes else 1.0
        for n in class_counts.values()
    ]
    class_idx = F.array_position(F.lit(list(class_counts)), F.col("truth")) - 1
    estimator = LogisticRegression(
        featuresCol=_FEATURES,
        weightCol="weight",
        rawPredictionCol=_MARGINS,
        probabilityCol="",
        predictionCol="",
        regParam=settings.penalty(n_rows),
        elasticNetParam=settings.l1_share,
        # Standardizing to unit variance would undo the IDF weighting.
        standardization=_COUNTS not in features_df.columns,
        tol=settings.tolerance,
        maxIter=settings.max_iterations,
    )
    model = estimator.fit(
        features_df.select(
            _FEATURES,
            class_idx.alias("label"),
            F.lit(class_weights)[class_idx].alias("weight"),
        )
    )
    if model.summary.totalIterations >= settings.max_iterations:
        logger.warning(
            "A fit was stopped after %d iterations, before it had converged",
            settings.max_iterations,
        )
    return model
