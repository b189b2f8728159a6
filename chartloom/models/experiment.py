"""Train, save, evaluate and tune classifiers on a dataset with train, validation and test splits.

Datasets have the columns ``id``, ``split``, ``terms`` and ``truth`` (a single label or comma-separated labels). Models
are fitted on the training split only.
"""

import json
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.logits import top_class
from chartloom.metrics.predictions import (
    MultiLabelPredictions,
    ClassificationPredictions,
    SingleLabelPredictions,
    create_multilabel_predictions,
)
from chartloom.metrics.registry import STANDARD_METRICS, MetricRegistry
from chartloom.metrics.selection import Objective
from chartloom.models.classifier import Classifier, load_model
from chartloom.models.config import TaskConfig
from chartloom.models.descent import Descent
from chartloom.models.embedding import Embedding, VectorClassifier
from chartloom.models.linear import LinearClassifier, LinearSettings, fit_linear
from chartloom.models.multilabel import NaiveBayesSettings, NaiveBayesTrainer
from chartloom.models.term_weights import MultiLabelClassifier, TermClassifier
from chartloom.models.terms import TERMS, with_terms
from chartloom.operators.relational import literal_table, union_sources
from chartloom.operators.splits import TEST, TRAIN, VAL
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import stage
from chartloom.sources.results import write_probabilities, write_results

ModelSettings = LinearSettings | NaiveBayesSettings

# A loose tolerance is enough for ranking, which stabilizes long before the loss fully converges.
RANKING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingData:
    """A materialized dataset with its training and evaluation metadata. ``fingerprint`` identifies its input."""

    name: str
    stored: DataFrame
    labels: list[str]
    multilabel: bool
    fingerprint: str
    metric: str = STANDARD_METRICS

    @property
    def rows(self) -> DataFrame:
        """The dataset, excluding rows with an unknown label if the task is single-label."""
        return (
            self.stored
            if self.multilabel
            else self.stored.filter(F.col("truth").isin(*self.labels))
        )

    @classmethod
    def of_config(cls, spark: SparkSession, config: TaskConfig) -> "TrainingData":
        """Load, tokenize and stage the dataset for a task config."""
        truth = F.array_join("labels", ",").alias("truth")
        texts_df = config.dataset(spark).select(
            "id", "split", truth, "text", "row_name"
        )
        terms_df = stage(with_terms(texts_df), config.name)
        labels = config.label_list(spark)
        return cls(
            config.name,
            terms_df,
            labels,
            config.multilabel,
            config.fingerprint(spark),
            config.metric,
        )


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier:
    """Load a saved classifier of any supported type."""
    return load_model(
        spark,
        model_dir,
        LinearClassifier,
        TermClassifier,
        MultiLabelClassifier,
        VectorClassifier,
    )


def fit_and_save(
    dataset: DataFrame, labels: Sequence[str], settings: ModelSettings, model_dir: str
) -> Classifier:
    """Fit the model type that matches ``settings``, save it, and return the reloaded model."""
    train_df = dataset.filter(F.col("split") == TRAIN)
    if isinstance(settings, NaiveBayesSettings):
        model = NaiveBayesTrainer(train_df, labels).fit(settings)
    else:
        model = fit_linear(train_df, labels, settings)
    model.save(dataset.sparkSession, model_dir)
    return load_classifier(dataset.sparkSession, model_dir)


def fit_on_vectors(
    data: TrainingData, embedding: Embedding, balance_classes: bool, model_dir: str
) -> Classifier:
    """Fit a single- or multi-label classifier on pretrained word vectors, save it, and return the reloaded model."""
    spark = data.stored.sparkSession
    settings = LinearSettings(balance_classes, None, 0.0, RANKING_TOLERANCE)
    optimizer = Descent(
        data.rows.filter(F.col("split") == TRAIN),
        data.labels,
        data.multilabel,
        [settings],
        embedding,
    )
    optimizer.classifier(optimizer.converge().parameters[0]).save(spark, model_dir)
    return load_classifier(spark, model_dir)


def with_predictions(model: Classifier, rows: DataFrame) -> DataFrame:
    """Replace ``text`` with ``probs`` and either ``predicted`` labels (multi-label) or the top-class ``prediction``."""
    return with_term_predictions(model, with_terms(rows))


def with_term_predictions(model: Classifier, rows: DataFrame) -> DataFrame:
    """Add the same columns as ``with_predictions`` to rows that are already tokenized into ``terms``."""
    scored_df = model.score(rows)
    scored_df = scored_df.withColumn(
        "probs", as_predictions(model, scored_df).probabilities()
    ).drop("logits")
    if model.multilabel:
        return scored_df.withColumn("predicted", predicted_labels(model.labels))
    return scored_df.withColumn("prediction", top_class(F.col("probs")))


def predicted_labels(labels: Sequence[str]) -> Column:
    """Return the labels whose ``probs`` exceed 0.5 as a comma-separated string."""
    return F.array_join(
        F.filter(
            constant(list(labels), "array<string>"),
            lambda _, i: F.col("probs")[i] > 0.5,
        ),
        ",",
    )


def as_predictions(
    model: Classifier, scored_df: DataFrame, by: Sequence[str] = ("split",)
) -> ClassificationPredictions:
    """Wrap scored rows for evaluation as single- or multi-label predictions, depending on the model."""
    return (MultiLabelPredictions if model.multilabel else SingleLabelPredictions)(
        scored_df, model.labels, by
    )


def evaluate(
    model: Classifier,
    dataset: DataFrame,
    output_dir: str,
    metric: str = STANDARD_METRICS,
    registry: MetricRegistry | None = None,
) -> DataFrame:
    """Score the validation and test splits and return their rows with ``probs``.

    Writes ``metrics``, ``loss``, a per-label ``report`` and ``probabilities`` for both splits under ``output_dir``.
    Each line of probabilities starts with ``row_name`` if the dataset has that column, and with ``id`` otherwise.
    """
    scored_df = stage(
        model.score(dataset.filter(F.col("split").isin(VAL, TEST))), "scored"
    )
    predictions = as_predictions(model, scored_df)
    if model.multilabel:
        predictions = create_multilabel_predictions(
            scored_df, model.labels, predictions.by, scored_df.count()
        )
    result_builders = {
        "metrics": partial(
            (registry or MetricRegistry()).compute, predictions, [metric]
        ),
        "loss": predictions.loss,
        "report": predictions.report,
    }
    probabilities = predictions.written_probabilities()
    id_column = "row_name" if "row_name" in dataset.columns else "id"

    def write_output(name: str) -> None:
        write_results(result_builders[name](), files.join(output_dir, name))

    run_concurrently(
        dataset.sparkSession,
        *[partial(write_output, name) for name in result_builders],
        partial(
            write_probabilities,
            scored_df,
            files.join(output_dir, "probabilities"),
            id_column,
            probabilities,
            ["split"],
        ),
    )
    return scored_df.withColumn("probs", predictions.probabilities()).drop("logits")


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges for linear and naive Bayes models. ``max_weights`` is shared by all trials."""

    balance_classes: tuple[bool, ...] = (True, False)
    regularization: tuple[float, float] = (0.0005, 0.2)
    l1_share: tuple[float, float] = (0.0, 1.0)
    min_evidence: tuple[float, float] = (5.0, 30.0)
    smoothing: tuple[float, float] = (1.0, 100.0)
    max_weights: int = 4 * LinearSettings.max_weights

    def draw(
        self, n_trials: int, seed: int, multilabel: bool = False
    ) -> list[ModelSettings]:
        """Sample random settings per trial, cycling through the ``balance_classes`` options so that each is tried."""
        rng = random.Random(seed)

        def sample_log_uniform(bounds: tuple[float, float]) -> float:
            return math.exp(rng.uniform(*map(math.log, bounds)))

        def sample_settings(balance_classes: bool) -> ModelSettings:
            if multilabel:
                min_evidence = rng.uniform(*self.min_evidence)
                return NaiveBayesSettings(
                    balance_classes,
                    min_evidence=min_evidence,
                    smoothing=sample_log_uniform(self.smoothing),
                )
            penalty_params = sample_log_uniform(self.regularization), rng.uniform(
                *self.l1_share
            )
            return LinearSettings(
                balance_classes,
                *penalty_params,
                RANKING_TOLERANCE,
                max_weights=self.max_weights,
            )

        return [
            sample_settings(balance_classes)
            for balance_classes in islice(cycle(self.balance_classes), n_trials)
        ]


def search(
    dataset: DataFrame,
    labels: Sequence[str],
    trials: Sequence[ModelSettings],
    output_dir: str,
    objective: Objective = Objective(),
) -> DataFrame:
    """Fit one model per trial, sharing scans of the training data, and select the best by the validation objective.

    Writes ``trials``, ``best_settings.json`` and the best ``model`` under ``output_dir``, and returns the trials with
    their exact AUC. Any objective other than maximizing AUC is added as ``val_score``.
    """
    spark = dataset.sparkSession
    multilabel = isinstance(trials[0], NaiveBayesSettings)
    train_df, val_df = (
        dataset.filter(F.col("split") == split).select("truth", TERMS)
        for split in (TRAIN, VAL)
    )
    n_rows = val_df.count()
    scored_df, get_model = (
        _fit_naive_bayes_trials if multilabel else _fit_linear_trials
    )(train_df, val_df, labels, trials)
    aucs, scores = compute_validation_metrics(
        scored_df, len(trials), n_rows, labels, multilabel, objective
    )
    best_idx = max(
        range(len(trials)),
        key=lambda i: -math.inf if scores[i] is None else objective.sign * scores[i],
    )
    get_model(best_idx).save(spark, files.join(output_dir, "model"))
    files.write_json(
        spark, files.join(output_dir, "best_settings.json"), asdict(trials[best_idx])
    )

    trial_rows = [
        (
            i,
            settings.balance_classes,
            json.dumps(asdict(settings)),
            n_rows,
            aucs[i],
            i == best_idx,
            scores[i],
        )
        for i, settings in enumerate(trials)
    ]
    schema = "trial_no int, balance_classes boolean, settings string, val_rows bigint, val_auc double, is_best boolean"
    schema += "" if objective == Objective() else ", val_score double"
    return write_results(
        literal_table(spark, trial_rows, schema), files.join(output_dir, "trials")
    )


def compute_validation_metrics(
    scored_df: DataFrame,
    n_models: int,
    n_rows: int,
    labels: Sequence[str],
    multilabel: bool,
    objective: Objective,
) -> tuple[list, list]:
    """Return the AUC and objective value per ``model_no``, or None where undefined. Each model scored ``n_rows``."""
    # Multi-label logits cost more to materialize than to compute, and are read only once if AUC is the only metric.
    scored_df = (
        scored_df
        if multilabel and objective == Objective()
        else stage(scored_df, "validation")
    )
    by = ["model_no"]
    predictions = (
        create_multilabel_predictions(scored_df, labels, by, n_rows)
        if multilabel
        else SingleLabelPredictions(scored_df, labels, by)
    )

    def collect_metric(metric: Objective) -> list:
        return list(
            map(dict(metric.values(predictions).collect()).get, range(n_models))
        )

    metric_jobs = [
        partial(collect_metric, metric)
        for metric in dict.fromkeys([Objective(), objective])
    ]
    metric_values = run_concurrently(scored_df.sparkSession, *metric_jobs)
    return metric_values[0], metric_values[-1]


def _fit_naive_bayes_trials(
    train: DataFrame,
    val: DataFrame,
    labels: Sequence[str],
    trials: Sequence[NaiveBayesSettings],
) -> tuple[DataFrame, Callable[[int], Classifier]]:
    """Fit all trials from shared term counts. Return the scored validation rows and a model lookup by trial index."""
    trainer = NaiveBayesTrainer(train, labels)

    def run_trial(settings: NaiveBayesSettings) -> tuple[Classifier, DataFrame]:
        model = trainer.fit(settings)
        return model, model.score(val)

    models, scored_dfs = zip(
        *run_concurrently(
            train.sparkSession, *[partial(run_trial, settings) for settings in trials]
        )
    )
    return union_sources(dict(enumerate(scored_dfs)), "model_no"), models.__getitem__


def _fit_linear_trials(
    train: DataFrame,
    val: DataFrame,
    labels: Sequence[str],
    trials: Sequence[LinearSettings],
) -> tuple[DataFrame, Callable[[int], Classifier]]:
    """Fit all trials together. Return the scored validation rows and a model lookup by trial index.

    Each pass over the data computes the gradients of all trials that have not yet converged.
    """
    optimizer = Descent(train, labels, False, trials)
    parameters = optimizer.converge().parameters
    return optimizer.score(parameters, val), lambda trial_idx: optimizer.classifier(
        parameters[trial_idx]
    )
