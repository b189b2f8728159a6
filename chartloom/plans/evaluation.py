"""Jobs that evaluate the outputs logged in ``model_outputs``, per run, training step and split.

Logits for the ``diagnosis`` task are in the same order as the ``diagnosis_labels`` list.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.metrics.logged import EVALUATION_KEY, OutputLog
from chartloom.metrics.predictions import (
    MultiLabelPredictions,
    ClassificationPredictions,
    SingleLabelPredictions,
)
from chartloom.metrics.registry import MetricRegistry
from chartloom.metrics.selection import EarlyStopping, Objective, best_thresholds
from chartloom.operators.relational import flag_best, union_all, union_sources
from chartloom.operators.splits import VAL
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import output_folder, stage
from chartloom.sources.reports import write_report
from chartloom.sources.results import write_probabilities, write_results
from chartloom.sources.rules import Rules, read_rule_lists
from chartloom.sources.tables import read_table

RANKED_METRICS = {
    **dict.fromkeys(
        ("mortality", "stay", "diagnosis"), {"loss": "min", "f1_macro": "max"}
    ),
    "stay_days": {"mse": "min"},
}


def evaluate_binary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write accuracy, exact AUC, F1 and Matthews correlation for the mortality models."""
    return _write_scores(
        _read_output_log(spark, input_dir).mortality(),
        output_folder(spark, output_dir, "mortality_evaluation"),
    )


def evaluate_multiclass(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write accuracy, one-vs-one AUC, F1 and Matthews correlation for the length-of-stay models."""
    return _write_scores(
        _read_output_log(spark, input_dir).stay(),
        output_folder(spark, output_dir, "stay_evaluation"),
    )


def evaluate_multilabel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules | None = None,
) -> DataFrame:
    """Evaluate the diagnosis models on the full label list, and write the metrics."""
    return _write_scores(
        _load_diagnosis_predictions(spark, input_dir, rules),
        output_folder(spark, output_dir, "diagnosis_evaluation"),
    )


def evaluate_label_subsets(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Evaluate the diagnosis models separately on the three-digit groups and on the five risk factors."""
    return _load_diagnosis_predictions(spark, input_dir, rules).subset_scores()


def evaluate_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the length-of-stay regression models with MSE, R squared and two correlation coefficients."""
    return _read_output_log(spark, input_dir).stay_days().scores()


def label_auc(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Compute the exact AUC per diagnosis label, to show which labels a model predicts well."""
    return _load_diagnosis_predictions(spark, input_dir, rules).label_auc()


def approx_label_auc(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Estimate the AUC per diagnosis label from fixed-size sketches, without shuffling any scores."""
    return _load_diagnosis_predictions(spark, input_dir, rules).label_auc(exact=False)


def classification_report(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Report per-label precision, recall, F1 and support, with their averages, for every classification task."""
    return union_sources(
        {
            name: task.report()
            for name, task in _load_predictions_by_task(spark, input_dir, rules).items()
        },
        "task",
    )


def mean_loss(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Compute the unweighted and class-balanced mean cross-entropy of every evaluation."""
    return union_sources(
        {
            name: task.loss()
            for name, task in _load_predictions_by_task(spark, input_dir, rules).items()
        },
        "task",
    )


def brier_score(predictions: SingleLabelPredictions) -> Column:
    """Return the mean squared error of the class 1 probability. Serves as an example of a custom metric."""
    return F.avg((F.col("probs")[1] - F.col("truth")) ** 2)


def custom_metric(
    spark: SparkSession,
    input_dir: str,
    *,
    metrics: Sequence[str] = ("acc", "acc_f1", "brier"),
    registry: MetricRegistry | None = None,
) -> DataFrame:
    """Evaluate the mortality models with the named metrics. The default registry adds ``brier`` to the built-ins."""
    if registry is None:
        registry = MetricRegistry()
        registry.register("brier", brier_score)
    return registry.compute(_read_output_log(spark, input_dir).mortality(), metrics)


def tune_label_thresholds(
    spark: SparkSession, input_dir: str, *, rules: Rules | None = None
) -> DataFrame:
    """Tune each diagnosis label's decision threshold on the validation split, and evaluate it on the test split."""
    return best_thresholds(_load_diagnosis_predictions(spark, input_dir, rules))


def select_best_checkpoint(
    spark: SparkSession, input_dir: str, *, stopping: EarlyStopping = EarlyStopping()
) -> DataFrame:
    """Select each mortality run's best checkpoint by early stopping on validation AUC, and flag the best run."""
    scores = (
        OutputLog(
            read_table(spark, input_dir, "model_outputs").filter(F.col("split") == VAL)
        )
        .mortality()
        .scores()
    )
    runs = stopping.replay(scores, ["run_name"], "step", "roc_auc").withColumnRenamed(
        "best_score", "best_auc"
    )
    return flag_best(stage(runs, "runs"), "run_name", "best_auc")


def rank_runs_by_metric(
    spark: SparkSession,
    input_dir: str,
    *,
    modes: Mapping[str, Mapping[str, str]] = RANKED_METRICS,
    stopping: EarlyStopping = EarlyStopping(),
    registry: MetricRegistry | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Rank each task's runs by a validation metric, measured at the checkpoint selected by early stopping on it.

    ``modes`` maps each task to its ranking metrics, and each metric to ``max`` or ``min``.
    """
    val_log = OutputLog(
        read_table(spark, input_dir, "model_outputs").filter(F.col("split") == VAL)
    )
    predictions = {**val_log.single_label_tasks(), "stay_days": val_log.stay_days()}
    if "diagnosis" in modes:
        predictions["diagnosis"] = val_log.diagnosis(
            *read_rule_lists(spark, rules or input_dir, "diagnosis_labels")
        )

    def select_checkpoints(task: str, metric: str, mode: str) -> DataFrame:
        objective = Objective(metric, mode, registry or MetricRegistry())
        runs = stopping.replay(
            objective.values(predictions[task]),
            ["run_name"],
            "step",
            "value",
            objective.sign,
            None,
        )
        extra_cols = {
            "task": F.lit(task),
            "metric": F.lit(metric),
            "mode": F.lit(mode),
            "best_value": F.col("best_score"),
        }
        return runs.withColumns(
            {**extra_cols, "merit": objective.sign * F.round("best_score", 9)}
        )

    runs = union_all(
        [
            select_checkpoints(task, *spec)
            for task, metrics in modes.items()
            for spec in metrics.items()
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy("task", "metric").orderBy(
            F.desc_nulls_last("merit"), "run_name"
        )
    )
    columns = (
        "task",
        "metric",
        "run_name",
        "mode",
        "best_step",
        "best_value",
        "last_step",
    )
    return runs.select(*columns, rank.alias("run_rank"))


def write_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules | None = None,
) -> DataFrame:
    """Convert logits to probabilities and predicted labels, and write one directory of predictions per evaluation."""

    def format_predictions(predictions: ClassificationPredictions) -> DataFrame:
        return predictions.outputs.filter(predictions.has_logits()).select(
            "output_id",
            "example_id",
            *EVALUATION_KEY,
            predictions.written_probabilities().alias("probs"),
            F.concat_ws(",", predictions.prediction()).alias("predicted"),
        )

    predictions_by_task = _load_predictions_by_task(spark, input_dir, rules)
    df = union_sources(
        {
            task: format_predictions(preds)
            for task, preds in predictions_by_task.items()
        },
        "task",
    )
    output_path = output_folder(spark, output_dir, "predictions")
    write_probabilities(
        df, output_path, "example_id", F.col("probs"), ["task", *EVALUATION_KEY]
    )
    return df.select("output_id", "task", "probs", "predicted")


def _read_output_log(spark: SparkSession, input_dir: str) -> OutputLog:
    return OutputLog(read_table(spark, input_dir, "model_outputs"))


def _load_diagnosis_predictions(
    spark: SparkSession, input_dir: str, rules: Rules | None
) -> MultiLabelPredictions:
    return _read_output_log(spark, input_dir).diagnosis(
        *read_rule_lists(spark, rules or input_dir, "diagnosis_labels")
    )


def _load_predictions_by_task(
    spark: SparkSession, input_dir: str, rules: Rules | None
) -> dict[str, ClassificationPredictions]:
    return {
        **_read_output_log(spark, input_dir).single_label_tasks(),
        "diagnosis": _load_diagnosis_predictions(spark, input_dir, rules),
    }


def _write_scores(
    predictions: ClassificationPredictions, output_path: str
) -> DataFrame:
    scores, _ = run_concurrently(
        predictions.outputs.sparkSession,
        partial(
            write_results, predictions.scores(), files.join(output_path, "metrics")
        ),
        partial(
            write_report, predictions.unusable_counts(), output_path, "unusable_rows"
        ),
    )
    return scores
