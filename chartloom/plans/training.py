"""Jobs that train, tune and apply the outcome classifiers.

Jobs build their dataset from the hospital tables in ``input_dir``. If ``config`` (a ``TaskConfig`` or a path to one)
is given, the dataset files, labels and metric come from it instead.

Training jobs write a folder containing the ``model``, ``metrics``, ``loss``, a per-label ``report`` and the
``probabilities`` for the validation and test splits. Those splits are scored with the model reloaded from that folder.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.codes import DIAGNOSIS, RISK_FACTOR_CODES, split_labels
from chartloom.functions.draws import TRAINING_SEED
from chartloom.functions.logits import softmax, top_class
from chartloom.metrics.predictions import LABEL_SUBSETS, MultiLabelPredictions
from chartloom.metrics.registry import MetricRegistry
from chartloom.metrics.selection import Objective
from chartloom.models.classifier import model_exists, load_model
from chartloom.models.config import TaskConfig
from chartloom.models.embedding import Embedding
from chartloom.models.experiment import (
    SearchSpace,
    ModelSettings,
    TrainingData,
    as_predictions,
    evaluate,
    fit_and_save,
    fit_on_vectors,
    predicted_labels,
    load_classifier,
    search,
    with_predictions,
)
from chartloom.models.linear import LinearSettings
from chartloom.models.multilabel import NaiveBayesSettings
from chartloom.models.network import onnx_loader, read_network, score_encoded
from chartloom.models.term_weights import MultiLabelClassifier
from chartloom.models.terms import with_terms
from chartloom.operators.encoding import Encoding
from chartloom.operators.splits import SPLITS, TEST, TRAIN, VAL
from chartloom.plans.examples import load_tokenizer, mortality_input_ids
from chartloom.plans.notes import admission_notes
from chartloom.plans.records import risk_factor_dataset
from chartloom.plans.tasks import (
    DIAGNOSES,
    LENGTH_OF_STAY,
    MORTALITY,
    PROCEDURES,
    HierarchyTask,
    OutcomeTask,
)
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import stable_output_folder, output_folder, stage
from chartloom.sources.hospital import Hospital
from chartloom.sources.results import write_probabilities, write_results
from chartloom.sources.rules import Rules, read_rule_lists
from chartloom.sources.task_files import label_list


def train_classifier(
    spark: SparkSession,
    config: TaskConfig | str,
    output_dir: str | None = None,
    *,
    balance_classes: bool = True,
    registry: MetricRegistry | None = None,
    model_dir: str | None = None,
    word_vectors: str | None = None,
) -> DataFrame:
    """Train and evaluate a classifier for a configured task. If ``model_dir`` is given, only evaluate that model.

    Set ``word_vectors`` to a file saved by ``pretrain_then_classify`` to train on embeddings instead of terms.
    """
    config = TaskConfig.resolve(spark, config)
    (registry or MetricRegistry()).require([config.metric])
    folder = output_folder(spark, output_dir, config.name)
    data = TrainingData.of_config(spark, config)
    if model_dir:
        model = load_classifier(spark, model_dir)
    elif word_vectors:
        model = fit_on_vectors(
            data,
            Embedding.load(spark, word_vectors),
            balance_classes,
            files.join(folder, "model"),
        )
    else:
        settings = (NaiveBayesSettings if config.multilabel else LinearSettings)(
            balance_classes
        )
        model = fit_and_save(
            data.rows, data.labels, settings, files.join(folder, "model")
        )
    return evaluate(model, data.rows, folder, data.metric, registry)


def train_mortality_classifier(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    *,
    config: TaskConfig | str | None = None,
    settings: LinearSettings = LinearSettings(),
) -> DataFrame:
    """Train a classifier to predict in-hospital mortality from the admission note."""
    data = load_training_data(spark, MORTALITY, input_dir, config)
    scored_df = _train(
        data, settings, output_folder(spark, output_dir, "mortality_classifier")
    )
    label = F.col("truth").cast("int").alias(MORTALITY.label_column)
    prob = F.col("probs")[data.labels.index("1")]
    return scored_df.select(
        "id",
        "split",
        label,
        prob.alias("prob"),
        (prob > 0.5).cast("int").alias("prediction"),
    )


def train_stay_classifier(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    *,
    config: TaskConfig | str | None = None,
    settings: LinearSettings = LinearSettings(),
) -> DataFrame:
    """Train a classifier to predict the length-of-stay class of surviving patients from the admission note."""
    data = load_training_data(spark, LENGTH_OF_STAY, input_dir, config)
    scored_df = _train(
        data,
        settings,
        _model_folder(spark, LENGTH_OF_STAY, output_dir, data.fingerprint),
    )
    label = F.col("truth").cast("int").alias(LENGTH_OF_STAY.label_column)
    prediction = F.lit(data.labels)[top_class(F.col("probs"))].cast("int")
    return scored_df.select(
        "id", "split", label, "probs", prediction.alias("prediction")
    )


def train_diagnosis_classifier(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    *,
    config: TaskConfig | str | None = None,
    settings: NaiveBayesSettings = NaiveBayesSettings(),
) -> DataFrame:
    """Train a classifier to predict three-digit diagnosis groups from the admission note."""
    data = load_training_data(spark, DIAGNOSES, input_dir, config)
    return _train_on_short_codes(
        data, settings, _model_folder(spark, DIAGNOSES, output_dir, data.fingerprint)
    )


def train_procedure_classifier(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    *,
    config: TaskConfig | str | None = None,
    settings: NaiveBayesSettings = NaiveBayesSettings(),
) -> DataFrame:
    """Train a classifier to predict three-digit procedure groups from the admission note."""
    data = load_training_data(spark, PROCEDURES, input_dir, config)
    return _train_on_short_codes(
        data, settings, _model_folder(spark, PROCEDURES, output_dir, data.fingerprint)
    )


def train_hierarchy_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: NaiveBayesSettings = NaiveBayesSettings(),
    rules: Rules | None = None,
) -> DataFrame:
    """Train and save a model on all enriched diagnosis labels, then evaluate it on the three-digit groups."""
    folder = output_folder(spark, output_dir, "diagnosis_hierarchy_classifier")
    task = HierarchyTask.of(
        DIAGNOSIS, *read_rule_lists(spark, rules or input_dir, "stop_words")
    )
    data = load_training_data(spark, task, input_dir)
    groups = [label for label in data.labels if LABEL_SUBSETS["three_digit"](label)]
    model = fit_and_save(
        data.rows, data.labels, settings, files.join(folder, "model")
    ).restricted_to(groups)
    true_groups = F.array_intersect(
        split_labels(F.col("truth")), constant(groups, "array<string>")
    )
    scored_df = evaluate(model, data.rows, folder)
    return scored_df.select(
        "id", "split", F.array_join(true_groups, ",").alias("true_codes"), "probs"
    )


def risk_factor_transfer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Evaluate a diagnosis model on the five risk factors in the external clinic records, and write its metrics.

    ``model_dir`` defaults to the result of ``ensure_diagnosis_model``.
    """
    folder = output_folder(spark, output_dir, "risk_factor_transfer")
    codes = sorted(RISK_FACTOR_CODES.values())

    def load_diagnosis_model() -> MultiLabelClassifier:
        resolved_model_dir = model_dir or ensure_diagnosis_model(
            spark, input_dir, output_dir
        )
        return load_model(
            spark, resolved_model_dir, MultiLabelClassifier
        ).restricted_to(codes)

    model, records = run_concurrently(
        spark,
        load_diagnosis_model,
        partial(risk_factor_dataset, spark, input_dir, folder, rules=rules),
    )
    test_df = (
        with_terms(records)
        .withColumnRenamed("labels", "truth")
        .withColumn("split", F.lit(TEST))
    )
    predictions = as_predictions(model, stage(model.score(test_df), "scored"))
    write_results(predictions.scores(), files.join(folder, "metrics"))
    label_probs = predictions.rows().select(
        "*", F.posexplode("probs").alias("label_idx", "prob")
    )
    is_true = F.array_contains("truth", predictions.label())
    return label_probs.select(
        "layout", "patient_id", predictions.label(), is_true.alias("is_true"), "prob"
    )


def tune_classifier(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    *,
    config: TaskConfig | str | None = None,
    space: SearchSpace = SearchSpace(),
    n_trials: int = 20,
    objective: Objective = Objective(),
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Tune hyperparameters for the mortality task or a configured task, using ``objective`` on the validation split."""
    data = load_training_data(spark, MORTALITY, input_dir, config, (TRAIN, VAL))
    trials = space.draw(n_trials, seed, data.multilabel)
    return search(
        data.rows,
        data.labels,
        trials,
        output_folder(spark, output_dir, f"{data.name}_search"),
        objective,
    )


def ensure_stay_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> str:
    """Return the model directory of ``train_stay_classifier``, training the model first if it is missing."""
    return _ensure_model(spark, LENGTH_OF_STAY, LinearSettings(), input_dir, output_dir)


def ensure_diagnosis_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    texts: DataFrame | None = None,
) -> str:
    """Return the model directory of ``train_diagnosis_classifier``, training the model first if it is missing.

    Pass staged ``texts`` to avoid recomputing them.
    """
    return _ensure_model(
        spark, DIAGNOSES, NaiveBayesSettings(), input_dir, output_dir, texts
    )


def ensure_procedure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    texts: DataFrame | None = None,
) -> str:
    """Return the model directory of ``train_procedure_classifier``, training the model first if it is missing."""
    return _ensure_model(
        spark, PROCEDURES, NaiveBayesSettings(), input_dir, output_dir, texts
    )


def evaluate_classifier(
    spark: SparkSession,
    config: TaskConfig | str,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Evaluate a saved multi-label model on the configured test file, without training, and return one row per label.

    The ``three_digit_metrics`` and ``risk_factor_metrics`` metrics select a subset of the configured labels. Any other
    metric uses all of them.
    """
    config = replace(
        TaskConfig.resolve(spark, config),
        train_file=None,
        val_file=None,
        val_share=0.0,
        multilabel=True,
    )
    MetricRegistry().require([config.metric])
    data = TrainingData.of_config(spark, config)
    label_filter = LABEL_SUBSETS.get(config.metric.removesuffix("_metrics"))
    labels = [
        label
        for label in dict.fromkeys(data.labels)
        if label_filter is None or label_filter(label)
    ]
    model = load_model(spark, model_dir, MultiLabelClassifier).restricted_to(labels)
    scored_df = evaluate(
        model, data.rows, output_folder(spark, output_dir, config.name), data.metric
    )
    return MultiLabelPredictions(
        scored_df.withColumnRenamed("probs", "logits"), labels, []
    ).label_scores(threshold=0.5)


def score_with_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every admission note, labelled or not, with a saved model, and write the probabilities.

    ``model_dir`` defaults to the result of ``ensure_stay_model``. Multi-label models return an independent probability
    per label, and a ``predicted`` column of labels instead of ``prediction``.
    """
    model = load_classifier(
        spark, model_dir or ensure_stay_model(spark, input_dir, output_dir)
    )
    notes = admission_notes(spark, input_dir).select("hadm_id", "text")
    scored_df = stage(with_predictions(model, notes), "scored")
    write_probabilities(
        scored_df,
        output_folder(spark, output_dir, "stay_probabilities"),
        "hadm_id",
        F.col("probs"),
    )
    return scored_df


def score_with_supplied_network(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    network_file: str | None = None,
    vocabulary: str | None = None,
    subwords: bool = False,
    lower_case: bool = False,
    encoding: Encoding = Encoding(),
) -> DataFrame:
    """Score the encoded mortality dataset with a user-supplied neural network, and write the probabilities.

    Loads the ONNX ``network_file`` if given, otherwise the mortality network in the input folder's ``networks`` table.
    """
    network_loader = onnx_loader(
        spark, read_network(spark, network_file or input_dir, MORTALITY.name)
    )
    tokenizer = load_tokenizer(
        spark, input_dir, vocabulary, subwords=subwords, lower_case=lower_case
    )
    encoding = encoding.for_vocabulary(tokenizer.token_ids)
    encoded_df = encoding.pad(
        mortality_input_ids(Hospital(spark, input_dir), tokenizer, encoding)
    )
    logits = score_encoded(encoded_df, network_loader, encoding.max_length)
    scored_df = stage(
        logits.select("id", "split", "label", softmax(F.col("logits")).alias("probs")),
        "scored",
    )
    folder = output_folder(spark, output_dir, "network_probabilities")
    write_probabilities(scored_df, folder, "id", F.col("probs"), ["split"])
    return scored_df.withColumn("prediction", top_class(F.col("probs")))


def load_training_data(
    spark: SparkSession,
    task: OutcomeTask,
    input_dir: str | None,
    config: TaskConfig | str | None = None,
    splits: Sequence[str] = SPLITS,
) -> TrainingData:
    """Load and stage a task's model input from the hospital tables or the files listed in a config."""
    if (input_dir is None) == (config is None):
        raise ValueError("Give either an input folder or a task config")
    if config is not None:
        data = TrainingData.of_config(spark, TaskConfig.resolve(spark, config))
        # Use the task's class order regardless of the order in the config, so that class 1 is the second output.
        classes_match = not task.multilabel and set(data.labels) == set(task.classes)
        return replace(data, labels=list(task.classes)) if classes_match else data
    return build_hospital_training_data(Hospital(spark, input_dir), task, splits=splits)


def build_hospital_training_data(
    hospital: Hospital,
    task: OutcomeTask,
    texts: DataFrame | None = None,
    splits: Sequence[str] = SPLITS,
) -> TrainingData:
    """Build and stage a task's model input from admission notes. Staged ``texts`` can be reused across tasks."""
    dataset, vocabulary = task.dataset(hospital, texts)
    df = _prepare_model_input(task, dataset.filter(F.col("split").isin(*splits)))
    df, labels = run_concurrently(
        hospital.spark, partial(stage, df, task.name), partial(label_list, vocabulary)
    )
    return TrainingData(task.name, df, labels, task.multilabel, hospital.fingerprint)


def _prepare_model_input(task: OutcomeTask, df: DataFrame) -> DataFrame:
    return with_terms(
        df.select(
            "id",
            "split",
            F.col(task.label_column).cast("string").alias("truth"),
            "text",
        )
    )


def _train(data: TrainingData, settings: ModelSettings, folder: str) -> DataFrame:
    model = fit_and_save(data.rows, data.labels, settings, files.join(folder, "model"))
    return evaluate(model, data.rows, folder, data.metric)


def _train_on_short_codes(
    data: TrainingData, settings: NaiveBayesSettings, folder: str
) -> DataFrame:
    return _train(data, settings, folder).select(
        "id",
        "split",
        F.col("truth").alias("short_codes"),
        "probs",
        predicted_labels(data.labels).alias("predicted"),
    )


def _model_folder(
    spark: SparkSession, task: OutcomeTask, output_dir: str | None, fingerprint: str
) -> str:
    return stable_output_folder(
        spark, output_dir, f"{task.name}_classifier", fingerprint
    )


def _ensure_model(
    spark: SparkSession,
    task: OutcomeTask,
    settings: ModelSettings,
    input_dir: str,
    output_dir: str | None,
    texts: DataFrame | None = None,
) -> str:
    hospital = Hospital(spark, input_dir)
    model_dir = files.join(
        _model_folder(spark, task, output_dir, hospital.fingerprint), "model"
    )
    if not model_exists(spark, model_dir):
        data = build_hospital_training_data(hospital, task, texts, [TRAIN])
        fit_and_save(data.rows, data.labels, settings, model_dir)
    return model_dir
