"""Jobs that build the labelled datasets.

Each dataset is written to ``<task>_admission``, or ``<task>_full_text`` if ``admission_only`` is false, containing:

* ``csv/split=<name>/``: id, text and label, with every field quoted, in a seeded random order,
* ``table/``: the same rows with their patient id, as Parquet,
* ``labels.txt``: the label list of a multi-label task,
* ``reports/roster_conflicts/``: the patients excluded because they are listed in multiple splits.

A rerun overwrites all of these. To preprocess the notes only once across jobs, pass the result of
``materialize_admission_texts`` as ``texts``. It must come from the same input and ``admission_only`` setting.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.codes import CODE_SYSTEMS, DIAGNOSIS, PROCEDURE
from chartloom.functions.draws import DATASET_SEED
from chartloom.operators.labels import label_weights
from chartloom.operators.notes import admission_texts, admissions_with_text
from chartloom.operators.quality import compute_funnel
from chartloom.operators.relational import union_sources
from chartloom.operators.splits import TRAIN, roster_conflicts
from chartloom.plans.tasks import (
    DIAGNOSES,
    LENGTH_OF_STAY,
    MORTALITY,
    PROCEDURES,
    HierarchyTask,
    OutcomeTask,
)
from chartloom.runtime import files, restart
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import output_folder, stage, stage_bucketed, store
from chartloom.sources.hospital import Hospital
from chartloom.sources.reports import write_report
from chartloom.sources.rules import Rules, read_rule_lists
from chartloom.sources.task_files import write_label_file, write_task_files


def mortality_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Build the dataset for predicting in-hospital mortality, removing phrases that would leak the label."""
    return _build_dataset(
        MORTALITY, Hospital(spark, input_dir), output_dir, admission_only, seed, texts
    )


def mortality_dataset_full_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DATASET_SEED,
) -> DataFrame:
    """Build the mortality dataset from full discharge summaries."""
    return mortality_dataset(
        spark, input_dir, output_dir, admission_only=False, seed=seed
    )


def length_of_stay_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Build the dataset for predicting a surviving patient's length of stay: up to 3, 7 or 14 days, or longer."""
    return _build_dataset(
        LENGTH_OF_STAY,
        Hospital(spark, input_dir),
        output_dir,
        admission_only,
        seed,
        texts,
    )


def diagnosis_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Build the dataset for predicting an admission's three-digit diagnosis groups."""
    return _build_dataset(
        DIAGNOSES, Hospital(spark, input_dir), output_dir, admission_only, seed, texts
    )


def procedure_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    strip_leading_zeros: bool = False,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Build the dataset for predicting an admission's three-digit procedure groups.

    ``strip_leading_zeros`` reproduces label lists built from codes that were parsed as numbers.
    """
    task = replace(PROCEDURES, strip_leading_zeros=strip_leading_zeros)
    return _build_dataset(
        task, Hospital(spark, input_dir), output_dir, admission_only, seed, texts
    )


def diagnosis_hierarchy_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    rules: Rules | None = None,
) -> DataFrame:
    """Build the diagnosis dataset whose labels are three-digit groups, four-digit codes and title words."""
    task = HierarchyTask.of(
        DIAGNOSIS, *read_rule_lists(spark, rules or input_dir, "stop_words")
    )
    return _build_dataset(
        task, Hospital(spark, input_dir), output_dir, admission_only, seed
    )


def procedure_hierarchy_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    rules: Rules | None = None,
) -> DataFrame:
    """Build the procedure dataset whose labels are three-digit groups, four-digit codes and title words."""
    task = HierarchyTask.of(
        PROCEDURE, *read_rule_lists(spark, rules or input_dir, "stop_words")
    )
    return _build_dataset(
        task, Hospital(spark, input_dir), output_dir, admission_only, seed
    )


def build_all_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    admission_only: bool = True,
    seed: int = DATASET_SEED,
    rules: Rules | None = None,
) -> DataFrame:
    """Build all six datasets in one pass over the notes, and return summary statistics per dataset and split.

    Datasets that a previous run completed with the same input and settings are not rebuilt.
    """
    hospital = Hospital(spark, input_dir)
    (stop_words,) = read_rule_lists(spark, rules or input_dir, "stop_words")
    hierarchy_tasks = [
        HierarchyTask.of(system, stop_words, stored_texts=True)
        for system in CODE_SYSTEMS
    ]
    tasks = [MORTALITY, LENGTH_OF_STAY, DIAGNOSES, PROCEDURES, *hierarchy_tasks]
    outputs = [
        _DatasetOutput(task, hospital, output_dir, admission_only, seed)
        for task in tasks
    ]
    pending = [output for output in outputs if not output.is_finished()]
    if pending:
        texts = materialize_admission_texts(hospital, admission_only)
        run_concurrently(spark, *[partial(output.write, texts) for output in pending])
    datasets = {
        f"{output.task.name}_dataset": output.read().select(
            "split",
            "subject_id",
            F.length("text").alias("n_chars"),
            output.task.row_labels().alias("labels"),
        )
        for output in outputs
    }
    return _summarise_splits(union_sources(datasets, "dataset"))


def materialize_admission_texts(
    hospital: Hospital, admission_only: bool = True
) -> DataFrame:
    """Materialise admission texts bucketed by ``hadm_id``, so datasets can label and split them without a shuffle."""
    return stage_bucketed(
        admission_texts(hospital.notes(), hospital.admissions(), admission_only),
        "texts",
        "hadm_id",
    )


def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute balanced class weights for the four outcome tasks, using only the training split."""
    hospital = Hospital(spark, input_dir)
    texts = stage(
        admissions_with_text(hospital.notes(), hospital.admissions()), "cohort"
    )
    tasks = {
        "mortality": MORTALITY,
        "stay": LENGTH_OF_STAY,
        "diagnosis": DIAGNOSES,
        "procedure": PROCEDURES,
    }
    train_labels, vocabularies = {}, {}
    for name, task in tasks.items():
        df, vocabulary = task.dataset(hospital, texts)
        train_labels[name] = df.filter(F.col("split") == TRAIN).select(
            F.explode(task.row_labels()).alias("label")
        )
        vocabularies[name] = vocabulary.select("label")
    return label_weights(
        union_sources(train_labels, "task"),
        union_sources(vocabularies, "task"),
        ["task"],
    )


def cohort_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the notes, admissions and patients remaining after each step from raw notes to datasets."""
    hospital = Hospital(spark, input_dir)
    return compute_funnel(hospital.notes(), hospital.admissions(), hospital.roster())


class _DatasetOutput:
    """Reads and writes the output directory of one dataset."""

    def __init__(
        self,
        task: OutcomeTask,
        hospital: Hospital,
        output_dir: str | None,
        admission_only: bool,
        seed: int,
    ):
        self.task = task
        self._hospital = hospital
        self._seed = seed
        self._spark = hospital.spark
        name = f"{task.name}_{'admission' if admission_only else 'full_text'}"
        self._folder = output_folder(self._spark, output_dir, name)
        self._settings = {"input": hospital.fingerprint, "seed": seed, **task.options()}

    def is_finished(self) -> bool:
        return restart.is_finished(self._spark, self._folder, self._settings)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._path("table"))

    def write(self, texts: DataFrame) -> DataFrame:
        df, vocabulary = self.task.dataset(self._hospital, texts)
        actions = [
            partial(self._write_rows, df),
            partial(
                write_report,
                roster_conflicts(self._hospital.roster()),
                self._folder,
                "roster_conflicts",
            ),
        ]
        if self.task.multilabel:
            actions.append(
                partial(write_label_file, vocabulary, self._path("labels.txt"))
            )
        with restart.writing(self._spark, self._folder, self._settings):
            dataset, *_ = run_concurrently(self._spark, *actions)
        return dataset

    def _write_rows(self, df: DataFrame) -> DataFrame:
        dataset = store(df, self._path("table"))
        write_task_files(
            dataset,
            self._path("csv"),
            ["id", "text", self.task.label_column],
            self._seed,
        )
        return dataset

    def _path(self, name: str) -> str:
        return files.join(self._folder, name)


def _build_dataset(
    task: OutcomeTask,
    hospital: Hospital,
    output_dir: str | None,
    admission_only: bool,
    seed: int,
    texts: DataFrame | None = None,
) -> DataFrame:
    if texts is None:
        texts = admission_texts(hospital.notes(), hospital.admissions(), admission_only)
    return _DatasetOutput(task, hospital, output_dir, admission_only, seed).write(texts)


def _summarise_splits(df: DataFrame) -> DataFrame:
    split_sizes = df.groupBy("dataset", "split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("subject_id").alias("n_patients"),
        F.sum("n_chars").alias("n_chars"),
    )
    label_counts = (
        df.select("dataset", "split", F.explode("labels").alias("label"))
        .groupBy("dataset", "split")
        .agg(
            F.count("*").alias("n_label_uses"),
            F.count_distinct("label").alias("n_distinct_labels"),
        )
    )
    return split_sizes.join(label_counts, ["dataset", "split"])
