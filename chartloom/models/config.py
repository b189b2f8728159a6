"""Classification task configuration: input files, labels and evaluation metric."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant
from chartloom.functions.codes import split_labels
from chartloom.functions.draws import TRAINING_SEED
from chartloom.metrics.registry import STANDARD_METRICS
from chartloom.operators.splits import TEST, TRAIN, VAL, holdout_split
from chartloom.runtime import files, manifest
from chartloom.runtime.workspace import stage
from chartloom.sources.rules import read_settings_file
from chartloom.sources.task_files import read_label_list, read_task_files


@dataclass(frozen=True)
class TaskConfig:
    """Configuration for a classification task.

    ``labels`` is a list or the path to a label file. If ``val_file`` is not set, a ``val_share`` fraction of the
    training set is held out for validation.
    """

    name: str
    train_file: str | None
    label_column: str
    labels: Sequence[str] | str
    val_file: str | None = None
    test_file: str | None = None
    val_share: float = 0.0
    multilabel: bool = False
    metric: str = STANDARD_METRICS
    delimiter: str = ","
    quote: str = '"'
    seed: int = TRAINING_SEED

    @classmethod
    def resolve(cls, spark: SparkSession, config: "TaskConfig | str") -> "TaskConfig":
        """Load the config if given a path; otherwise return it unchanged."""
        return cls.read(spark, config) if isinstance(config, str) else config

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TaskConfig":
        """Read a YAML or JSON config file. File names in its ``data`` section are relative to ``data_dir``.

        A label file is looked up in the ``labels`` subdirectory of ``data_dir`` first.
        """
        config = yaml.safe_load(read_settings_file(spark, path))
        data_config = config["data"]
        parsing_config = config["data"]["parsing"]

        def resolve_path(key: str) -> str | None:
            return (
                files.join(data_config.get("data_dir", "."), data_config[key])
                if data_config.get(key)
                else None
            )

        labels = data_config["label_list"]
        if isinstance(labels, str):
            labels_path = files.join(data_config.get("data_dir", "."), "labels", labels)
            labels = (
                labels_path
                if files.exists(spark, labels_path)
                else resolve_path("label_list")
            )
        return cls(
            name=config["experiment_name"],
            train_file=resolve_path("train_filename"),
            label_column=parsing_config["label_column"],
            labels=labels,
            val_file=resolve_path("dev_filename"),
            test_file=resolve_path("test_filename"),
            val_share=data_config.get("dev_split") or cls.val_share,
            multilabel=config.get("multilabel", cls.multilabel),
            metric=config.get("metric", cls.metric),
            delimiter=parsing_config.get("delimiter", cls.delimiter),
            quote=parsing_config.get("quote_char", cls.quote),
            seed=config.get("seed", cls.seed),
        )

    @classmethod
    def of_dataset(
        cls,
        spark: SparkSession,
        dataset_dir: str,
        label_column: str,
        classes: Sequence[str] | None = None,
    ) -> "TaskConfig":
        """Build a config from a dataset job's output directory. Without ``classes``, the task is multi-label."""

        def find_split_path(split: str) -> str | None:
            path = files.join(dataset_dir, "csv", f"split={split}")
            return path if files.exists(spark, path) else None

        name = dataset_dir.rstrip("/").rpartition("/")[2]
        labels = classes or files.join(dataset_dir, "labels.txt")
        return cls(
            name,
            find_split_path(TRAIN),
            label_column,
            labels,
            find_split_path(VAL),
            find_split_path(TEST),
            multilabel=not classes,
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a digest of the config and its training and validation files."""
        file_digest = manifest.fingerprint(
            spark, [path for path in (self.train_file, self.val_file) if path]
        )
        return hashlib.sha256(f"{self} {file_digest}".encode()).hexdigest()[:16]

    def label_list(self, spark: SparkSession) -> list[str]:
        """Return the labels in model output order."""
        return read_label_list(spark, self.labels)

    def dataset(self, spark: SparkSession) -> DataFrame:
        """Load the data with ``read_task_files``, adding ``labels`` and the ``label_ids`` of those in the label list."""
        paths = {TRAIN: self.train_file, VAL: self.val_file, TEST: self.test_file}
        configured_paths = {split: path for split, path in paths.items() if path}
        df = read_task_files(
            spark, configured_paths, self.label_column, self.delimiter, self.quote
        )
        if self.val_file is None and self.val_share:
            df = stage(df, "task")
            is_train = F.col("split") == TRAIN
            train_val_df = holdout_split(
                df.filter(is_train), "row_name", self.val_share, self.seed
            )
            df = train_val_df.unionByName(df.filter(~is_train))
        known_labels = constant(self.label_list(spark), "array<string>")
        label_indices = F.transform(
            "labels",
            lambda label: F.array_position(known_labels, label).cast("int") - 1,
        )
        labels = split_labels(F.col("label")) if self.multilabel else F.array("label")
        return (
            df.withColumn("labels", labels)
            .withColumn("label_ids", F.array_remove(label_indices, -1))
            .drop("label")
        )
