"""Base class for fitted classifiers, with shared persistence and scoring helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.models.terms import TERMS, as_list_array
from chartloom.runtime import files
from chartloom.runtime.execution import run_concurrently
from chartloom.runtime.workspace import store

_DESCRIPTION_FILE = "model.json"
_WEIGHTS_FILE = "weights.npz"
_STAGE_CLASSES = {
    cls.__name__: cls
    for cls in (CountVectorizerModel, IDFModel, LogisticRegressionModel)
}

# Takes a batch of term arrays and yields consecutive row slices, each with one logit matrix per model.
Scorer = Callable[[pa.ListArray], Iterator[tuple[slice, Iterable[np.ndarray]]]]


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class for models that map the array in ``input_column`` to one logit per label."""

    labels: Sequence[str]
    input_column: str

    multilabel: ClassVar[bool]

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Replace the input column with ``logits``."""

    @property
    def scores_in_row(self) -> bool:
        """Whether ``score`` runs without a shuffle and therefore supports streaming DataFrames."""
        return True

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, overwriting any existing one. The metadata is written last as the commit marker."""

        def get_fields_of_type(*types: type) -> dict:
            values = {field.name: getattr(self, field.name) for field in fields(self)}
            return {
                name: value
                for name, value in values.items()
                if isinstance(value, types)
            }

        tables = get_fields_of_type(DataFrame)
        stages = get_fields_of_type(*_STAGE_CLASSES.values())
        path = partial(files.join, model_dir)
        files.write_json(spark, path(_DESCRIPTION_FILE), None)
        run_concurrently(
            spark,
            partial(
                files.write_arrays,
                spark,
                path(_WEIGHTS_FILE),
                **get_fields_of_type(np.ndarray),
            ),
            *[partial(store, table, path(name)) for name, table in tables.items()],
            *[
                partial(stage.write().overwrite().save, path(name))
                for name, stage in stages.items()
            ],
        )
        metadata = {
            "kind": type(self).__name__,
            "labels": list(self.labels),
            **get_fields_of_type(str, bool),
            "tables": list(tables),
            "stages": {name: type(stage).__name__ for name, stage in stages.items()},
        }
        files.write_json(spark, path(_DESCRIPTION_FILE), metadata)


def model_exists(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a fully saved model."""
    return files.read_json(spark, files.join(model_dir, _DESCRIPTION_FILE)) is not None


def load_model(
    spark: SparkSession, model_dir: str, *model_classes: type[Classifier]
) -> Classifier:
    """Load a saved model, whose type must be one of ``model_classes``."""
    path = partial(files.join, model_dir)
    metadata = files.read_json(spark, path(_DESCRIPTION_FILE))
    if metadata is None:
        raise FileNotFoundError(f"No saved model in {model_dir}")
    classes_by_name = {cls.__name__: cls for cls in model_classes}
    class_name = metadata.pop("kind")
    if class_name not in classes_by_name:
        raise ValueError(
            f"{model_dir} holds a {class_name}, not a {' or '.join(classes_by_name)}"
        )
    if "stages" not in metadata:
        raise ValueError(
            f"The model in {model_dir} has an older format, whose terms no longer match; train it again"
        )
    readers = dict.fromkeys(metadata.pop("tables"), spark.read.parquet)
    readers |= {
        name: _STAGE_CLASSES[stage].load
        for name, stage in metadata.pop("stages").items()
    }
    components = dict(
        zip(
            readers,
            run_concurrently(
                spark, *[partial(read, path(name)) for name, read in readers.items()]
            ),
        )
    )
    return classes_by_name[class_name](
        **metadata, **components, **files.read_arrays(spark, path(_WEIGHTS_FILE))
    )


def with_logits(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per input row and model, replacing the terms column with ``model_no`` and ``logits``."""

    def add_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, logit_matrices in scorer(batch[TERMS]):
                for model_idx, logits in enumerate(logit_matrices):
                    model_batch = batch[row_slice].append_column(
                        "model_no", np.full(len(logits), model_idx, np.int32)
                    )
                    yield model_batch.drop_columns(TERMS).append_column(
                        "logits", as_list_array(logits)
                    )

    schema = StructType(
        [
            *df.drop(TERMS).schema,
            *StructType.fromDDL("model_no int, logits array<double>"),
        ]
    )
    return df.mapInArrow(add_logits, schema)
